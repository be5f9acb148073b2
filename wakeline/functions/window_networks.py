"""Two networks over whole windows of a track, with their gradients, in NumPy.

The direct forecaster returns all future steps at once. A vessel that keeps its
last movement is where it starts from; a linear part corrects that, and a hidden
layer learns from place, course, speed and vessel where vessels turn.

The two-way autoencoder reads a window forwards and backwards with one GRU each.
Their last states and the trip's ends are all that the decoder gets to rebuild it.

Parameters are dicts of arrays. Gradients are exact.
"""

from __future__ import annotations

import numpy as np

from wakeline.functions import gru as G

#: Metres in which movements are expressed: about a minute's way at 15 knots.
MOVE = 500.0
#: Below this error, in units of MOVE, the loss is smooth instead of the plain distance.
SMOOTH = 0.005
GATES = ("w_ih", "w_hh", "b_ih", "b_hh")


def init_direct(rng: np.random.Generator, inputs: int, moves: int, future: int, vessels: int,
                hidden: int = 64, width: int = 3) -> dict:
    """A network that carries on the last of ``moves`` movements for ``future`` steps."""
    keep = np.zeros((2 * future, 2 * moves))
    for k in range(future):
        keep[2 * k, -2] = keep[2 * k + 1, -1] = k + 1
    n = inputs + width
    return {"linear": keep, "w1": rng.normal(0, 1 / np.sqrt(n), (hidden, n)), "b1": np.zeros(hidden),
            "w2": np.zeros((2 * future, hidden)), "b2": np.zeros(2 * future), "emb_vessel": rng.normal(0, 0.1, (vessels, width))}


def direct_steps(p: dict, moves: np.ndarray, inputs: np.ndarray, vessel: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Movement [n, future, 2] from the last point to each future step, and what the gradient needs."""
    v = np.concatenate([inputs, p["emb_vessel"][vessel]], axis=1)
    a = v @ p["w1"].T + p["b1"]
    h = np.maximum(a, 0)
    return (moves @ p["linear"].T + h @ p["w2"].T + p["b2"]).reshape(len(v), -1, 2), (v, a, h)


def direct_loss_grad(p: dict, moves: np.ndarray, inputs: np.ndarray, vessel: np.ndarray, wanted: np.ndarray) -> tuple[float, dict]:
    """Mean distance from the true points, each step's over its number of minutes, and the gradient."""
    found, (v, a, h) = direct_steps(p, moves, inputs, vessel)
    error = found - wanted
    away = np.sqrt((error * error).sum(axis=2) + SMOOTH * SMOOTH)
    weight = 1 / np.arange(1, error.shape[1] + 1)
    do = (error / away[..., None] * weight[:, None] / away.size).reshape(len(v), -1)
    da = (do @ p["w2"]) * (a > 0)
    grads = {"linear": do.T @ moves, "w2": do.T @ h, "b2": do.sum(axis=0), "w1": da.T @ v, "b1": da.sum(axis=0),
             "emb_vessel": np.zeros_like(p["emb_vessel"])}
    np.add.at(grads["emb_vessel"], vessel, (da @ p["w1"])[:, inputs.shape[1]:])
    return float((away * weight).mean()), grads


def init_two_way(rng: np.random.Generator, middle: np.ndarray, steps: int, cards: tuple[int, int], states: int = 8,
                 hidden: int = 64, width: int = 3) -> dict:
    """A network that rebuilds every window as the point ``middle`` until it is trained."""
    bound = 1 / np.sqrt(states)
    shapes = {"w_ih": (3 * states, 2), "w_hh": (3 * states, states), "b_ih": (3 * states,), "b_hh": (3 * states,)}
    gates = {f"{way}_{g}": rng.uniform(-bound, bound, shapes[g]) for way in ("ahead", "back") for g in GATES}
    n = 2 * states + 2 * width
    return gates | {"w1": rng.normal(0, np.sqrt(2 / n), (hidden, n)), "b1": np.zeros(hidden),
                    "w2": np.zeros((2 * steps, hidden)), "b2": np.tile(middle, steps),
                    "emb_origin": rng.normal(0, 0.1, (cards[0], width)), "emb_destination": rng.normal(0, 0.1, (cards[1], width))}


def _rebuild(p: dict, u: np.ndarray, origin: np.ndarray, destination: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Windows [networks, 2 steps, rows] as each network's decoder rebuilds them, and what the gradient needs."""
    ways = []
    for way, points in (("ahead", u), ("back", u[::-1])):
        layer = G.Gru(p, way, np.zeros((u.shape[1], p[f"{way}_w_hh"].shape[2], u.shape[3]), u.dtype))
        for given in layer.w_ih @ points + layer.bias:
            layer.step(given)
        ways.append((layer, points))
    v = np.concatenate([*(layer.states[-1] for layer, _ in ways), G.embedded([p["emb_origin"], p["emb_destination"]], [origin, destination])], axis=1)
    h = np.maximum(p["w1"] @ v + p["b1"][..., None], 0)
    return p["w2"] @ h + p["b2"][..., None], (ways, v, h)


def rebuild(p: dict, x: np.ndarray, origin: np.ndarray, destination: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The windows [n, steps, 2] as the decoder of one network rebuilds them, and what the gradient needs."""
    found, kept = _rebuild({k: t[None] for k, t in p.items()}, G.each_step(x[None]), origin[None], destination[None])
    return found[0].T.reshape(x.shape), kept


def two_way_loss_grads(p: dict, x: np.ndarray, origin: np.ndarray, destination: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, dict]:
    """Squared error of the rebuilt windows (mean over steps and values, weighted over rows) of each network, and its gradient.

    Everything has a leading axis, one entry for each network.
    """
    u = G.each_step(x)
    found, (ways, v, h) = _rebuild(p, u, origin, destination)
    error = found - x.reshape(*x.shape[:2], -1).mT
    do = error * (weight[:, None] * (2 / error.shape[1]))
    da = (p["w2"].mT @ do) * (h > 0)
    dv = p["w1"].mT @ da
    states, width = ways[0][0].size, p["emb_origin"].shape[2]
    grads = {"w2": do @ h.mT, "b2": do.sum(axis=2), "w1": da @ v.mT, "b1": da.sum(axis=2)}
    for i, (layer, points) in enumerate(ways):
        layer.back(dv[:, i * states:(i + 1) * states])
        grads |= layer.grads(points)
    grads["emb_origin"] = G.embedded_grad(p["emb_origin"], origin, dv[:, 2 * states:2 * states + width])
    grads["emb_destination"] = G.embedded_grad(p["emb_destination"], destination, dv[:, 2 * states + width:])
    return ((error * error).mean(axis=1) * weight).sum(axis=1), grads


def two_way_loss_grad(p: dict, x: np.ndarray, origin: np.ndarray, destination: np.ndarray) -> tuple[float, dict]:
    """Mean squared error of the windows that one network rebuilds, and its gradient."""
    return G.one_network(two_way_loss_grads, p, x, origin, destination)
