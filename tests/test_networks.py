import math

import numpy as np

from wakeline.functions import kernels as K


def _gru_step_by_hand(u, h, w_ih, w_hh, b_ih, b_hh):
    hid = len(h)
    sig = lambda a: 1.0 / (1.0 + math.exp(-a))
    out = []
    for j in range(hid):
        def gate(g):
            return (sum(w_ih[g * hid + j][k] * u[k] for k in range(len(u))) + b_ih[g * hid + j],
                    sum(w_hh[g * hid + j][k] * h[k] for k in range(hid)) + b_hh[g * hid + j])
        ir, hr = gate(0)
        iz, hz = gate(1)
        inn, hn = gate(2)
        r, z = sig(ir + hr), sig(iz + hz)
        n = math.tanh(inn + r * hn)
        out.append((1 - z) * n + z * h[j])
    return out


def test_gru_cell_matches_equations():
    rng = np.random.default_rng(0)
    hid = 4
    w_ih, w_hh = rng.normal(size=(3 * hid, 3)), rng.normal(size=(3 * hid, hid))
    b_ih, b_hh = rng.normal(size=3 * hid), rng.normal(size=3 * hid)
    u, h = rng.normal(size=3), rng.normal(size=hid)
    got = K.gru_cell(u[None], h[None], w_ih, w_hh, b_ih, b_hh)[0]
    want = _gru_step_by_hand(u, h, w_ih, w_hh, b_ih, b_hh)
    assert np.allclose(got, want, atol=1e-12)


def test_mlp_step_and_rollout():
    rng = np.random.default_rng(1)
    t = {"w1": rng.normal(size=(7, 27)), "b1": rng.normal(size=7), "w2": rng.normal(size=(2, 7)),
         "b2": rng.normal(size=2), "emb_origin": rng.normal(size=(3, 3)), "emb_destination": rng.normal(size=(3, 3))}
    x = rng.normal(size=(2, 10, 2))
    static = np.concatenate([K.embeddings(t, np.array([0, 2]), np.array([1, 1])), np.array([[0.5], [0.1]])], axis=1)
    v = np.concatenate([x[0].ravel(), static[0]])
    want = t["w2"] @ np.maximum(0, t["w1"] @ v + t["b1"]) + t["b2"]
    assert np.allclose(K.mlp_step(t, x, static)[0], want)
    pred = K.rollout(t, x, static, 3)
    w1 = np.concatenate([x[0][1:], pred[0][:1]])
    assert np.allclose(pred[0][1], K.mlp_step(t, w1[None], static[:1])[0])
    assert K.rollout(t, x, static, 0).shape == (2, 0, 2)


def _max_rel_error(lossf, p, rng, probes=6):
    _, g = lossf(p)
    worst = 0.0
    for k in p:
        for _ in range(probes):
            idx = tuple(rng.integers(0, s) for s in p[k].shape)
            up = {a: b.copy() for a, b in p.items()}
            dn = {a: b.copy() for a, b in p.items()}
            up[k][idx] += 1e-6
            dn[k][idx] -= 1e-6
            num = (lossf(up)[0] - lossf(dn)[0]) / 2e-6
            worst = max(worst, abs(num - g[k][idx]) / (abs(num) + abs(g[k][idx]) + 1e-10))
    return worst
