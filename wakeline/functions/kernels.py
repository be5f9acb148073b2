"""Network forward passes in NumPy, vectorised over a batch of rows.

These run inside Spark tasks (``mapInPandas``) on Arrow batches.  Shapes:
``n`` rows, windows of ``W`` points with 2 values each.

Forecaster (MLP): v = [window (2W values, step by step), origin embedding,
destination embedding, continuous features]; h = relu(w1 v + b1);
out = w2 h + b2, the next scaled point.

Autoencoder (GRU): gate rows r, z, n in blocks of the hidden size,
r = sig(W_ir u + b_ir + W_hr h + b_hr), z likewise,
n = tanh(W_in u + b_in + r * (W_hn h + b_hn)), h' = (1 - z) * n + z * h.
The encoder reads the window from h = 0; the decoder starts from the code,
reads its own previous output (zeros first) and the embeddings, and emits
out_w h + out_b at every step.
"""

from __future__ import annotations

import numpy as np


def sigmoid(a: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * a))


def mlp_step(t: dict, window: np.ndarray, static: np.ndarray) -> np.ndarray:
    """window [n, W, 2], static [n, S] -> next point [n, 2]."""
    v = np.concatenate([window.reshape(window.shape[0], -1), static], axis=1)
    h = np.maximum(0.0, v @ t["w1"].T + t["b1"])
    return h @ t["w2"].T + t["b2"]


def rollout(t: dict, window: np.ndarray, static: np.ndarray, horizon: int) -> np.ndarray:
    """Feed each predicted point back: [n, horizon, 2]; the window keeps its last W points."""
    n, w, _ = window.shape
    out = np.empty((n, horizon, 2))
    cur = window.copy()
    for k in range(horizon):
        p = mlp_step(t, cur, static)
        out[:, k] = p
        cur = np.concatenate([cur[:, 1:], p[:, None, :]], axis=1)
    return out


def gru_cell(u: np.ndarray, h: np.ndarray, w_ih: np.ndarray, w_hh: np.ndarray,
             b_ih: np.ndarray, b_hh: np.ndarray) -> np.ndarray:
    hid = h.shape[1]
    gi = u @ w_ih.T + b_ih
    gh = h @ w_hh.T + b_hh
    r = sigmoid(gi[:, :hid] + gh[:, :hid])
    z = sigmoid(gi[:, hid:2 * hid] + gh[:, hid:2 * hid])
    nn = np.tanh(gi[:, 2 * hid:] + r * gh[:, 2 * hid:])
    return (1.0 - z) * nn + z * h


def encode(t: dict, window: np.ndarray) -> np.ndarray:
    """[n, W, 2] -> final hidden state [n, H]."""
    hid = t["enc_w_hh"].shape[1]
    h = np.zeros((window.shape[0], hid))
    for k in range(window.shape[1]):
        h = gru_cell(window[:, k], h, t["enc_w_ih"], t["enc_w_hh"], t["enc_b_ih"], t["enc_b_hh"])
    return h


def decode(t: dict, code: np.ndarray, emb: np.ndarray, steps: int) -> np.ndarray:
    """Code [n, H] and embeddings [n, E] -> reconstruction [n, steps, 2]."""
    n = code.shape[0]
    h = code
    o = np.zeros((n, 2))
    out = np.empty((n, steps, 2))
    for k in range(steps):
        u = np.concatenate([o, emb], axis=1)
        h = gru_cell(u, h, t["dec_w_ih"], t["dec_w_hh"], t["dec_b_ih"], t["dec_b_hh"])
        o = h @ t["out_w"].T + t["out_b"]
        out[:, k] = o
    return out


def reconstruction_error(recon: np.ndarray, window: np.ndarray) -> np.ndarray:
    """Mean over steps of the mean over values of the squared error: [n]."""
    return ((recon - window) ** 2).mean(axis=2).mean(axis=1)


def embeddings(t: dict, origin: np.ndarray, destination: np.ndarray) -> np.ndarray:
    """Rows emb_origin[origin] ++ emb_destination[destination]: [n, 2E]."""
    return np.concatenate([t["emb_origin"][origin], t["emb_destination"][destination]], axis=1)


def stack_rows(values, width: int) -> np.ndarray:
    """A pandas column of equal-length arrays as a 2-D float array."""
    if len(values) == 0:
        return np.empty((0, width))
    return np.stack([np.asarray(v, dtype=np.float64) for v in values])
