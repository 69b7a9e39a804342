"""The travel-time network in NumPy: forward pass, exact gradients and Adam.

This module runs inside Spark tasks on Arrow batches of encoded rows; it holds
no data itself. Architecture:

* input: standardized numeric features, one-hot blocks (slot 0 = unknown) and
  learned embedding rows, concatenated in that order;
* ``layer_sizes``: an int is one softplus dense layer; a nested tuple is a
  residual block whose softplus layers run in sequence and whose input is
  added to its output (no projection, so its last width must equal its input);
* head: ``lognormal`` / ``normal`` give ``loc`` (linear) and
  ``scale = softplus(linear) + 0.001``; ``quantile`` gives K values, the first
  linear and each next one adding a softplus increment, so they never cross.

Each head output is ``head_scale * (h W + b) + head_offset`` with fixed
constants taken from the training target, so a zero-initialised head starts
at the best constant predictor and learns in target units.
L2 applies to hidden kernels only.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np

HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)
MIN_SCALE = 0.001
MAX_EXPONENT = 80.0  # exp of more than about 88 overflows in single precision
CACHED_ROWS = 4096
BLOCK_ROWS = 256  # BLAS multiplies so few rows several times faster than thousands


def rowwise_matmul(h: np.ndarray, w: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """h @ w with a fixed summation order per row.

    BLAS kernels pick blocking by matrix shape, so a row's result could change
    in the last bit with the number of rows in its batch; this loop gives each
    row the same value however rows are batched or partitioned.
    """
    return np.einsum("ij,jk->ik", h, w, out=out)


def _in_blocks(a: np.ndarray) -> np.ndarray:
    """The rows as a stack of blocks of ``BLOCK_ROWS``, or as one block if they don't divide evenly."""
    return a.reshape(-1, BLOCK_ROWS if len(a) % BLOCK_ROWS == 0 else len(a), a.shape[1]) if len(a) else a[None]


def matmul(h: np.ndarray, w: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """h @ w for many rows and a small ``w``, with the order of summation left to BLAS."""
    if out is None:
        return np.matmul(h, w)
    np.matmul(_in_blocks(h), w, out=_in_blocks(out))
    return out


def summed_products(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    """h.T @ g for many rows."""
    return np.matmul(_in_blocks(h).transpose(0, 2, 1), _in_blocks(g)).sum(axis=0)


def column_sums(g: np.ndarray) -> np.ndarray:
    """Sum of the rows as a product, which is much faster than ``sum`` for many short rows."""
    return np.ones(len(g), dtype=g.dtype) @ g


def softplus(z):
    e = np.exp(-np.abs(z))
    # log1p is far slower than log, and gains nothing where the sum is rounded to single precision
    return np.maximum(z, 0.0) + (np.log(1.0 + e) if z.dtype == np.float32 else np.log1p(e))


def sigmoid(z):
    return 0.5 * np.tanh(0.5 * z) + 0.5


def softplus_inverse(v: float) -> float:
    v = max(float(v), 1e-12)
    return v + math.log(-math.expm1(-v))


@dataclass
class NetworkSpec:
    """Shape and head settings of a network; stored with the model as JSON."""
    n_numeric: int
    one_hot_sizes: list[int]
    embed_sizes: list[int]
    embedding_dim: int = 10
    layer_sizes: list = field(default_factory=lambda: [32, [32, 32], 8])
    family: str = "lognormal"
    levels: list[float] = field(default_factory=lambda: [0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95])
    l2: float = 0.001
    dropout: float = 0.0
    dropout_min_layer_size: int = 12
    head_scale: list[float] = field(default_factory=list)
    head_offset: list[float] = field(default_factory=list)

    @property
    def n_outputs(self) -> int:
        return len(self.levels) if self.family == "quantile" else 2

    @property
    def input_width(self) -> int:
        return self.n_numeric + sum(self.one_hot_sizes) + len(self.embed_sizes) * self.embedding_dim

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(s: str) -> "NetworkSpec":
        return NetworkSpec(**json.loads(s))

    def plan(self) -> list:
        """Layer plan: ("dense", name, in, out) and ("block", [dense entries])."""
        plan, width, i = [], self.input_width, 0
        for item in self.layer_sizes:
            if isinstance(item, (list, tuple)):
                entries, w = [], width
                for size in item:
                    entries.append(("dense", f"dense_{i}", w, int(size)))
                    w, i = int(size), i + 1
                if w != width:
                    raise ValueError(f"residual block {item} must end at its input width {width}")
                plan.append(("block", entries))
            else:
                plan.append(("dense", f"dense_{i}", width, int(item)))
                width, i = int(item), i + 1
        self._out_width = width
        return plan

    def last_width(self) -> int:
        self.plan()
        return self._out_width


def param_shapes(spec: NetworkSpec) -> dict[str, tuple]:
    shapes = {}
    for j, v in enumerate(spec.embed_sizes):
        shapes[f"embedding_{j}"] = (v, spec.embedding_dim)
    for entry in spec.plan():
        for e in (entry[1] if entry[0] == "block" else [entry]):
            _, name, n_in, n_out = e
            shapes[f"{name}/kernel"] = (n_in, n_out)
            shapes[f"{name}/bias"] = (n_out,)
    shapes["head/kernel"] = (spec.last_width(), spec.n_outputs)
    shapes["head/bias"] = (spec.n_outputs,)
    return shapes


def init_params(spec: NetworkSpec, seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform hidden kernels, zero biases, embeddings uniform in +-0.05, zero head."""
    rng = np.random.default_rng(seed)
    params = {}
    for name, shape in param_shapes(spec).items():
        if name.startswith("embedding_"):
            params[name] = rng.uniform(-0.05, 0.05, size=shape)
        elif name == "head/kernel" or name.endswith("/bias"):
            params[name] = np.zeros(shape)
        else:
            limit = math.sqrt(6.0 / (shape[0] + shape[1]))
            params[name] = rng.uniform(-limit, limit, size=shape)
    return params


def hidden_kernels(params: dict) -> list[str]:
    return [k for k in params if k.startswith("dense_") and k.endswith("/kernel")]


def penalty(spec: NetworkSpec, params: dict) -> float:
    """l2 * sum of squared hidden-layer kernel weights (no biases, embeddings or head)."""
    return spec.l2 * float(sum(np.sum(params[k] ** 2) for k in hidden_kernels(params)))


def flatten(params: dict, names: list[str]) -> np.ndarray:
    return np.concatenate([params[n].ravel() for n in names])


def unflatten(vec: np.ndarray, spec: NetworkSpec) -> dict[str, np.ndarray]:
    out, pos = {}, 0
    for name, shape in param_shapes(spec).items():
        size = int(np.prod(shape))
        out[name] = np.asarray(vec[pos:pos + size]).reshape(shape)
        pos += size
    return out


class Workspace:
    """Arrays that every slice of rows uses again.

    New ones of this size would go back to the system after each slice, and
    fetching their memory again takes about as long as the arithmetic in them.
    """

    def __init__(self):
        self._held = {}

    def array(self, name: str, rows: int, width: int, dtype) -> np.ndarray:
        held = self._held.get(name)
        if held is None or len(held) < rows:
            held = self._held[name] = np.empty((rows, width), dtype=dtype)
        return held[:rows]

    def add_bias(self, z: np.ndarray, name: str, bias: np.ndarray) -> None:
        """z += bias, a block of rows at a time, as NumPy is slow along short rows; one bias per name."""
        if not len(z) or len(z) % BLOCK_ROWS:
            z += bias
            return
        if name not in self._held:
            self._held[name] = np.tile(bias, BLOCK_ROWS)
        wide = z.reshape(-1, BLOCK_ROWS * len(bias))
        wide += self._held[name]


def _inputs(spec: NetworkSpec, params: dict, num: np.ndarray, idx: np.ndarray, room: Workspace) -> np.ndarray:
    n, width = num.shape[0], spec.input_width
    x = room.array("input", n, width, num.dtype)
    x.fill(0.0)
    x[:, :spec.n_numeric] = num
    # positions in the flat array, which NumPy sets several times faster than pairs of row and column
    flat, rows, start = x.reshape(-1), np.arange(0, n * width, width), spec.n_numeric
    for j, size in enumerate(spec.one_hot_sizes):
        flat[np.clip(idx[:, j], 0, size - 1) + (rows + start)] = 1.0
        start += size
    for j, size in enumerate(spec.embed_sizes):
        col = np.clip(idx[:, len(spec.one_hot_sizes) + j], 0, size - 1)
        x[:, start:start + spec.embedding_dim] = params[f"embedding_{j}"][col]
        start += spec.embedding_dim
    return x


def forward(spec: NetworkSpec, params: dict, num: np.ndarray, idx: np.ndarray, rng=None, exact_rows: bool = True,
            room: Workspace | None = None):
    """Head outputs (after the fixed affine) and a cache for :func:`backward`.

    ``rng`` enables dropout (training only), scaled by 1/(1 - p). With
    ``exact_rows`` every row's value is independent of its batch (scoring);
    training, whose gradient sums depend on summation order anyway, uses the
    faster BLAS products. The arithmetic has the precision of ``num`` and ``params``.
    The cache lies in ``room``, if given, and holds until that is used again.
    """
    mm = rowwise_matmul if exact_rows else matmul
    room = room or Workspace()
    cache = {"layers": []}
    h = _inputs(spec, params, num, idx, room)
    for entry in spec.plan():
        if entry[0] == "dense":
            h = _dense_forward(spec, params, entry, h, cache, rng, mm, room)
        else:
            h_in = h
            for e in entry[1]:
                h = _dense_forward(spec, params, e, h, cache, rng, mm, room)
            h += h_in
            cache["layers"].append(("add",))
    cache["h"] = h
    # in training with one long row per output, which NumPy handles faster than one short row per trip
    o = mm(h, params["head/kernel"]) if exact_rows else np.matmul(params["head/kernel"].T, h.T).T
    o = o + params["head/bias"]
    out = np.asarray(spec.head_scale, dtype=o.dtype) * o + np.asarray(spec.head_offset, dtype=o.dtype)
    cache["out"] = out
    return out, cache


def _dense_forward(spec, params, entry, h, cache, rng, mm, room):
    _, name, _, n_out = entry
    kernel = params[f"{name}/kernel"]
    z = mm(h, kernel, out=room.array(f"{name}/sum", len(h), n_out, kernel.dtype))
    room.add_bias(z, f"{name}/bias", params[f"{name}/bias"])
    grown = None
    if mm is rowwise_matmul or z.max(initial=0.0) > MAX_EXPONENT:
        a = softplus(z)
    else:  # the same values, as log(1 + exp(z)); the gradient needs 1 + exp(z) again
        grown = np.exp(z, out=z)
        grown += 1.0
        a = np.log(grown, out=room.array(f"{name}/output", len(h), n_out, kernel.dtype))
    mask = None
    if rng is not None and spec.dropout > 0 and n_out > spec.dropout_min_layer_size:
        mask = ((rng.random(a.shape) >= spec.dropout) / (1.0 - spec.dropout)).astype(a.dtype)
        a = a * mask
    cache["layers"].append(("dense", name, h, z, mask, grown))
    return a


def _quantiles(out: np.ndarray) -> np.ndarray:
    """Quantiles that never cross, from head outputs with one row per level (NumPy is slow along short rows)."""
    q = np.empty_like(out)
    q[0] = out[0]
    np.cumsum(softplus(out[1:]), axis=0, out=q[1:])
    q[1:] += out[0]
    return q


def head_values(spec: NetworkSpec, out: np.ndarray):
    """(loc, scale) for distribution heads; the (n, K) quantile matrix for the quantile head."""
    if spec.family == "quantile":
        return _quantiles(np.ascontiguousarray(out.T)).T
    return out[:, 0], softplus(out[:, 1]) + MIN_SCALE


def row_loss_and_grad(spec: NetworkSpec, out: np.ndarray, y: np.ndarray):
    """Per-row data loss and its gradient with respect to the head outputs."""
    if spec.family == "quantile":
        out = np.ascontiguousarray(out.T)
        tau = np.asarray(spec.levels, dtype=out.dtype)[:, None]
        d = y - _quantiles(out)
        loss = np.mean(np.maximum(tau * d, (tau - 1.0) * d), axis=0)
        g = np.where(d > 0, -tau, 1.0 - tau) / len(spec.levels)
        g = np.cumsum(g[::-1], axis=0)[::-1]  # sum over k >= j
        g[1:] *= sigmoid(out[1:])
        return loss, g.T
    g = np.empty_like(out)  # laid out as the outputs are
    loc, scale = head_values(spec, out)
    if spec.family == "lognormal":
        ly = np.log(y)
        z = (ly - loc) / scale
        loss = np.log(scale) + HALF_LOG_2PI + 0.5 * z * z + ly
    else:
        z = (y - loc) / scale
        loss = np.log(scale) + HALF_LOG_2PI + 0.5 * z * z
    g[:, 0] = -z / scale
    g[:, 1] = (1.0 / scale - z * z / scale) * sigmoid(out[:, 1])
    return loss, g


def backward(spec: NetworkSpec, params: dict, cache: dict, g_out: np.ndarray, idx: np.ndarray,
             grads: dict | None = None) -> dict:
    """Gradients of sum(loss) for every parameter, given d loss / d head outputs; added to ``grads`` if given.

    This uses up the cache: the gradient of a layer's input takes the place of that input.
    """
    if grads is None:
        grads = {k: np.zeros_like(v) for k, v in params.items()}
    g_o = g_out * np.asarray(spec.head_scale, dtype=g_out.dtype)
    grads["head/kernel"] += cache["h"].T @ g_o
    grads["head/bias"] += column_sums(g_o)
    g = np.matmul(g_o, params["head/kernel"].T, out=cache["h"])
    layers = cache["layers"]
    # walk the plan backwards, adding residual gradients at block inputs
    plan = spec.plan()
    pos = len(layers) - 1
    for entry in reversed(plan):
        if entry[0] == "dense":
            # nothing but embeddings learns from the gradient of the network's input
            g = _dense_backward(params, layers[pos], g, grads, pos > 0 or bool(spec.embed_sizes))
            pos -= 1
        else:
            pos -= 1  # the "add" marker
            g_skip = g
            for _ in reversed(entry[1]):
                g = _dense_backward(params, layers[pos], g, grads)
                pos -= 1
            g += g_skip
    k = len(spec.one_hot_sizes)
    start = spec.n_numeric + sum(spec.one_hot_sizes)
    for j, size in enumerate(spec.embed_sizes):
        sl = g[:, start + j * spec.embedding_dim: start + (j + 1) * spec.embedding_dim]
        col = np.clip(idx[:, k + j], 0, size - 1)
        if len(col):
            # NumPy sorts integers of 16 bits in linear time
            order = np.argsort(col.astype(np.uint16) if size <= 65_536 else col, kind="stable")
            col = col[order]
            first = np.flatnonzero(np.diff(col, prepend=-1))
            grads[f"embedding_{j}"][col[first]] += np.add.reduceat(sl[order], first, axis=0)
    return grads


def _dense_backward(params, layer, g, grads, to_input: bool = True):
    _, name, h_in, z, mask, grown = layer
    if mask is not None:
        g = g * mask
    if grown is None:
        gz = g * sigmoid(z)
    else:
        gz = np.divide(g, grown, out=grown)
        np.subtract(g, gz, out=gz)
    grads[f"{name}/kernel"] += summed_products(h_in, gz)
    grads[f"{name}/bias"] += column_sums(gz)
    return matmul(gz, np.ascontiguousarray(params[f"{name}/kernel"].T), out=h_in) if to_input else None


def summed_loss(spec: NetworkSpec, params: dict, num: np.ndarray, idx: np.ndarray, y: np.ndarray) -> float:
    """Sum of the rows' losses."""
    total, room = 0.0, Workspace()
    for i in range(0, len(y), CACHED_ROWS):
        rows = slice(i, i + CACHED_ROWS)
        out, _ = forward(spec, params, num[rows], idx[rows], exact_rows=False, room=room)
        total += float(row_loss_and_grad(spec, out, y[rows])[0].sum(dtype=np.float64))
    return total


def summed_loss_and_grads(spec: NetworkSpec, params: dict, num: np.ndarray, idx: np.ndarray, y: np.ndarray,
                          rng=None) -> tuple[float, dict]:
    """Sum of the rows' losses and its gradients, both added up in double precision.

    The rows are taken in slices whose layers fit the processor's cache.
    """
    total, grads, room = 0.0, {k: np.zeros(v.shape) for k, v in params.items()}, Workspace()
    for i in range(0, len(y), CACHED_ROWS):
        rows = slice(i, i + CACHED_ROWS)
        out, cache = forward(spec, params, num[rows], idx[rows], rng, exact_rows=False, room=room)
        loss, g = row_loss_and_grad(spec, out, y[rows])
        backward(spec, params, cache, g, idx[rows], grads)
        total += float(loss.sum(dtype=np.float64))
    return total, grads


class Adam:
    """Adam with bias correction (beta1 0.9, beta2 0.999, epsilon 1e-7)."""

    def __init__(self, beta1=0.9, beta2=0.999, eps=1e-7):
        self.beta1, self.beta2, self.eps = beta1, beta2, eps
        self.t = 0
        self.m: dict = {}
        self.v: dict = {}

    def step(self, params: dict, grads: dict, lr: float) -> None:
        self.t += 1
        b1, b2 = self.beta1, self.beta2
        lr_t = lr * math.sqrt(1.0 - b2 ** self.t) / (1.0 - b1 ** self.t)
        for k, g in grads.items():
            m = self.m.get(k, np.zeros_like(g))
            v = self.v.get(k, np.zeros_like(g))
            m = b1 * m + (1.0 - b1) * g
            v = b2 * v + (1.0 - b2) * g * g
            self.m[k], self.v[k] = m, v
            params[k] = params[k] - lr_t * m / (np.sqrt(v) + self.eps)
