"""Recurrent RUL network trained data-parallel on Spark.

Model: stacked LSTM or GRU layers over the window, the last hidden state
(with dropout) joined to a learned component embedding, a 32-unit ReLU layer
and a linear output. Loss: sample-weighted squared error, optionally
multiplied by ``over`` where the prediction exceeds the truth.

Training is synchronous model averaging: each epoch the current weights are
broadcast, every partition of the training windows runs Adam steps over its
own rows, one Arrow batch after the other, and tasks average the results by
rows. The driver gets one set of weights per model; the windows stay on the
executors. Validation loss and error are one distributed aggregate per epoch.

A search over settings trains all its models in the same passes.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# ---- NumPy network ---------------------------------------------------------------------

def _sig(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def init_params(cell: str, n_in: int, units: int, layers: int, n_comp: int, emb: int, seed: int) -> dict:
    rng = np.random.default_rng(seed)
    gates = 4 if cell == "LSTM" else 3
    p = {}
    d = n_in
    for li in range(layers):
        s = 1.0 / np.sqrt(units)
        p[f"rnn{li}_wx"] = rng.uniform(-s, s, (d, gates * units))
        p[f"rnn{li}_wh"] = rng.uniform(-s, s, (units, gates * units))
        b = np.zeros(gates * units)
        if cell == "LSTM":
            b[units:2 * units] = 1.0
        p[f"rnn{li}_b"] = b
        d = units
    p["E"] = rng.normal(0, 0.05, (n_comp + 1, emb))
    p["W1"] = rng.normal(0, np.sqrt(2.0 / (units + emb)), (units + emb, 32))
    p["b1"] = np.zeros(32)
    p["W2"] = rng.normal(0, np.sqrt(1.0 / 32), (32, 1))
    p["b2"] = np.zeros(1)
    return p


def _layer_forward(cell, x, Wx, Wh, b, units):
    """Hidden states of one layer for ``x`` (steps, rows, inputs), and what the way back needs."""
    T, B, D = x.shape
    zx = (x.reshape(T * B, D) @ Wx + b).reshape(T, B, -1)
    hs = np.zeros((T + 1, B, units), x.dtype)  # hs[t] is the state before step t
    c = np.zeros((B, units), x.dtype)
    cache = []
    for t in range(T):
        h = hs[t]
        if cell == "LSTM":
            z = zx[t] + h @ Wh
            i_f, g, o = _sig(z[:, :2 * units]), np.tanh(z[:, 2 * units:3 * units]), _sig(z[:, 3 * units:])
            i, f = i_f[:, :units], i_f[:, units:]
            c_new = f * c + i * g
            tc = np.tanh(c_new)
            hs[t + 1] = o * tc
            cache.append((c, i, f, g, o, tc))
            c = c_new
        else:
            zg = _sig(zx[t, :, :2 * units] + h @ Wh[:, :2 * units])
            zt, r = zg[:, :units], zg[:, units:]
            n = np.tanh(zx[t, :, 2 * units:] + (r * h) @ Wh[:, 2 * units:])
            hs[t + 1] = (1 - zt) * n + zt * h
            cache.append((zt, r, n))
    return hs[1:], (x, hs, cache)


def _layer_backward(cell, dhs, saved, Wx, Wh, units):
    x, hs, cache = saved
    T, B, D = x.shape
    dz = np.zeros((T, B, Wx.shape[1]), x.dtype)
    dh_next = np.zeros((B, units), x.dtype)
    dc_next = np.zeros((B, units), x.dtype)
    for t in reversed(range(T)):
        dh = dhs[t] + dh_next
        if cell == "LSTM":
            cp, i, f, g, o, tc = cache[t]
            dc = dh * o * (1 - tc * tc) + dc_next
            dz[t, :, :units] = dc * g * i * (1 - i)
            dz[t, :, units:2 * units] = dc * cp * f * (1 - f)
            dz[t, :, 2 * units:3 * units] = dc * i * (1 - g * g)
            dz[t, :, 3 * units:] = dh * tc * o * (1 - o)
            dh_next = dz[t] @ Wh.T
            dc_next = dc * f
        else:
            zt, r, n = cache[t]
            h = hs[t]
            dn = dh * (1 - zt) * (1 - n * n)
            drh = dn @ Wh[:, 2 * units:].T
            dz[t, :, :units] = dh * (h - n) * zt * (1 - zt)
            dz[t, :, units:2 * units] = drh * h * r * (1 - r)
            dz[t, :, 2 * units:] = dn
            dh_next = dh * zt + drh * r + dz[t, :, :2 * units] @ Wh[:, :2 * units].T
    flat, before = dz.reshape(T * B, -1), hs[:-1].reshape(T * B, units)
    if cell == "LSTM":
        dWh = before.T @ flat
    else:
        reset = np.concatenate([r for _, r, _ in cache]) * before
        dWh = np.concatenate([before.T @ flat[:, :2 * units], reset.T @ flat[:, 2 * units:]], axis=1)
    return (flat @ Wx.T).reshape(T, B, D), x.reshape(T * B, D).T @ flat, dWh, flat.sum(0)


def forward(p: dict, cfg: dict, x: np.ndarray, comp: np.ndarray, train: bool = False, rng=None):
    """Predictions for windows ``x`` (rows, steps, features) of the components ``comp``."""
    h = np.ascontiguousarray(x.transpose(1, 0, 2))
    caches = []
    for li in range(cfg["layers"]):
        h, cache = _layer_forward(cfg["cell"], h, p[f"rnn{li}_wx"], p[f"rnn{li}_wh"], p[f"rnn{li}_b"], cfg["units"])
        caches.append(cache)
    last = h[-1]
    mask = None
    if train and cfg.get("dropout", 0) > 0:
        keep = 1.0 - cfg["dropout"]
        mask = ((rng.random(last.shape) < keep) / keep).astype(last.dtype)
        last = last * mask
    comp = np.clip(comp, 0, p["E"].shape[0] - 1)
    z = np.concatenate([last, p["E"][comp]], axis=1)
    a_pre = z @ p["W1"] + p["b1"]
    a = np.maximum(a_pre, 0)
    y = (a @ p["W2"] + p["b2"])[:, 0]
    return y, (caches, mask, z, a_pre, a, comp)


def _row_loss(e: np.ndarray, w: np.ndarray, over: float | None) -> np.ndarray:
    """Weights of the squared errors ``e``: ``over`` times as much where the prediction is too high."""
    return w * np.where(e > 0, over, 1.0).astype(e.dtype) if over else w


def loss_and_grads(p: dict, cfg: dict, x, comp, t, w, rng=None, over: float | None = None):
    """The loss, its gradients and the error of each row."""
    y, (caches, mask, z, a_pre, a, comp) = forward(p, cfg, x, comp, train=True, rng=rng)
    e = y - t
    m = _row_loss(e, w, over)
    wsum = w.sum()
    loss = float((m * e ** 2).sum() / wsum)
    dy = 2 * m * e / wsum
    g = {}
    g["W2"] = a.T @ dy[:, None]
    g["b2"] = np.array([dy.sum()])
    da_pre = (dy[:, None] @ p["W2"].T) * (a_pre > 0)
    g["W1"] = z.T @ da_pre
    g["b1"] = da_pre.sum(0)
    dz = da_pre @ p["W1"].T
    units = cfg["units"]
    dlast = dz[:, :units]
    if mask is not None:
        dlast = dlast * mask
    g["E"] = np.zeros_like(p["E"])
    np.add.at(g["E"], comp, dz[:, units:])
    dh = np.zeros((x.shape[1], x.shape[0], units), x.dtype)
    dh[-1] = dlast
    for li in reversed(range(cfg["layers"])):
        dh, g[f"rnn{li}_wx"], g[f"rnn{li}_wh"], g[f"rnn{li}_b"] = _layer_backward(
            cfg["cell"], dh, caches[li], p[f"rnn{li}_wx"], p[f"rnn{li}_wh"], units)
    return loss, g, e


class Adam:
    """Adam steps over mini-batches, in single precision, with running sums of the training errors."""

    def __init__(self, p: dict, cfg: dict, lr: float, seed: int, over: float | None = None):
        self.p = {k: v.astype(np.float32) for k, v in p.items()}
        self.cfg, self.lr, self.over, self.rng = cfg, lr, over, np.random.default_rng(seed)
        self.mom = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.vel = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.step, self.sums = 0, np.zeros(4)

    def pass_over(self, x, comp, t, w) -> None:
        """One pass over the rows, in random order."""
        order, size = self.rng.permutation(len(t)), self.cfg.get("batch_size", 64)
        for s in range(0, len(order), size):
            idx = order[s:s + size]
            loss, g, e = loss_and_grads(self.p, self.cfg, x[idx], comp[idx], t[idx], w[idx], self.rng, self.over)
            wsum = float(w[idx].sum())
            self.sums += loss * wsum, wsum, float(np.abs(e).sum()), len(idx)
            self.step += 1
            rate = self.lr * np.sqrt(1 - 0.999 ** self.step) / (1 - 0.9 ** self.step)
            for k, v in self.p.items():
                self.mom[k] += 0.1 * (g[k] - self.mom[k])
                self.vel[k] += 0.001 * (g[k] * g[k] - self.vel[k])
                v -= (float(rate) * self.mom[k] / (np.sqrt(self.vel[k]) + 1e-7)).astype(np.float32)


def _pack(p: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **p)
    return buf.getvalue()


def _unpack(b: bytes) -> dict:
    with np.load(io.BytesIO(b)) as z:
        return {k: z[k] for k in z.files}


def _arrays(batch: pa.RecordBatch | pa.Table):
    """Windows (rows, steps, features), component indices, targets and weights of an Arrow batch."""
    if isinstance(batch, pa.Table):
        batch = batch.combine_chunks().to_batches()[0]
    steps = batch["x"].flatten()
    x = steps.flatten().to_numpy(zero_copy_only=False).astype(np.float32)
    x = x.reshape(len(batch["x"]), len(steps) // len(batch["x"]), -1)
    number = lambda name, kind: batch[name].to_numpy(zero_copy_only=False).astype(kind)
    return x, number("component_idx", np.int64), number("y", np.float32), number("weight", np.float32)


# ---- Spark training loop ----------------------------------------------------------------

_COLUMNS = ("x", "component_idx", "y", "weight")
#: Tasks that add up the weights of all others before the driver does.
_ADDERS = 16


@dataclass
class RecurrentModel:
    params: dict
    cfg: dict
    history: list = field(default_factory=list)
    best_epoch: int = 0


def spread(windows: DataFrame) -> DataFrame:
    """The windows in at least as many partitions as there are cores, since small tables come in few files."""
    cores = windows.sparkSession.sparkContext.defaultParallelism
    return windows if windows.rdd.getNumPartitions() >= cores else windows.repartition(cores)


def _averaged(parts: DataFrame) -> dict:
    """Per model: its weights, averaged over partitions by their rows, and its summed errors.

    Partitions' weights are added up in tasks, in two steps, so that the driver gets each model once.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row in batch.to_pylist():
                p, sums = _unpack(row["weights"]), np.array(row["sums"])
                if row["id"] in totals:
                    known, before = totals[row["id"]]
                    p, sums = {k: v + known[k] for k, v in p.items()}, sums + before
                totals[row["id"]] = p, sums
        for number, (p, sums) in totals.items():
            yield _packed_row(number, p, sums)

    added = parts.repartition(_ADDERS).mapInArrow(add, _PART).repartition(_ADDERS, "id").mapInArrow(add, _PART)
    return {row["id"]: ({k: v / np.float32(row["sums"][3]) for k, v in _unpack(row["weights"]).items()}, row["sums"])
            for row in added.collect()}


_PART = "id int, weights binary, sums array<double>"


def _packed_row(number: int, p: dict, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"id": number, "weights": _pack(p), "sums": sums.tolist()}], pa.schema(
        [("id", pa.int32()), ("weights", pa.binary()), ("sums", pa.list_(pa.float64()))]))


def _train_partitions(windows: DataFrame, bc, cfgs: dict, rates: dict, epoch: int, over) -> DataFrame:
    """One pass over the windows, in which every partition trains each model on its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = {}
        for batch in batches:
            if batch.num_rows:
                arrays = _arrays(batch)
                for number, p in bc.value.items():
                    if number not in models:
                        seed = int(cfgs[number]["seed"]) * 1000 + epoch * 7919 + int(arrays[1][0])
                        models[number] = Adam(p, cfgs[number], rates[number], seed, over)
                    models[number].pass_over(*arrays)
        for number, adam in models.items():
            yield _packed_row(number, {k: v * np.float32(adam.sums[3]) for k, v in adam.p.items()}, adam.sums)
    return windows.select(*_COLUMNS).mapInArrow(run, _PART)


def _scored(windows: DataFrame, bc, cfgs: dict, over) -> dict:
    """Per model: weighted loss and mean absolute error over all windows, (None, None) without any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, c, t, w = _arrays(batch)
                errors = {number: forward(p, cfgs[number], x, c)[0] - t for number, p in bc.value.items()}
                yield pa.RecordBatch.from_pylist([{
                    "id": number, "wl": float((_row_loss(e, w, over) * e ** 2).sum()), "w": float(w.sum()),
                    "ae": float(np.abs(e).sum()), "n": len(t)} for number, e in errors.items()])
    sums = windows.select(*_COLUMNS).mapInArrow(run, "id long, wl double, w double, ae double, n long").groupBy("id").agg(
        (F.sum("wl") / F.sum("w")).alias("loss"), (F.sum("ae") / F.sum("n")).alias("mae")).collect()
    return dict.fromkeys(bc.value, (None, None)) | {row["id"]: (row["loss"], row["mae"]) for row in sums}


def _settings(cfg: dict) -> dict:
    return {"cell": "LSTM", "units": 64, "layers": 1, "dropout": 0.2, "embedding_dim": 8, "batch_size": 64,
            "learning_rate": 1e-3, "seed": 42, **cfg}


def _start(cfg: dict, n_components: int, n_features: int) -> dict:
    return init_params(cfg["cell"], n_features, cfg["units"], cfg["layers"], n_components, cfg["embedding_dim"], cfg["seed"])


def fit_side_by_side(train: DataFrame, val: DataFrame | None, starts: dict[int, dict], cfgs: dict[int, dict],
                     epochs: int, patience: int, over: float | None = None, target_span: float = 1.0) -> dict[int, RecurrentModel]:
    """Trains many models in the same passes over the windows, from given weights.

    Each model stops on its own: after ``patience`` epochs without a lower
    loss on ``val`` it keeps its best weights, and later passes leave it out.
    Without ``val`` all run for ``epochs`` and keep their last weights. The
    learning rate halves after four flat epochs. ``target_span`` converts the
    scaled error into days for the history, whose training figures are means
    over the epoch, taken while the weights move.
    """
    spark = train.sparkSession
    models = {k: RecurrentModel(p, cfgs[k]) for k, p in starts.items()}
    now, rates, best = dict(starts), {k: cfgs[k]["learning_rate"] for k in starts}, dict.fromkeys(starts, np.inf)
    flat, since_best = dict.fromkeys(starts, 0), dict.fromkeys(starts, 0)
    for epoch in range(1, epochs + 1):
        bc = spark.sparkContext.broadcast(now)
        trained = _averaged(_train_partitions(train, bc, cfgs, rates, epoch, over))
        bc.unpersist()
        now = {k: trained[k][0] if k in trained else p for k, p in now.items()}
        scores = {}
        if val is not None:
            bc = spark.sparkContext.broadcast(now)
            scores = _scored(val, bc, cfgs, over)
            bc.unpersist()
        for k in list(now):
            wl, w, ae, n = trained[k][1] if k in trained else np.zeros(4)
            loss, mae = scores.get(k, (None, None))
            record = {"epoch": epoch, "loss": float(wl / w) if w else None, "mae": float(ae / n * target_span) if n else None,
                      "val_loss": loss, "val_mae": None if mae is None else mae * target_span}
            models[k].history.append(record)
            monitored = record["loss"] if val is None else loss
            if monitored is not None and monitored < best[k] - 1e-9:
                best[k], flat[k], since_best[k] = monitored, 0, 0
                models[k].params, models[k].best_epoch = now[k], epoch
            else:
                flat[k], since_best[k] = flat[k] + 1, since_best[k] + 1
                if flat[k] >= 4:
                    rates[k], flat[k] = max(rates[k] / 2, 1e-6), 0
            if val is None:
                models[k].params, models[k].best_epoch = now[k], epoch
            elif since_best[k] >= patience:
                del now[k]
        if not now:
            break
    return models


def fit_recurrent(train: DataFrame, val: DataFrame | None, n_components: int, n_features: int, cfg: dict,
                  epochs: int = 30, patience: int = 6, over: float | None = None,
                  target_span: float = 1.0) -> RecurrentModel:
    """Train one model with early stopping on ``val`` (or for ``epochs`` when ``val`` is None)."""
    cfg = _settings(cfg)
    return fit_side_by_side(train, val, {0: _start(cfg, n_components, n_features)}, {0: cfg}, epochs, patience, over, target_span)[0]


def search_errors(windows: DataFrame, cuts: list[tuple], trials: list[dict], n_components: int, n_features: int,
                  epochs: int = 2, patience: int = 1) -> dict[tuple[int, int], float]:
    """Mean absolute error (scaled) of each trial's settings on each fold, by (trial, fold) positions.

    ``cuts`` holds the first and last validation date of each fold; it trains
    on all windows of earlier dates. All trials are trained side by side. As
    each fold's training windows hold those of the fold before, its models
    start from the weights that the fold before ended with. A fold without
    windows has no error.
    """
    cfgs = {k: _settings(t) for k, t in enumerate(trials)}
    weights, errors = {k: _start(cfg, n_components, n_features) for k, cfg in cfgs.items()}, {}
    for fold, (first, last) in enumerate(cuts):
        train = spread(windows.where(F.col("date") < F.lit(first)).select(*_COLUMNS)).persist()
        val = spread(windows.where(F.col("date").between(F.lit(first), F.lit(last))).select(*_COLUMNS)).persist()
        if not train.isEmpty():
            for k, model in fit_side_by_side(train, val, weights, cfgs, epochs, patience).items():
                weights[k] = model.params
                if model.best_epoch:
                    errors[k, fold] = model.history[model.best_epoch - 1]["val_mae"]
        train.unpersist()
        val.unpersist()
    return errors


def predict_scaled(model: RecurrentModel, windows: DataFrame) -> DataFrame:
    """Windows with ``prediction`` (scaled target units), scored in Arrow batches on the executors."""
    bc = windows.sparkSession.sparkContext.broadcast(model.params)
    cfg = model.cfg

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, c, _, _ = _arrays(batch)
                y = forward(bc.value, cfg, x, c)[0].astype(np.float64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(y)], names=[*batch.schema.names, "prediction"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in windows.schema)
    return windows.mapInArrow(run, f"{fields}, prediction double")
