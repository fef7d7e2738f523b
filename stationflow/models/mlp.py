"""A ReLU regression network trained data-parallel with parameter averaging.

Training rows are put in random order once and kept as blocks of numbers.  Each
epoch is one Spark job: the current weights and Adam moments are broadcast, every
partition runs Adam over the mini-batches of one block after the other, and
returns its updated parameters with its row count.  The driver averages them
weighted by rows (Zinkevich et al., 2010).  Only parameters travel to the driver,
and a task holds one block at a time, however many rows there are.
Early stopping watches the squared error on a held-out, hash-selected share
of the training rows, scored by a distributed pass.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
BLOCK_ROWS = 1 << 16


def init_params(n_in: int, layers, seed: int = SEED) -> list:
    rng = np.random.default_rng(seed)
    sizes = [n_in, *layers, 1]
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(6.0 / (a + b))
        params += [rng.uniform(-bound, bound, (a, b)), np.zeros(b)]
    return params


def forward(params, X):
    acts = [X]
    h = X
    n = len(params) // 2
    for k in range(n):
        z = h @ params[2 * k] + params[2 * k + 1]
        h = np.maximum(z, 0.0) if k < n - 1 else z
        acts.append(h)
    return acts


def predict(params, X) -> np.ndarray:
    return forward(params, X)[-1][:, 0]


def grads(params, X, y, alpha: float):
    """The gradient of the penalised half mean squared error, and the sum of squared errors."""
    acts = forward(params, X)
    n = len(params) // 2
    off = acts[-1][:, 0] - y
    delta = off[:, None] / len(y)
    out = [None] * len(params)
    for k in reversed(range(n)):
        out[2 * k] = acts[k].T @ delta + alpha * params[2 * k] / len(y)
        out[2 * k + 1] = delta.sum(axis=0)
        if k:
            delta = (delta @ params[2 * k].T) * (acts[k] > 0)
    return out, float(off @ off)


def pack(arrays) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def unpack(blob: bytes) -> list:
    with np.load(io.BytesIO(blob)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]


def _blocks(rows: DataFrame, features) -> RDD:
    """``rows`` in random order as arrays of up to ``BLOCK_ROWS`` lines: features, then the label."""

    def gather(batches):
        held, n = [], 0
        for batch in batches:
            held.append(batch.to_numpy(np.float32))
            n += len(batch)
            while n >= BLOCK_ROWS:
                lines = np.concatenate(held)
                yield pd.DataFrame({"lines": [lines[:BLOCK_ROWS].tobytes()]})
                held, n = [lines[BLOCK_ROWS:]], n - BLOCK_ROWS
        if n:
            yield pd.DataFrame({"lines": [np.concatenate(held).tobytes()]})

    order = F.xxhash64(F.lit("order"), "station", "datetime_hour")
    mixed = rows.select(*[F.col(c).cast("float") for c in (*features, "label")], order.alias("order"))
    mixed = mixed.repartition(rows.sparkSession.sparkContext.defaultParallelism, "order").sortWithinPartitions("order")
    blocks = mixed.drop("order").mapInPandas(gather, "lines binary").rdd
    return blocks.map(lambda row: np.frombuffer(row["lines"], np.float32).reshape(-1, len(features) + 1))


def _epoch_fn(state_bc, settings):
    def run(blocks):
        params, m, v, step = state_bc.value
        params, m, v = ([a.astype(np.float32) for a in group] for group in (params, m, v))
        rng = np.random.default_rng([settings["seed"], settings["epoch"], TaskContext.get().partitionId()])
        lr, b1, b2, eps = settings["rate"], 0.9, 0.999, 1e-8
        squares, rows, t = 0.0, 0, step
        for lines in blocks:
            X, y = lines[:, :-1], lines[:, -1]
            order = rng.permutation(len(y))
            for s in range(0, len(y), settings["batch"]):
                idx = order[s:s + settings["batch"]]
                g, error = grads(params, X[idx], y[idx], settings["alpha"])
                t += 1
                squares += error
                for i in range(len(params)):
                    m[i] = b1 * m[i] + (1 - b1) * g[i]
                    v[i] = b2 * v[i] + (1 - b2) * g[i] * g[i]
                    params[i] -= lr * (m[i] / (1 - b1 ** t)) / (np.sqrt(v[i] / (1 - b2 ** t)) + eps)
            rows += len(y)
        if rows:
            yield {"rows": rows, "steps": t - step, "loss": squares / rows / 2, "state": [a.astype(float) for a in params + m + v]}
    return run


def _squared_error(params_bc, blocks: RDD) -> float:
    """Mean squared error of the broadcast network over all lines of ``blocks``."""
    def run(lines):
        errors = [predict(params_bc.value, part[:, :-1]) - part[:, -1] for part in np.array_split(lines, -(-len(lines) // 4096))]
        return np.array([sum(float(e @ e) for e in errors), len(lines)])

    squares, rows = blocks.map(run).fold(np.zeros(2), np.add)
    return float(squares / rows) if rows else 0.0


def score(params_bc, df: DataFrame, features, out_col: str = "y_pred") -> DataFrame:
    """``df`` with the network's prediction, computed batch by batch in the tasks."""
    def run(*columns: pd.Series) -> pd.Series:
        return pd.Series(predict(params_bc.value, np.stack([c.to_numpy(float) for c in columns], axis=1)))

    return df.withColumn(out_col, F.pandas_udf(run, "double")(*[F.col(c).cast("double") for c in features]))


def fit(train: DataFrame, features, layers=(128, 64), alpha: float = 1e-4, rate: float = 1e-3,
        batch: int = 4096, epochs: int = 50, patience: int = 5, holdout: float = 0.05, seed: int = SEED):
    """Train on ``train`` (scaled ``features`` and ``label``).

    Returns ``(params, history)`` where history holds one row per epoch: epoch,
    train loss (half mean squared error of the mini-batches, each before its own
    step) and the held-out mean squared error.  Stops after ``patience`` epochs without
    a held-out gain and keeps the best epoch's parameters.
    """
    sc = train.sparkSession.sparkContext
    pick = (F.abs(F.xxhash64(F.lit(seed), "station", "datetime_hour")) % 10000) < int(holdout * 10000)
    fit_rows = _blocks(train.filter(~pick), features).persist(StorageLevel.MEMORY_AND_DISK)
    held = _blocks(train.filter(pick), features).persist(StorageLevel.MEMORY_AND_DISK)
    params = init_params(len(features), layers, seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    step, best, best_params, waited, history = 0, np.inf, params, 0, []
    try:
        for epoch in range(1, epochs + 1):
            state = sc.broadcast((params, m, v, step))
            settings = {"seed": seed, "epoch": epoch, "rate": rate, "alpha": alpha, "batch": batch}
            parts = fit_rows.mapPartitions(_epoch_fn(state, settings)).collect()
            state.unpersist()
            total = sum(r["rows"] for r in parts)
            k = len(params)
            avg = [sum(r["state"][i] * r["rows"] for r in parts) / total for i in range(3 * k)]
            params, m, v = avg[:k], avg[k:2 * k], avg[2 * k:]
            step += int(round(sum(r["steps"] * r["rows"] for r in parts) / total))
            loss = sum(r["loss"] * r["rows"] for r in parts) / total
            pb = sc.broadcast(params)
            held_mse = _squared_error(pb, held)
            pb.unpersist()
            history.append((epoch, float(loss), float(held_mse)))
            if held_mse < best - 1e-4:
                best, best_params, waited = held_mse, params, 0
            else:
                waited += 1
                if waited >= patience:
                    break
    finally:
        fit_rows.unpersist()
        held.unpersist()
    return best_params, history


def save(params, path: str, spark) -> None:
    spark.createDataFrame([(pack(params),)], "params binary").coalesce(1).write.mode("overwrite").parquet(path)


def load(path: str, spark) -> list:
    return unpack(spark.read.parquet(path).first()["params"])
