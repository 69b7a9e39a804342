"""Distributed fitting and scoring of the travel-time network on Spark.

Training rows are encoded once (numeric features standardized, categorical
features as vocabulary indices) and cached across executors. Two schedules fit
the weights, chosen by ``FitSettings.schedule`` alone:

* ``averaged``: one Spark job per epoch, however many rows there are. Every
  partition streams its rows through local Adam in full batches, and the
  weights and moments are averaged by rows. Made for large tables: the cached
  rows are packed into blocks of arrays, so that an epoch converts none of them,
  and gradients are computed in single precision and added up in double.
* ``synchronous``: one Spark job per batch with the update of plain mini-batch
  training on one machine, independent of the partitioning. Rows are cut into
  consecutive batches in file order, which are cached as blocks of arrays;
  tasks emit gradient sums of the current weights and the driver applies the
  Adam step.

In both, the driver receives only sums of one value per weight, and the
validation loss of an epoch comes from the next epoch's first job, since both
use the same weights.

Scoring is a forward pass over Arrow batches of the encoded features, with the
weights shipped in the task closure; it appends ``loc`` / ``scale`` or the quantile
array to every row.
"""

from __future__ import annotations

import json
import math
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import StorageLevel, inheritable_thread_target

from ridetime.functions.distributions import dist_mean, dist_std
from ridetime.ml.network import (Adam, NetworkSpec, flatten, forward, head_values, init_params, param_shapes,
                                 penalty, softplus_inverse, summed_loss, summed_loss_and_grads,
                                 unflatten, MIN_SCALE)
from ridetime.operators.encoders import category_index, standardize, vocabulary
from ridetime.operators.ranking import range_partitions
from ridetime.operators.stats import STATS_SCHEMA, feature_stats, stats_dict
from ridetime.session import _fs_path, is_complete, ship_package
from ridetime.sources.splits import FILE_ORDER, assign_batches, take_rows

NUMERIC = ["trip_distance", "time", "pickup_lon", "pickup_lat", "pickup_area",
           "dropoff_lon", "dropoff_lat", "dropoff_area"]
ONE_HOT = ["passenger_count", "vendor_id", "weekday", "month"]

HISTORY_SCHEMA = "epoch int, loss double, val_loss double, learning_rate double, checkpointed boolean"


@dataclass
class FitSettings:
    """Settings of a fit: features, network, regularisation, optimiser, schedule and checkpoint rules."""
    family: str = "lognormal"
    levels: list[float] = field(default_factory=lambda: [0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95])
    numeric_features: list[str] = field(default_factory=lambda: list(NUMERIC))
    one_hot_features: list[str] = field(default_factory=lambda: list(ONE_HOT))
    embedded_features: list[str] = field(default_factory=list)
    embedding_dim: int = 10
    layer_sizes: list = field(default_factory=lambda: [32, [32, 32], 8])
    l2: float = 0.001
    dropout: float = 0.0
    dropout_min_layer_size: int = 12
    learning_rate: float = 0.001
    batch_size: int = 65_536
    epochs: int = 100
    reduce_lr_patience: int | None = 100
    reduce_lr_factor: float = 0.2
    reduce_lr_min_delta: float = 1e-4
    early_stopping_patience: int | None = 250
    period: int = 10
    seed: int = 7
    partitions: int | None = None
    # "synchronous": one Spark job per batch, the single-machine update rule;
    # "averaged": one job per epoch, local Adam per partition, weights averaged by rows
    schedule: str = "synchronous"
    # a new order of the batches in every epoch; their rows stay together
    shuffle: bool = True


def _stats_lookup(stats) -> dict:
    return stats if isinstance(stats, dict) else stats_dict(stats)


def encode_columns(df: DataFrame, settings: FitSettings, stats: dict) -> DataFrame:
    """Add ``_num`` (standardized numerics) and ``_idx`` (vocabulary indices, 0 = unknown)."""
    num = F.array(*[standardize(c, stats[c]["mean"], stats[c]["variance"]) for c in settings.numeric_features])
    cats = settings.one_hot_features + settings.embedded_features
    idx = (F.array(*[category_index(c, stats[c]) for c in cats])
           if cats else F.array().cast("array<int>"))
    return df.withColumns({"_num": num, "_idx": idx})


def _arrow_inputs(batch: pa.RecordBatch, n_num: int, n_idx: int):
    num_col = batch.column(batch.schema.get_field_index("_num"))
    idx_col = batch.column(batch.schema.get_field_index("_idx"))
    n = batch.num_rows
    num = num_col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, n_num)
    if n_idx:
        idx = idx_col.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, n_idx)
    else:
        idx = np.zeros((n, 0), dtype=np.int64)
    return num, idx


def _sum_arrays(batches):
    acc = None
    for b in batches:
        if b.num_rows == 0:
            continue
        col = b.column(0)
        m = col.flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1).sum(axis=0)
        acc = m if acc is None else acc + m
    if acc is not None:
        yield pa.RecordBatch.from_arrays([pa.array([acc.tolist()], type=pa.list_(pa.float64()))], names=["sums"])


def fixed_batches(parts, size: int):
    """Regroup tuples of equally long arrays into consecutive batches of ``size`` rows, the last one short."""
    held, n = [], 0
    for part in parts:
        held.append(part)
        n += len(part[0])
        if n >= size:
            whole = [np.concatenate(c) for c in zip(*held)]
            full = n - n % size
            for start in range(0, full, size):
                yield tuple(c[start:start + size] for c in whole)
            held, n = [tuple(c[full:] for c in whole)], n - full
    if n:
        yield tuple(np.concatenate(c) for c in zip(*held))


PACKED_ROWS = 65_536
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
PACKED_SCHEMA = "num binary, idx binary, y binary, held_out binary, train_rows bigint"


def pack_rows(table: DataFrame, n_num: int, n_idx: int) -> DataFrame:
    """The encoded rows of each partition, in their order, as blocks of up to ``PACKED_ROWS`` rows.

    A block holds the features in single precision, row by row, and the vocabulary indices column by column.
    """
    def pack(batches):
        def parts():
            for b in batches:
                if b.num_rows:
                    num, idx = _arrow_inputs(b, n_num, n_idx)
                    y, batch_id = (b.column(c).to_numpy(zero_copy_only=False) for c in ("y", "batch_id"))
                    yield num.astype(np.float32), idx.astype(np.int32), y.astype(np.float32), batch_id < 0

        for block in fixed_batches(parts(), PACKED_ROWS):
            columns = [pa.array([c.tobytes("F" if c is block[1] else "C")], type=pa.binary()) for c in block]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([int((~block[3]).sum())])],
                                             names=["num", "idx", "y", "held_out", "train_rows"])

    return table.mapInArrow(pack, PACKED_SCHEMA)


@contextmanager
def block_by_block(spark: SparkSession):
    """Hand packed blocks to Python one at a time; by default a task would first gather up to 10,000 of them."""
    previous = spark.conf.get(ARROW_BATCH_CONF)
    spark.conf.set(ARROW_BATCH_CONF, "1")
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_CONF, previous)


def packed_rows(batches, n_num: int, n_idx: int):
    """The blocks of :func:`pack_rows`, as the arrays ``num``, ``idx``, ``y`` and ``held_out``."""
    for b in batches:
        for i in range(b.num_rows):
            num, idx, y, held_out = (np.frombuffer(b.column(c)[i].as_buffer(), dtype=t) for c, t in
                                     (("num", np.float32), ("idx", np.int32), ("y", np.float32), ("held_out", np.bool_)))
            yield num.reshape(len(y), n_num), idx.reshape(n_idx, len(y)).T, y, held_out


def pack_batches(table: DataFrame, n_num: int, n_idx: int) -> DataFrame:
    """The encoded rows of each partition, in double precision, as one block per run of rows of one batch.

    Rows sorted by batch give few blocks; none holds more rows than Spark hands to Python at once.
    """
    def pack(batches):
        for b in batches:
            if b.num_rows:
                num, idx = _arrow_inputs(b, n_num, n_idx)
                y, batch_id = (b.column(c).to_numpy(zero_copy_only=False) for c in ("y", "batch_id"))
                cuts = np.flatnonzero(np.diff(batch_id)) + 1
                blocks = [pa.array([part.tobytes() for part in np.split(c, cuts)], type=pa.binary())
                          for c in (num, idx.astype(np.int32), y)]
                yield pa.RecordBatch.from_arrays([pa.array(batch_id[[0, *cuts]]), *blocks], names=["batch_id", "num", "idx", "y"])

    return table.mapInArrow(pack, "batch_id bigint, num binary, idx binary, y binary")


def packed_batches(batches, n_num: int, n_idx: int):
    """The blocks of :func:`pack_batches`, as a batch id and the arrays ``num``, ``idx`` and ``y``."""
    for b in batches:
        for i in range(b.num_rows):
            num, idx, y = (np.frombuffer(b.column(c)[i].as_buffer(), dtype=t)
                           for c, t in (("num", np.float64), ("idx", np.int32), ("y", np.float64)))
            yield b.column("batch_id")[i].as_py(), num.reshape(len(y), n_num), idx.reshape(len(y), n_idx), y


def shuffled(items, rng, held_items: int = 8):
    """The items in random order, as far as a buffer of ``held_items`` of them allows."""
    held = []
    for item in items:
        held.append(item)
        if len(held) == held_items:
            yield held.pop(int(rng.integers(held_items)))
    for i in rng.permutation(len(held)):
        yield held[i]


def tree_sum(partial: DataFrame, size: int, fan_in: int = 64, partitions: int | None = None) -> np.ndarray:
    """Element-wise sum of one ``sums`` array per task, reduced in a tree so the driver gets few rows.

    With many tasks, arrays are first shuffled into groups of about ``fan_in``
    and summed there; each level cuts the row count by that factor.
    ``partitions`` (the task count, when known) saves planning the frame twice.
    """
    n = partitions if partitions is not None else partial.rdd.getNumPartitions()
    while n > fan_in:
        n = max(1, -(-n // fan_in))
        partial = partial.repartition(n).mapInArrow(_sum_arrays, "sums array<double>")
    vec = np.zeros(size)
    for r in partial.collect():
        vec += np.asarray(r["sums"], dtype=np.float64)
    return vec


def adapted_stats(train: DataFrame, settings: FitSettings, max_tokens: int | None = None) -> dict:
    """Statistics learned from the train rows when none are given.

    Numeric features get mean and population variance; categorical features a
    vocabulary in descending frequency (ties to the larger value), keeping
    ``max_tokens - 1`` values when a cap is set, since slot 0 is for unknowns.
    """
    from ridetime.operators.stats import frequency_vocabulary
    cats = settings.one_hot_features + settings.embedded_features
    stats = stats_dict(feature_stats(train, settings.numeric_features))
    texts = [c for c in cats if isinstance(train.schema[c].dataType, T.StringType)]
    for names, kind, slot in (([c for c in cats if c not in texts], "int", "int_vocabulary"),
                              (texts, "string", "str_vocabulary")):
        vocab = frequency_vocabulary(train, names, max_tokens, kind).collect() if names else []
        for c in names:
            ordered = sorted((r for r in vocab if r.feature == c), key=lambda r: r.position)
            stats[c] = {"mean": None, "variance": None, "int_vocabulary": None, "str_vocabulary": None,
                        slot: [r.value for r in ordered]}
    return stats


def objective_grads(spec: NetworkSpec, params: dict, sums: dict, n: float) -> dict:
    """Gradients of the mean loss over ``n`` rows plus the weight penalty, from summed row gradients."""
    grads = {k: v / max(n, 1.0) for k, v in sums.items()}
    for k in grads:
        if k.startswith("dense_") and k.endswith("/kernel"):
            grads[k] = grads[k] + 2.0 * spec.l2 * params[k]
    return grads


class TravelTimeModel:
    """A fitted network with its encoder statistics; appends predictions to rows.

    ``output``: ``params`` appends ``loc`` and ``scale`` (distribution heads) or
    ``quantiles`` (quantile head); ``mean_std`` appends ``mean_value`` and ``std``.
    """

    def __init__(self, spec: NetworkSpec, params: dict, stats: dict, settings: FitSettings,
                 history: list[dict] | None = None, output: str = "params"):
        self.spec, self.params, self.stats, self.settings = spec, params, stats, settings
        self.history = history or []
        self.output = output

    # scoring ---------------------------------------------------------------------------------
    def predict_raw(self, df: DataFrame) -> DataFrame:
        """Append the head values: ``loc``, ``scale`` or ``quantiles``."""
        ship_package(df.sparkSession)
        enc = encode_columns(df, self.settings, self.stats)
        spec, names = self.spec, list(param_shapes(self.spec))
        pvec = flatten(self.params, names)
        n_num = len(self.settings.numeric_features)
        n_idx = len(self.settings.one_hot_features) + len(self.settings.embedded_features)
        quantile = spec.family == "quantile"
        spec_json = spec.to_json()

        def score(num: pa.Array, idx: pa.Array) -> pa.Array:
            n, local_spec = len(num), NetworkSpec.from_json(spec_json)
            num = num.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, n_num)
            idx = idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(n, n_idx)
            head = head_values(local_spec, forward(local_spec, unflatten(pvec, local_spec), num, idx)[0])
            if quantile:
                values = pa.FixedSizeListArray.from_arrays(pa.array(head.ravel()), head.shape[1]).cast(pa.list_(pa.float64()))
                return pa.StructArray.from_arrays([values], ["quantiles"])
            return pa.StructArray.from_arrays([pa.array(h) for h in head], ["loc", "scale"])

        # only the encoded features cross into Python; the other columns wait in the JVM
        fields = ["quantiles"] if quantile else ["loc", "scale"]
        head = F.arrow_udf(score, "quantiles array<double>" if quantile else "loc double, scale double")("_num", "_idx")
        return enc.withColumn("_head", head).select(*[F.col(f"`{c}`") for c in df.columns], *[F.col("_head")[f].alias(f) for f in fields])

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.predict_raw(df)
        if self.output == "mean_std":
            if self.spec.family == "quantile":
                raise ValueError("mean_value and std need a distribution model")
            fam = F.lit(self.spec.family)
            out = out.withColumns({"mean_value": dist_mean(fam, "loc", "scale"),
                                   "std": dist_std(fam, "loc", "scale")}).drop("loc", "scale")
        return out

    def as_servable(self) -> "TravelTimeModel":
        """The same model answering ``mean_value`` and ``std`` for the raw features."""
        return TravelTimeModel(self.spec, self.params, self.stats, self.settings, self.history, output="mean_std")

    def penalty(self) -> float:
        return penalty(self.spec, self.params)

    # persistence -----------------------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write settings, architecture and head constants, weights, statistics and history."""
        meta = {"format": 1, "output": self.output, "spec": json.loads(self.spec.to_json()),
                "settings": self.settings.__dict__}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(f"{path}/metadata")
        rows = [(k, list(v.shape), v.ravel().tolist()) for k, v in self.params.items()]
        spark.createDataFrame(rows, "name string, shape array<int>, values array<double>").coalesce(1) \
            .write.mode("errorifexists").parquet(f"{path}/weights")
        st = [(k, v["mean"], v["variance"], v["int_vocabulary"], v["str_vocabulary"]) for k, v in self.stats.items()]
        spark.createDataFrame(st, STATS_SCHEMA).coalesce(1).write.mode("errorifexists").json(f"{path}/feature_stats")
        spark.createDataFrame(self._history_rows(), HISTORY_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{path}/history")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TravelTimeModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        spec = NetworkSpec(**meta["spec"])
        settings = FitSettings(**meta["settings"])
        params = {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(r["shape"])
                  for r in spark.read.parquet(f"{path}/weights").collect()}
        stats = stats_dict(spark.read.schema(STATS_SCHEMA).json(f"{path}/feature_stats"))
        history = [r.asDict() for r in spark.read.parquet(f"{path}/history").orderBy("epoch").collect()]
        return TravelTimeModel(spec, params, stats, settings, history, output=meta.get("output", "params"))

    def _history_rows(self):
        f = lambda v: None if v is None else float(v)
        return [(int(h["epoch"]), f(h["loss"]), f(h["val_loss"]), f(h["learning_rate"]), bool(h["checkpointed"]))
                for h in self.history]

    def history_frame(self, spark: SparkSession) -> DataFrame:
        """Per-epoch history: losses with penalty, learning rate in force, checkpoint flag."""
        return spark.createDataFrame(self._history_rows(), HISTORY_SCHEMA)


class TravelTimeEstimator:
    """Fits :class:`TravelTimeModel` on rows with a ``split`` column (train and validation).

    With ``checkpoint_dir`` (a folder every node can read), a fit writes each
    checkpoint there with the optimiser and rule state, and one that finds
    checkpoints resumes after the latest, so losing the driver costs at most
    ``period`` epochs. A resumed fit gives the same weights and history as an
    uninterrupted one.

    With ``initial``, a fitted model, the fit goes on from its weights and keeps
    its network and statistics; values new to them count as unknown.
    """

    def __init__(self, settings: FitSettings | None = None, stats=None, checkpoint_dir: str | None = None,
                 initial: TravelTimeModel | None = None):
        self.initial = initial
        self.settings = settings or FitSettings()
        self.stats = stats
        self.checkpoint_dir = checkpoint_dir.rstrip("/") if checkpoint_dir else None

    # encoded training table ------------------------------------------------------------------
    def _training_table(self, rows: DataFrame, stats: dict) -> DataFrame:
        s = self.settings
        train = rows.where(F.col("split") == "train")
        averaged = s.schedule == "averaged"
        if averaged:  # every partition cuts its own batches
            train = train.withColumn("batch_id", F.lit(0).cast("bigint"))
        else:
            train = assign_batches(take_rows(train, -1), s.batch_size)
        val = rows.where(F.col("split") == "validation").withColumn("batch_id", F.lit(-1).cast("bigint"))
        cols = s.numeric_features + s.one_hot_features + s.embedded_features
        both = train.select(*cols, "target", "batch_id", *FILE_ORDER).unionByName(
            val.select(*cols, "target", "batch_id", *FILE_ORDER))
        # blocks of the averaged schedule hold single precision, so no more is moved
        enc = encode_columns(both, s, stats).select(
            F.col("_num").cast("array<float>" if averaged else "array<double>"), "_idx",
            F.col("target").cast("double").alias("y"), "batch_id", *FILE_ORDER)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        # a multiple of the cores, or most of them would wait for the last few tasks of every epoch
        n_parts = s.partitions or -(-range_partitions(enc, cores) // cores) * cores
        # spread every file over all partitions in random order, clustered by batch for cache pruning
        enc = enc.withColumn("_spread", F.xxhash64(*[F.col(c) for c in FILE_ORDER]))
        order = ["batch_id", "_spread"]
        if averaged:
            # the same order as one number, which Spark sorts without comparing rows; validation rows come first
            order = [F.shiftright("_spread", 2) + F.col("batch_id") * F.lit(2**62)]
        table = enc.repartition(n_parts, "_spread").sortWithinPartitions(*order).select("_num", "_idx", "y", "batch_id")
        if averaged:
            table = pack_rows(table, len(s.numeric_features), len(s.one_hot_features) + len(s.embedded_features))
        table._ridetime_parts = n_parts
        return table

    def _head_constants(self, rows: DataFrame) -> tuple[list[float], list[float]]:
        s = self.settings
        y = F.col("target").cast("double")
        train = rows.where(F.col("split") == "train")
        # only the quantile head starts from quantiles, which take a sketch of all rows
        quantiles = [F.percentile_approx(y, list(s.levels), 10_000).alias("q")] if s.family == "quantile" else []
        agg = train.agg(F.avg(y).alias("m"), F.stddev_pop(y).alias("sd"),
                        F.avg(F.log(y)).alias("lm"), F.stddev_pop(F.log(y)).alias("lsd"), *quantiles).first()
        if s.family == "lognormal":
            return [1.0, 1.0], [agg["lm"], softplus_inverse(max(agg["lsd"] - MIN_SCALE, 1e-3))]
        if s.family == "normal":
            sd = max(agg["sd"], 1e-3)
            return [sd, sd], [agg["m"], softplus_inverse(max(sd - MIN_SCALE, 1e-3))]
        q = [float(v) for v in agg["q"]]
        sd = max(agg["sd"], 1e-3)
        offsets = [q[0]] + [softplus_inverse(max(q[i] - q[i - 1], 1e-3)) for i in range(1, len(q))]
        return [sd] * len(q), offsets

    # one step --------------------------------------------------------------------------------
    @staticmethod
    def _step_sums(table: DataFrame, spec: NetworkSpec, params: dict, batch_id: int | None,
                   with_val: bool, seed: int, step: int):
        """Gradient sums over one batch, and the validation loss sum if asked; one Spark job.

        ``table`` holds encoded rows or their blocks from :func:`pack_batches`.
        """
        names = list(param_shapes(spec))
        pvec = flatten(params, names)
        size = pvec.size
        spec_json = spec.to_json()
        n_num = spec.n_numeric
        n_idx = len(spec.one_hot_sizes) + len(spec.embed_sizes)
        train_dropout = spec.dropout > 0

        def grads(batches):
            from pyspark import TaskContext
            local_spec = NetworkSpec.from_json(spec_json)
            p = unflatten(pvec, local_spec)
            ctx = TaskContext.get()
            rng = (np.random.default_rng([seed, step, ctx.partitionId() if ctx else 0])
                   if train_dropout else None)
            acc = np.zeros(size + 4)
            for bid, num, idx, y in packed_batches(batches, n_num, n_idx):
                if bid < 0:
                    acc[size + 2:] += len(y), summed_loss(local_spec, p, num, idx, y)
                else:
                    loss, sums = summed_loss_and_grads(local_spec, p, num, idx, y, rng)
                    acc[:size] += flatten(sums, names)
                    acc[size:size + 2] += len(y), loss
            if acc[size] or acc[size + 2]:
                yield pa.RecordBatch.from_arrays([pa.array([acc.tolist()], type=pa.list_(pa.float64()))],
                                                 names=["sums"])

        cond = None
        if batch_id is not None:
            cond = F.col("batch_id") == batch_id
        if with_val:
            cond = (F.col("batch_id") < 0) if cond is None else (cond | (F.col("batch_id") < 0))
        chosen = table.where(cond)
        if "_num" in table.columns:
            chosen = pack_batches(chosen, n_num, n_idx)
        partial = chosen.mapInArrow(grads, "sums array<double>")
        vec = tree_sum(partial, size + 4, partitions=getattr(table, "_ridetime_parts", None))
        return unflatten(vec[:size], spec), vec[size], vec[size + 1], vec[size + 2], vec[size + 3]

    # fit -------------------------------------------------------------------------------------
    def build_spec(self, stats: dict, head_scale, head_offset) -> NetworkSpec:
        s = self.settings
        sizes = lambda feats: [len(vocabulary(stats[c])) + 1 for c in feats]
        return NetworkSpec(n_numeric=len(s.numeric_features), one_hot_sizes=sizes(s.one_hot_features),
                           embed_sizes=sizes(s.embedded_features), embedding_dim=s.embedding_dim,
                           layer_sizes=s.layer_sizes, family=s.family, levels=list(s.levels), l2=s.l2,
                           dropout=s.dropout, dropout_min_layer_size=s.dropout_min_layer_size,
                           head_scale=list(head_scale), head_offset=list(head_offset))

    def prepare(self, rows: DataFrame):
        """Statistics, network spec, initial weights and the cached encoded table."""
        s = self.settings
        ship_package(rows.sparkSession)
        if self.initial is not None:
            stats = self.initial.stats
        elif self.stats is None:
            stats = adapted_stats(rows.where(F.col("split") == "train"), s)
        else:
            stats = _stats_lookup(self.stats)
        if self.initial is not None:
            spec = replace(self.initial.spec, l2=s.l2, dropout=s.dropout)
            params = {k: v.copy() for k, v in self.initial.params.items()}
        else:
            spec = self.build_spec(stats, *self._head_constants(rows))
            params = init_params(spec, s.seed)
        table = self._training_table(rows, stats).persist(StorageLevel.MEMORY_AND_DISK)
        if s.schedule == "averaged":
            n = table.agg(F.sum("train_rows")).first()[0]
            return stats, spec, params, table, {0: n} if n else {}
        counts = {r["batch_id"]: r["n"] for r in
                  table.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
        return stats, spec, params, table, counts

    def fit(self, rows: DataFrame) -> TravelTimeModel:
        s = self.settings
        stats, spec, params, table, counts = self.prepare(rows)
        try:
            if not any(b >= 0 for b in counts):
                raise ValueError("no training rows")
            if s.schedule == "averaged":
                params, history = self._train_averaged(table, spec, params)
            elif s.schedule == "synchronous":
                # a step then reads a few blocks, where it would convert thousands of rows
                rows, table = table, pack_batches(table, spec.n_numeric, len(spec.one_hot_sizes) + len(spec.embed_sizes))
                table._ridetime_parts = rows._ridetime_parts
                try:
                    table.persist(StorageLevel.MEMORY_AND_DISK).count()
                finally:
                    rows.unpersist()
                params, history = self._train(table, spec, params, counts)
            else:
                raise ValueError(f"unknown schedule {s.schedule!r}")
        finally:
            table.unpersist()
        return TravelTimeModel(spec, params, stats, s, history)

    def _train(self, table, spec, params, counts):
        s = self.settings
        batch_ids = sorted(b for b in counts if b >= 0)
        opt = Adam()
        self._reset_rules()
        history, checkpoints = [], {}
        step, start, stopped = 0, 1, False
        spark = table.sparkSession
        resumed = self._load_checkpoints(spark, spec) if self.checkpoint_dir else None
        if resumed is not None:
            params, history, checkpoints, step, stopped = resumed(opt)
            start = history[-1]["epoch"] + 1
        for epoch in range(start, s.epochs + 1):
            if stopped:
                break
            order = np.random.default_rng([s.seed, epoch]).permutation(batch_ids) if s.shuffle else batch_ids
            n_sum, loss_sum, pen_sum = 0.0, 0.0, 0.0
            for k, b in enumerate(order):
                # a resumed fit has already validated the epoch before ``start``
                with_val = k == 0 and epoch > start
                gsum, n, lsum, nv, lv = self._step_sums(table, spec, params, int(b), with_val, s.seed, step)
                if with_val:
                    # validation of the previous epoch, computed in this epoch's first step
                    val_loss = (lv / nv if nv else math.nan) + penalty(spec, params)
                    self._close_epoch(history, checkpoints, epoch - 1, val_loss, params)
                    stop = self._apply_rules(history[-1])
                    if self.checkpoint_dir and history[-1]["checkpointed"]:
                        self._save_checkpoint(spark, params, opt, history, step, stop)
                    if stop:
                        break
                pen_sum += penalty(spec, params) * n
                n_sum += n
                loss_sum += lsum
                opt.step(params, objective_grads(spec, params, gsum, n), self._lr)
                step += 1
            else:
                history.append({"epoch": epoch, "loss": (loss_sum + pen_sum) / max(n_sum, 1.0),
                                "val_loss": None, "learning_rate": self._lr, "checkpointed": False})
                continue
            break
        return self._finish(table, spec, params, history, checkpoints, step)

    # checkpoints in a shared folder --------------------------------------------------------
    def _save_checkpoint(self, spark: SparkSession, params, opt, history, step: int, stopped: bool) -> None:
        """Write weights, Adam moments and the schedule state after a checkpointed epoch.

        Every write goes to a new folder; the state file is written last and
        marks the checkpoint complete.
        """
        epoch = history[-1]["epoch"]
        d = f"{self.checkpoint_dir}/epoch-{epoch:05d}-{uuid.uuid4().hex[:8]}"
        rows = [(kind, k, list(v.shape), v.ravel().tolist())
                for kind, arrays in (("param", params), ("m", opt.m), ("v", opt.v)) for k, v in arrays.items()]
        spark.createDataFrame(rows, "kind string, name string, shape array<int>, values array<double>") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{d}/arrays")
        state = {"step": step, "t": opt.t, "lr": self._lr, "plateau": [self._plateau_best, self._plateau_wait],
                 "stop": [self._stop_best, self._stop_wait], "stopped": bool(stopped), "history": history}
        spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1) \
            .write.mode("errorifexists").text(f"{d}/state")

    def _load_checkpoints(self, spark: SparkSession, spec: NetworkSpec):
        """The latest complete checkpoint, as a function that restores the optimiser; None when there is none."""
        fs, jpath = _fs_path(spark, self.checkpoint_dir)
        if not fs.exists(jpath):
            return None
        found = {}
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.startswith("epoch-") and is_complete(spark, f"{self.checkpoint_dir}/{name}/state"):
                found.setdefault(int(name.split("-")[1]), name)
        if not found:
            return None
        shapes = param_shapes(spec)

        def arrays(name: str) -> dict:
            out = {"param": {}, "m": {}, "v": {}}
            for r in spark.read.parquet(f"{self.checkpoint_dir}/{name}/arrays").collect():
                out[r["kind"]][r["name"]] = np.asarray(r["values"], dtype=np.float64).reshape(r["shape"])
            return out

        last = max(found)
        state = json.loads(spark.read.text(f"{self.checkpoint_dir}/{found[last]}/state").first()["value"])
        latest = arrays(found[last])
        if set(latest["param"]) != set(shapes):
            raise ValueError(f"checkpoints in {self.checkpoint_dir} belong to another network")
        checkpoints = {e: (latest if e == last else arrays(n))["param"] for e, n in found.items() if e <= last}
        history = state["history"]
        for h in history:
            h["checkpointed"] = h["epoch"] in checkpoints

        def restore(opt: Adam):
            opt.m, opt.v, opt.t = latest["m"], latest["v"], int(state["t"])
            self._lr = float(state["lr"])
            self._plateau_best, self._plateau_wait = float(state["plateau"][0]), int(state["plateau"][1])
            self._stop_best, self._stop_wait = float(state["stop"][0]), int(state["stop"][1])
            params = {k: v.copy() for k, v in latest["param"].items()}
            return params, history, checkpoints, int(state["step"]), bool(state["stopped"])
        return restore

    # averaged schedule -----------------------------------------------------------------------
    def _epoch_sums(self, table, spec, params, opt, epoch):
        """One job: every partition runs local Adam over its training rows from the same start.

        Rows stream through in blocks, so a task holds a few training
        batches, not its partition. Returns row-weighted averages of the end
        weights, moments and step count, and the row count and loss sum of
        training and of validation (the latter with the start weights).
        """
        s = self.settings
        names = list(param_shapes(spec))
        pack = lambda arrays: flatten({k: arrays.get(k, np.zeros_like(v)) for k, v in params.items()}, names)
        start = [pack(params), pack(opt.m), pack(opt.v)]
        size, t0, lr, seed, batch_size, shuffle = start[0].size, opt.t, self._lr, s.seed, s.batch_size, s.shuffle
        spec_json = spec.to_json()
        n_num, n_idx = spec.n_numeric, len(spec.one_hot_sizes) + len(spec.embed_sizes)

        def run(batches):
            from pyspark import TaskContext
            local_spec = NetworkSpec.from_json(spec_json)
            first, m, v = (unflatten(a.copy(), local_spec) for a in start)
            p, local = dict(first), Adam()
            local.t, local.m, local.v = t0, m, v
            sums = np.zeros(4)  # training rows and loss, validation rows and loss

            single = lambda arrays: {k: a.astype(np.float32) for k, a in arrays.items()}
            start_weights = single(first)

            def training_rows():
                for num, idx, y, held_out in packed_rows(batches, n_num, n_idx):
                    if held_out.any():
                        sums[2] += held_out.sum()
                        sums[3] += summed_loss(local_spec, start_weights, num[held_out], idx[held_out], y[held_out])
                        num, idx, y = num[~held_out], idx[~held_out], y[~held_out]
                    yield num, idx, y

            rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
            parts = fixed_batches(training_rows(), batch_size)
            for num, idx, y in shuffled(parts, rng) if shuffle else parts:
                loss, grads = summed_loss_and_grads(local_spec, single(p), num, idx, y,
                                                    rng if local_spec.dropout > 0 else None)
                local.step(p, objective_grads(local_spec, p, grads, len(y)), lr)
                sums[:2] += len(y), loss
            if sums.any():
                ends = [flatten(a, names) for a in (p, local.m, local.v)]
                acc = np.concatenate([sums[0] * np.concatenate([*ends, [local.t]]), sums])
                yield pa.RecordBatch.from_arrays([pa.array([acc.tolist()], type=pa.list_(pa.float64()))],
                                                 names=["sums"])

        with block_by_block(table.sparkSession):
            vec = tree_sum(table.mapInArrow(run, "sums array<double>"), 3 * size + 5, partitions=table._ridetime_parts)
        mean = vec[:-4] / vec[-4]
        new_p, new_m, new_v = (unflatten(mean[i * size:(i + 1) * size], spec) for i in range(3))
        return new_p, new_m, new_v, int(round(mean[-1])), *vec[-4:]

    @staticmethod
    def _validation_sums(table, spec, params):
        """Row count and loss sum of the validation rows of a packed table."""
        weights = {k: v.astype(np.float32) for k, v in params.items()}
        n_num, n_idx = spec.n_numeric, len(spec.one_hot_sizes) + len(spec.embed_sizes)

        def run(batches):
            for num, idx, y, held_out in packed_rows(batches, n_num, n_idx):
                if held_out.any():
                    loss = summed_loss(spec, weights, num[held_out], idx[held_out], y[held_out])
                    yield pa.RecordBatch.from_arrays([pa.array([int(held_out.sum())]), pa.array([loss])], names=["n", "loss"])

        n, loss = table.mapInArrow(run, "n bigint, loss double").agg(F.sum("n"), F.sum("loss")).first()
        return n or 0, loss or 0.0

    def _train_averaged(self, table, spec, params):
        """Per-partition Adam with row-weighted averaging of weights and moments, one job per epoch.

        The result depends on how rows are partitioned; the synchronous
        schedule is the partition-independent one.
        """
        s = self.settings
        self._reset_rules()
        opt = Adam()
        history, checkpoints = [], {}
        start, stopped = 1, False
        spark = table.sparkSession
        resumed = self._load_checkpoints(spark, spec) if self.checkpoint_dir else None
        if resumed is not None:
            params, history, checkpoints, _, stopped = resumed(opt)
            start = history[-1]["epoch"] + 1
        for epoch in range(start, s.epochs + 1):
            if stopped:
                break
            pen = penalty(spec, params)
            new_p, new_m, new_v, t, n, loss, n_val, val_loss = self._epoch_sums(table, spec, params, opt, epoch)
            if epoch > start:  # a resumed fit has already validated the epoch before ``start``
                self._close_epoch(history, checkpoints, epoch - 1, (val_loss / n_val if n_val else math.nan) + pen,
                                  params)
                stopped = self._apply_rules(history[-1])
                if self.checkpoint_dir and history[-1]["checkpointed"]:
                    self._save_checkpoint(spark, params, opt, history, opt.t, stopped)
                if stopped:
                    break
            params, opt.m, opt.v, opt.t = new_p, new_m, new_v, t
            history.append({"epoch": epoch, "loss": loss / n + pen, "val_loss": None, "learning_rate": self._lr,
                            "checkpointed": False})
        return self._finish(table, spec, params, history, checkpoints, opt.t)

    def _finish(self, table, spec, params, history, checkpoints, step):
        """Validate and checkpoint the last epoch, then return the weights of the best checkpoint."""
        if history[-1]["val_loss"] is None:
            if self.settings.schedule == "averaged":
                nv, lv = self._validation_sums(table, spec, params)
            else:
                _, _, _, nv, lv = self._step_sums(table, spec, params, None, True, self.settings.seed, step)
            self._close_epoch(history, checkpoints, history[-1]["epoch"],
                              (lv / nv if nv else math.nan) + penalty(spec, params), params)
            self._apply_rules(history[-1])
        history[-1]["checkpointed"] = True
        checkpoints[history[-1]["epoch"]] = {k: v.copy() for k, v in params.items()}
        return checkpoints[self._best_epoch(history)], history

    # schedule rules --------------------------------------------------------------------------
    def _close_epoch(self, history, checkpoints, epoch, val_loss, params):
        h = history[-1]
        assert h["epoch"] == epoch
        h["val_loss"] = float(val_loss)
        if epoch % self.settings.period == 0:
            h["checkpointed"] = True
            checkpoints[epoch] = {k: v.copy() for k, v in params.items()}

    def _apply_rules(self, h) -> bool:
        """Plateau rule (reduce the rate) and early stopping on the epoch's validation loss."""
        s = self.settings
        v = h["val_loss"]
        ok = v is not None and not math.isnan(v)
        if s.reduce_lr_patience is not None:
            if ok and v < self._plateau_best - s.reduce_lr_min_delta:
                self._plateau_best, self._plateau_wait = v, 0
            else:
                self._plateau_wait += 1
                if self._plateau_wait >= s.reduce_lr_patience:
                    self._lr *= s.reduce_lr_factor
                    self._plateau_wait = 0
        if s.early_stopping_patience is not None:
            if ok and v < self._stop_best:
                self._stop_best, self._stop_wait = v, 0
            else:
                self._stop_wait += 1
                if self._stop_wait >= s.early_stopping_patience:
                    return True
        return False

    @staticmethod
    def _best_epoch(history) -> int:
        cands = [h for h in history if h["checkpointed"] and h["val_loss"] is not None
                 and math.isfinite(h["val_loss"])]
        if not cands:
            return history[-1]["epoch"]
        return min(cands, key=lambda h: (h["val_loss"], h["epoch"]))["epoch"]

    def _reset_rules(self):
        self._lr = self.settings.learning_rate
        self._plateau_best, self._plateau_wait = math.inf, 0
        self._stop_best, self._stop_wait = math.inf, 0


def fit_together(estimators: list[TravelTimeEstimator], rows: DataFrame) -> list[TravelTimeModel]:
    """Fit several networks side by side on one encoded copy of ``rows``; each comes out as from its own fit.

    While weights of one network are averaged and its next epoch is planned,
    the cores work for the others. The networks may differ in layers, penalty
    and optimiser, not in features, statistics or head, and use the averaged schedule.
    """
    shared = {repr([s.family, s.levels, s.numeric_features, s.one_hot_features, s.embedded_features, s.partitions, s.schedule])
              for s in (e.settings for e in estimators)}
    if len(shared) != 1 or estimators[0].settings.schedule != "averaged":
        raise ValueError("networks fitted together need the same features and head, and the averaged schedule")
    stats, spec, _, table, counts = estimators[0].prepare(rows)

    def train(estimator: TravelTimeEstimator) -> TravelTimeModel:
        own = estimator.build_spec(stats, spec.head_scale, spec.head_offset)
        params, history = estimator._train_averaged(table, own, init_params(own, estimator.settings.seed))
        return TravelTimeModel(own, params, stats, estimator.settings, history)

    try:
        if not counts:
            raise ValueError("no training rows")
        # set once around all threads, so that none resets it while another plans a job
        with block_by_block(rows.sparkSession), ThreadPool(len(estimators)) as pool:
            return pool.map(inheritable_thread_target(rows.sparkSession)(train), estimators, chunksize=1)
    finally:
        table.unpersist()
