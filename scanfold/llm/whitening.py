"""Embedding whitening: vectors on the main axes of their spread, each axis with variance one.

Equal vectors are grouped first. The fit takes every distinct vector once, or as often as it occurs, from
one pass for the means and one for the covariance: each task adds up products of its centred vectors, so
what meets in the end is one small matrix a task. Every distinct vector is whitened once, and the rows take
their results from it.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import finite, lists, usable_vectors
from scanfold.session import run_dir

#: Axes with less than this share of the whole variance are taken to have none.
LEAST_SHARE = 1e-12


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The sum of the weights of ``x, weight``, and each dimension's weighted sum, exactly."""

    def run(batches):
        for batch in batches:
            points, weights = _whole(batch.column(0)), batch.column(1).to_numpy()
            totals = [weights.sum(), *(weights @ points)]
            yield pa.record_batch({"at": np.arange(len(totals)), "total": np.array(totals, np.int64)})

    added = vectors.select("x", "weight").mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    n, *dimensions = (int(row["total"]) for row in added.orderBy("at").collect())
    return n, dimensions


def covariance(vectors: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The covariance of ``x, weight`` with divisor ``n``, centred on ``total / n`` before it is multiplied."""

    def run(batches):
        products = np.zeros((len(total), len(total)))
        for batch in batches:
            points, weights = _whole(batch.column(0)), batch.column(1).to_numpy()
            centred = (n * points - total) / n
            products += (centred * weights[:, None]).T @ centred
        yield pa.record_batch({"at": np.arange(products.size), "product": products.reshape(-1)})

    added = vectors.select("x", "weight").mapInArrow(run, "at long, product double").groupBy("at").agg(F.sum("product").alias("product"))
    result = np.zeros(len(total) ** 2)
    for row in added.collect():
        result[row["at"]] = row["product"]
    return result.reshape(len(total), -1) / n


def _squares(deviations: np.ndarray) -> list[Decimal]:
    """Each row's sum of squares, exactly."""
    if len(deviations) and deviations.shape[1] * float(np.abs(deviations).max()) ** 2 >= 2**62:
        deviations = deviations.astype(object)
    return [Decimal(int(square)) for square in (deviations**2).sum(1)]


def whiten(vectors: DataFrame, components: int = 16, by_count: bool = False, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``vectors`` of whole numbers on their first main axes.

    The fit takes each distinct vector once, or with ``by_count`` as often as it occurs. Returns for every
    row and axis: ``key, component`` (from 1, by falling variance), ``n`` (the weight of the fit),
    ``deviation`` (the sum over dimensions of (n * x - sum of x)^2, an exact decimal), ``whitened``,
    ``explained`` (the axis' share of the variance) and ``identity_error`` (the largest difference between
    the covariance of what was whitened and the identity).

    Rows whose vector is null, empty, of an unusual length or holds a null take no part. Rows stay as often
    as they are repeated, and a null key stays null. Axes without variance are left out, so vectors that
    are all equal, or an empty table, give no rows. Other columns of ``vectors`` are ignored.
    """
    spark = vectors.sparkSession
    usable, width, _ = usable_vectors(vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<long>").alias("x")), "x")
    name = [F.xxhash64(F.lit(seed), "x").alias(f"name{seed}") for seed in (1, 2)]
    path = run_dir(spark, "whitening")
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("long")
    usable.groupBy("x").agg(weight.alias("weight")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    values, axes = np.empty(0), np.empty((width, 0))
    if width and distinct.head(1):
        n, dimensions = sums(distinct)
        total = np.array(dimensions, np.int64)
        spread = covariance(distinct, n, total)
        values, axes = np.linalg.eigh(spread)
        used = np.flatnonzero(values > LEAST_SHARE * np.trace(spread))[::-1][:components]
        values, axes = values[used], axes[:, used]
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not len(values):
        return spark.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            deviations = n * _whole(batch.column(3)) - total
            whitened = (deviations / n) @ axes / np.sqrt(values)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(_squares(deviations), pa.decimal128(38)), lists(whitened)], names=["name1", "name2", "weight", "deviation", "x"])

    distinct.select(*name, "weight", "x").mapInArrow(run, "name1 long, name2 long, weight long, deviation decimal(38,0), x array<double>").write.parquet(f"{path}/whitened")
    whitened = spark.read.parquet(f"{path}/whitened")
    error = float(np.abs(covariance(whitened, 1, np.zeros(len(values))) / n - np.eye(len(values))).max())
    shares = [float(value) for value in values / np.trace(spread)]
    rows = usable.select("key", *name).join(whitened.drop("weight"), ["name1", "name2"])
    return rows.select("key", "deviation", F.posexplode("x").alias("at", "whitened")).select(
        F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.array(*map(F.lit, shares)), F.col("at") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding, in steps of 1/64, on the 16 main axes of the distinct ones; ``deviation`` is null beyond 64 bits."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(table.select("vec_id", steps.alias("vector"))).withColumn("deviation", F.col("deviation").try_cast("long"))
