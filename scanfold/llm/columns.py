"""Columns computed by Arrow batches from one input column, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows handled at a time, so that the lists of one step stay small beside the Arrow batch.
ROWS = 1024


def append_columns(
    df: DataFrame, column: str, fields: str, make: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string), computed from ``column`` alone.

    ``make`` is called once in each task and returns the function that turns a slice of ``column``
    into one array per field. Existing columns that have the name of a new one are replaced.
    """
    new = StructType.fromDDL(fields)
    kept = df.drop(*new.names)
    clash = column not in kept.columns
    source = df.select(*(df[c] for c in kept.columns), F.col(column).alias("input of the step")) if clash else kept
    position = len(kept.columns) if clash else kept.columns.index(column)
    width = len(kept.columns)
    schema = StructType(kept.schema.fields + new.fields)
    names = schema.names

    def run(batches):
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                arrays = compute(part.column(position))
                yield pa.RecordBatch.from_arrays([*part.columns[:width], *arrays], names=names)

    return source.mapInArrow(run, schema)


def hashed_share(column: str, share: float, seed: str) -> F.Column:
    """True for about ``share`` of the values of ``column``, the same ones in every run; shares down to 1e-15 count."""
    return F.shiftrightunsigned(F.xxhash64(F.col(column), F.lit(seed)), 11) < int(share * 2**53)


def some_rows(df: DataFrame, rows: int, total: int) -> DataFrame:
    """``rows`` rows of the ``total`` ones in ``df``, drawn evenly, or all if there are fewer."""
    return df.where(F.rand(7) < 2 * rows / max(1, total)).orderBy(F.rand(8)).limit(rows)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists have one length, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.reshape(-1))


def finite(vector: str) -> F.Column:
    """True if the array neither is null or empty nor holds a null, NaN or infinite number."""
    return (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def usable_vectors(table: DataFrame, vector: str) -> tuple[DataFrame, int, int]:
    """The rows of ``table`` whose ``vector`` is ``finite`` and has the most common length, that length, and their number."""
    whole = table.where(finite(vector))
    widths = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    width, total = widths[0] if widths else (0, 0)
    return whole.where(F.size(vector) == width), width, total


def fold(key: str, folds: int) -> F.Column:
    """A number below ``folds`` for each key, by the checksum of its digits."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


_forget: Callable[[], None] | None = None


def take_over(forget: Callable[[], None]) -> None:
    """Call ``forget`` when another step starts in this worker process, so that its tables make room for the next one's.

    Memory that Arrow holds from earlier tasks is given back as well.
    """
    global _forget
    pa.default_memory_pool().release_unused()
    if _forget is not None and _forget != forget:
        _forget()
    _forget = forget


class Memo(dict):
    """A dictionary of computed values that holds ``limit`` entries at most.

    When half of them are new, the values that were not asked for since the last time are dropped, so
    common keys stay.
    """

    def __init__(self, compute: Callable, limit: int = 1 << 19):
        self.compute, self.limit, self.earlier = compute, limit, {}

    def __missing__(self, key):
        value = self.earlier[key] if key in self.earlier else self.compute(key)
        if len(self) >= self.limit // 2:
            self.earlier = self.copy()
            super().clear()
        self[key] = value
        return value

    def clear(self):
        super().clear()
        self.earlier = {}
