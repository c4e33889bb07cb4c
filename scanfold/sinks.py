"""Storing the normalised tables load by load, and merging what is stored.

A stored table is a folder with three parts:

* ``rows/run=R/load=N``: the rows of every load that the run ``R`` stored, parted further by ``PARTED_BY``;
* ``files/run=R``: the ``source_file`` of every file in these loads, with or without rows;
* ``log``: one row for each run that is complete, with its columns, in their order.

Reading keeps, for every file, the rows of the last load that had it. So a file sent again replaces its
earlier rows, also if it has none now, and all other files stay. A run counts from the moment its row is in
the log, which one small file brings there. What a failure leaves behind before that is never read.

Merging stores the current rows as a run of its own that all later reads start from. Readers that began
before go on with the folders they know, which stay in place; ``replaced_folders`` names those that nothing
new reads.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stored rows are parted by this column where a table has it and it is never null.
PARTED_BY = "tool"


def _log(spark: SparkSession, path: str) -> list:
    """The runs in their order, one row each."""
    try:
        return spark.read.parquet(f"{path}/log").orderBy("number").collect()
    except AnalysisException:  # nothing is stored yet
        return []


def _active(log: list) -> list:
    """The last merging run and those after it, or all if there is none."""
    merged = [i for i, run in enumerate(log) if run["merged"]]
    return log[merged[-1] :] if merged else log


def _write_run(rows: DataFrame, files: DataFrame, path: str, parted: bool, merged: bool = False) -> None:
    """Store ``rows`` and ``files`` (with their ``load``) as one run, and enter it in the log at the end."""
    spark = rows.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    parts = ["load", PARTED_BY] if parted else ["load"]
    rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(f"{path}/rows/run={run}")
    files.select("source_file", F.col("load").cast("long").alias("load")).distinct().write.parquet(f"{path}/files/run={run}")
    number = max((entry["number"] for entry in _log(spark, path)), default=0) + 1
    entry = spark.createDataFrame([(number, run, parted, merged, rows.schema.json())], "number long, run string, parted boolean, merged boolean, columns string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")


def store_loads(rows: DataFrame, path: str, files: DataFrame, parted: bool = False) -> None:
    """Store several loads at once; ``load`` (a whole number) says which one each row and each file belongs to, and their order.

    They come after all loads stored before. ``parted`` stores each tool's rows apart. One run may store at a time.
    """
    _write_run(rows, files, path, parted)


def store(df: DataFrame, path: str, files: DataFrame | None = None, parted: bool = False) -> None:
    """Store the rows of one load, which have the ``source_file`` they come from.

    ``files`` has the ``source_file`` of every file of the load; without it, files without rows keep their
    earlier ones. ``parted`` stores each tool's rows apart. One run may store at a time.
    """
    listed = (df if files is None else files).select("source_file", F.lit(0).alias("load"))
    _write_run(df.withColumn("load", F.lit(0)), listed, path, parted)


def _read(spark: SparkSession, path: str, part: str, runs: list, columns: T.StructType) -> DataFrame:
    """Rows or files of ``runs``; the columns are given, as a run may have no rows to infer them from."""
    placed = {"run": T.StringType(), "load": T.LongType()}
    schema = T.StructType([*(field for field in columns if field.name not in placed), *(T.StructField(*field) for field in placed.items())])
    folders = [f"{path}/{part}/run={run['run']}" for run in runs]
    return spark.read.schema(schema).option("basePath", f"{path}/{part}").parquet(*folders)


def _rows(spark: SparkSession, path: str, runs: list) -> DataFrame:
    return _read(spark, path, "rows", runs, T.StructType.fromJson(json.loads(runs[-1]["columns"])))


def _files(spark: SparkSession, path: str, runs: list) -> DataFrame:
    """``source_file, run, load, number`` of every file in every load of ``runs``."""
    numbers = F.create_map(*(F.lit(value) for run in runs for value in (run["run"], run["number"])))
    columns = T.StructType([T.StructField("source_file", T.StringType())])
    return _read(spark, path, "files", runs, columns).withColumn("number", numbers[F.col("run")])


def _current(spark: SparkSession, path: str, runs: list) -> tuple[DataFrame, DataFrame]:
    """The rows of every file's last load, and the files."""
    last = F.max(F.struct("number", "load", "run")).alias("last")
    files = _files(spark, path, runs).groupBy("source_file").agg(last).select("source_file", "last.run", "last.load")
    rows = _rows(spark, path, runs)
    return rows.join(files, ["source_file", "run", "load"], "left_semi").drop("run", "load"), files


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows of every file's last load."""
    return _current(spark, path, _active(_log(spark, path)))[0]


def load_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``source_file, number, load, rows`` for every file in every stored load since the last merging, ``number`` and ``load`` giving their order."""
    runs = _active(_log(spark, path))
    key = ["source_file", "run", "load"]
    sizes = _rows(spark, path, runs).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return _files(spark, path, runs).join(sizes, key, "left").select("source_file", "number", "load", F.coalesce("rows", F.lit(0)).alias("rows"))


def merge_stored(spark: SparkSession, path: str) -> None:
    """Store the current rows alone, so that later reads pass over replaced ones. A second merging in a row changes nothing."""
    runs = _active(_log(spark, path))
    if not runs or (len(runs) == 1 and runs[0]["merged"]):
        return
    rows, files = _current(spark, path, runs)
    _write_run(rows.withColumn("load", F.lit(0)), files.withColumn("load", F.lit(0)), path, all(run["parted"] for run in runs), merged=True)


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that no new read uses. They can be removed when the reads that began before the last merging are over."""
    log = _log(spark, path)
    old = log[: len(log) - len(_active(log))]
    return [f"{path}/{part}/run={run['run']}" for run in old for part in ("rows", "files")]


def replaced_rows(sizes: DataFrame) -> DataFrame:
    """``load_sizes`` with the ``replaced`` rows of the file's load before, null for its first load."""
    order = Window.partitionBy("source_file").orderBy("number", "load")
    return sizes.withColumn("replaced", F.lag("rows").over(order))
