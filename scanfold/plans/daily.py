"""The stored findings table, kept current by one load a day.

A day's load has every readable upload of that UTC date, a file that arrived several times as it arrived last.
All days are normalised and stored in one run: an upload is a version of its file, current from its day to
the next version's. Which rows a load replaced follows from the file's versions in order, and the size of the table
after each day from sums over the days. So no load waits for the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.plans.load import CSV_TOOLS, DOCUMENT_TOOLS, findings_table
from scanfold.session import run_dir
from scanfold.sinks import load_sizes, merge_stored, read_stored, replaced_rows, store_loads
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import accepted_uploads, upload_quarantine

FINDINGS_TOOLS = [*(tool for tool in CSV_TOOLS if tool != "nessus_compliance"), *DOCUMENT_TOOLS, "assetscan"]
#: Days are stored as loads by their number since this date.
FIRST_DAY = "1970-01-01"


def readable_uploads(land: Landing) -> DataFrame:
    """``upload_id, source_file, uploaded_at`` of every upload that is accepted and readable and has findings."""
    uploads = land.uploads
    refused = upload_quarantine(uploads, land.scan_rows, land.asset_vulns, land.policy_checks).select("upload_id")
    taken = accepted_uploads(uploads.select("upload_id", "source_file", "uploaded_at", "tool", "file_type"), FINDINGS_TOOLS)
    return taken.join(refused, "upload_id", "left_anti").select("upload_id", "source_file", "uploaded_at")


def daily_versions(land: Landing) -> DataFrame:
    """``upload_id, source_file, load`` of the uploads that the daily loads take; ``load`` is the day's number."""
    day = F.floor(F.unix_seconds("uploaded_at") / (24 * 3600)).alias("load")
    last = F.max(F.struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id")
    return readable_uploads(land).groupBy("source_file", day).agg(last).select("upload_id", "source_file", "load")


def findings_of_uploads(land: Landing, versions: DataFrame) -> DataFrame:
    """The findings of each upload in ``versions`` (``upload_id, source_file``) on its own, with ``upload_id`` in place of the file."""
    # The adapters take every version for a file of its own, named by its upload.
    name = F.col("upload_id").cast("string").alias("version")
    names = versions.select("source_file", name)

    def lines(table: DataFrame) -> DataFrame:
        return table.join(names, "source_file").drop("source_file").withColumnRenamed("version", "source_file")

    uploads = land.uploads.join(versions.select("upload_id"), "upload_id", "left_semi").withColumn("source_file", name)
    named = land.with_tables(uploads=uploads, scan_rows=lines(land.scan_rows), asset_vulns=lines(land.asset_vulns))
    return findings_table(named).withColumn("upload_id", F.col("source_file").cast("bigint")).drop("source_file")


def store_daily_loads(land: Landing, path: str) -> None:
    """Normalise all uploads of ``land``, each as a version of its file, and store them as one load a day."""
    spark = land.spark
    versions_path = run_dir(spark, "versions")
    daily_versions(land).write.parquet(versions_path)
    versions = spark.read.parquet(versions_path)
    rows = findings_of_uploads(land, versions).join(versions, "upload_id").drop("upload_id")
    store_loads(rows, path, versions, parted=True)


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """``day, new_files, replaced_files, added, removed, stored`` for every stored daily load."""
    count = lambda condition: F.count(F.when(condition, 1))
    days = replaced_rows(load_sizes(spark, path)).groupBy("load").agg(
        count(F.col("replaced").isNull()).alias("new_files"),
        count(F.col("replaced").isNotNull()).alias("replaced_files"),
        F.sum("rows").alias("added"),
        F.coalesce(F.sum("replaced"), F.lit(0)).alias("removed"),
    )
    # One row a day is left here, so a single task can add them up.
    stored = F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("load"))
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.col("load").cast("int")).alias("day")
    return days.withColumn("stored", stored).select(day, "new_files", "replaced_files", "added", "removed", "stored")


def findings_daily_loads(spark: SparkSession, root: str) -> DataFrame:
    """What every day's load added to the stored findings table and replaced in it."""
    path = run_dir(spark, "daily-loads")
    store_daily_loads(Landing(spark, root), path)
    return load_report(spark, path)


def findings_store_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Merge the stored findings table, and report the rows kept and dropped of every file."""
    path = run_dir(spark, "merged-loads")
    store_daily_loads(Landing(spark, root), path)
    before = load_sizes(spark, path).groupBy("source_file").agg(F.count(F.lit(1)).alias("loads"), F.sum("rows").alias("all"))
    merge_stored(spark, path)
    kept = read_stored(spark, path).groupBy("source_file").agg(F.count(F.lit(1)).alias("kept"))
    kept_rows = F.coalesce("kept", F.lit(0).cast("long"))
    return before.join(kept, "source_file", "left").select("source_file", "loads", kept_rows.alias("kept"), (F.col("all") - kept_rows).alias("dropped"))
