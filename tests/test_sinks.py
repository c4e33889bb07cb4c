"""Storing loads of files one after another."""

import tempfile

import pytest
from pyspark.sql import functions as F

from scanfold.plans import daily, load
from scanfold.sinks import merge_stored, read_stored, replaced_folders, store
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import upload_quarantine

from tests.conftest import assert_same_bag, data_root


def test_two_loads_equal_one(spark):
    findings = load.findings_load(spark, data_root("sf0.001"))
    path = tempfile.mkdtemp(prefix="findings-")
    first = F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0
    store(findings.where(first), path)
    store(findings.where(~first), path)
    assert_same_bag(read_stored(spark, path).select(findings.columns).collect(), findings.collect())


def test_a_file_sent_again_replaces_its_rows(spark):
    path = tempfile.mkdtemp(prefix="findings-")
    rows = lambda *values: spark.createDataFrame(values, "tool string, source_file string, name string")
    files = lambda *names: spark.createDataFrame([(name,) for name in names], "source_file string")
    store(rows(("t", "a", "old"), ("t", "b", "kept"), ("t", "c", "fixed")), path)
    store(rows(("t", "a", "new")), path, files("a", "c"))
    got = read_stored(spark, path).select("source_file", "name").collect()
    assert sorted(map(tuple, got)) == [("a", "new"), ("b", "kept")]


def stored_rows(spark, path):
    return sorted(map(tuple, read_stored(spark, path).select("source_file", "name").collect()))


def test_merging_leaves_reads_as_they_are(spark):
    path = tempfile.mkdtemp(prefix="findings-")
    rows = lambda *values: spark.createDataFrame(values, "tool string, source_file string, name string")
    store(rows(("007", "a", "old"), ("t", "b", "kept")), path, parted=True)
    store(rows(("007", "a", "new"), ("007", "a", "new")), path, parted=True)
    before = read_stored(spark, path)
    expected = stored_rows(spark, path)
    with pytest.raises(Exception, match="made to fail"):
        failing = F.when(F.col("name") == "new", F.raise_error(F.lit("made to fail"))).otherwise(F.col("name"))
        store(before.withColumn("name", failing), path)  # stops halfway
    assert stored_rows(spark, path) == expected
    merge_stored(spark, path)
    assert stored_rows(spark, path) == expected == sorted(map(tuple, before.select("source_file", "name").collect()))
    assert {r["tool"] for r in read_stored(spark, path).collect()} == {"007", "t"}
    old = replaced_folders(spark, path)
    merge_stored(spark, path)  # changes nothing
    assert len(old) == 4 and replaced_folders(spark, path) == old
    store(rows(), path, spark.createDataFrame([("b",)], "source_file string"), parted=True)  # the file has no rows any more
    assert stored_rows(spark, path) == [("a", "new"), ("a", "new")]


@pytest.fixture(scope="module")
def resent(spark):
    """A landing whose re-sent files changed: some are made empty for the test, some refused, some sent twice on one day."""
    land = Landing(spark, data_root("sf0.01"))
    again = land.uploads.where("upload_id % 3 = 0").selectExpr(
        "upload_id + 100000 AS upload_id", "source_file", "tool", "category", "CASE WHEN upload_id % 5 = 0 THEN 'odd' ELSE file_type END AS file_type",
        "scanned_at", "uploaded_at + make_interval(0, 0, 0, cast(upload_id % 4 AS int)) AS uploaded_at",
        "CASE WHEN content LIKE '{%' AND upload_id % 2 = 0 THEN '{\"Results\": [], \"results\": []}' ELSE content END AS content",
    )
    return land.with_tables(uploads=land.uploads.unionByName(again).cache())


def test_daily_loads_equal_loads_one_by_one(spark, resent):
    path = tempfile.mkdtemp(prefix="daily-")
    daily.store_daily_loads(resent, path)
    got = [tuple(row) for row in daily.load_report(spark, path).orderBy("day").collect()]
    refused = {r[0] for r in upload_quarantine(resent.uploads, resent.scan_rows, resent.asset_vulns, resent.policy_checks).select("upload_id").collect()}
    uploads = [r for r in resent.uploads.orderBy("uploaded_at", "upload_id").collect() if r["upload_id"] not in refused and r["tool"] in daily.FINDINGS_TOOLS]
    found = {}
    for batch in ("upload_id < 100000", "upload_id >= 100000"):  # each file is once in a batch, so its rows are those of this upload
        first = resent.uploads.where(batch).groupBy("source_file").agg(F.min("upload_id").alias("upload_id"))
        for turn, ids in enumerate((first.select("upload_id"), resent.uploads.where(batch).join(first, "upload_id", "left_anti").select("upload_id"))):
            part = resent.with_tables(uploads=resent.uploads.join(ids, "upload_id", "left_semi"))
            counts = dict(map(tuple, load.findings_table(part).groupBy("source_file").count().collect()))
            found |= {r[0]: counts.get(r[1], 0) for r in part.uploads.select("upload_id", "source_file").collect()}
    stored, expected = {}, []
    for day in sorted({r["uploaded_at"].date() for r in uploads}):
        last = {r["source_file"]: found[r["upload_id"]] for r in uploads if r["uploaded_at"].date() == day}
        old = [stored[name] for name in last if name in stored]
        stored |= last
        expected.append((day, len(last) - len(old), len(old), sum(last.values()), sum(old), sum(stored.values())))
    assert got == expected and sum(row[2] for row in got) > 10 and sum(row[4] for row in got) > 100
    assert read_stored(spark, path).count() == expected[-1][-1]


def test_daily_loads_end_with_the_whole_table(spark):
    root = data_root("sf0.001")
    path = tempfile.mkdtemp(prefix="daily-")
    daily.store_daily_loads(Landing(spark, root), path)
    findings = load.findings_load(spark, root)
    assert_same_bag(read_stored(spark, path).select(findings.columns).collect(), findings.collect())
    report = daily.findings_store_compaction(spark, root).toPandas()
    days = daily.findings_daily_loads(spark, root).toPandas()
    assert report.kept.sum() == findings.count() == days.stored[days.day.idxmax()] and report.dropped.sum() == days.removed.sum()
    assert len(report) == days.new_files.sum() and report.loads.sum() == days.new_files.sum() + days.replaced_files.sum()
