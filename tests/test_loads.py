"""Laws of the findings and compliance loads and of the reports built on them."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from scanfold.operators.conform import conform_compliance, conform_findings
from scanfold.operators import registry
from scanfold.plans import history, load, reports
from scanfold.plans.history import due_date
from scanfold.schemas import FINDINGS_COLUMNS, COMPLIANCE_COLUMNS, RISK_LEVELS, STATUS_LEVELS
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import accepted_documents

from tests.conftest import assert_same_bag, data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_findings_contract(spark, folder):
    df = load.findings_load(spark, data_root(folder))
    assert df.columns == [*FINDINGS_COLUMNS, "tool", "source_file"]
    assert dict(df.dtypes)["port"] == "bigint"
    bad = df.where(~F.col("risk").isin(RISK_LEVELS) | F.greatest(*[F.col(c).isNull() for c in df.columns]))
    assert bad.count() == 0
    assert df.where(F.col("description").contains("\n")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_conforming_twice_changes_nothing(spark, folder):
    df = load.findings_load(spark, data_root(folder))
    again = conform_findings(df, keep=("tool", "source_file"))
    assert_same_bag(again.collect(), df.collect())
    c = load.compliance_load(spark, data_root(folder))
    assert_same_bag(conform_compliance(c, keep=("tool", "source_file")).collect(), c.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_batches_of_uploads_give_the_same_table(spark, folder):
    land = Landing(spark, data_root(folder))
    whole = load.findings_table(land)
    # Each file's uploads fall in one batch, as a re-sent file replaces its earlier rows.
    key = F.abs(F.hash("source_file")) % 3
    parts = [load.findings_table(land.with_tables(uploads=land.uploads.where(key == i))) for i in range(3)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert_same_bag(union.collect(), whole.collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_compliance_contract(spark, folder):
    df = load.compliance_load(spark, data_root(folder))
    assert df.columns == [*COMPLIANCE_COLUMNS, "tool", "source_file"]
    assert df.where(~F.col("status").isin(STATUS_LEVELS)).count() == 0


def test_gate_covers_every_file(spark):
    root = data_root("sf0.01")
    gate = history.upload_build_gate(spark, root)
    assert gate.count() == gate.select("source_file").distinct().count()
    counted = gate.agg(*[F.sum(c) for c in ("critical", "high", "medium", "low")]).first()
    assert sum(counted) == load.findings_load(spark, root).count()


def test_latest_findings_come_from_one_file_per_host(spark):
    latest = history.latest_findings_per_host(spark, data_root("sf0.01"))
    per = latest.groupBy("tool", "host").agg(F.countDistinct("source_file").alias("n"))
    assert per.where(F.col("n") != 1).count() == 0


def test_changes_are_set_differences(spark):
    root = data_root("sf0.01")
    land = Landing(spark, root)
    rows = history.with_scan_time(load.findings_table(land), land.uploads).collect()
    changes = {tuple(r) for r in history.finding_changes_between_scans(spark, root).collect()}
    files = {}
    for r in rows:
        files.setdefault((r.tool, r.host), {}).setdefault((r.scanned_at, r.source_file), set()).add((r.cve, r.name, r.port))
    expected = set()
    for (tool, host), per in files.items():
        order = sorted(per)
        for prev_key, cur_key in zip(order, order[1:]):
            prev, cur = per[prev_key], per[cur_key]
            for ident in cur - prev:
                expected.add((tool, host, cur_key[1], prev_key[1], "new", *ident))
            for ident in prev - cur:
                expected.add((tool, host, cur_key[1], prev_key[1], "resolved", *ident))
    assert changes == expected


def test_filter_modes(spark):
    root = data_root("sf0.01")
    f = load.findings_load(spark, root)
    both = reports.findings_filter(spark, root).count()
    either = reports.findings_filter(spark, root, mode="or").count()
    host = f.where(F.col("host") == "10.250.0.10").count()
    risk = f.where(F.col("risk").isin("CRITICAL", "HIGH")).count()
    assert either == host + risk - both
    assert reports.findings_filter(spark, root, hosts=[]).count() == 0


def test_preview_is_head_of_order(spark):
    root = data_root("sf0.01")
    head = [tuple(r) for r in reports.findings_risk_order(spark, root).limit(5).collect()]
    assert head == [tuple(r) for r in reports.top_findings_preview(spark, root).collect()]
    ranks = [r.risk_rank for r in reports.findings_risk_order(spark, root).select("risk_rank").collect()]
    assert ranks == sorted(ranks)


def test_control_status_changes_match_python(spark):
    root = data_root("sf0.01")
    land = Landing(spark, root)
    rows = history.with_scan_time(load.compliance_table(land), land.uploads).collect()
    severity = {"PASSED": 0, "WARNING": 1, "FAILED": 2}
    worst = {}
    for r in rows:
        key = (r.tool, r.host, r.name)
        per = worst.setdefault(key, {})
        at = (r.scanned_at, r.source_file)
        per[at] = max(per.get(at, -1), severity[r.status])
    names = {v: k for k, v in severity.items()}
    expected = set()
    for (tool, host, name), per in worst.items():
        order = sorted(per)
        for prev, cur in zip(order, order[1:]):
            if per[prev] != per[cur]:
                expected.add((tool, host, name, cur[1], prev[1], names[per[prev]], names[per[cur]], per[cur] > per[prev]))
    got = {tuple(r) for r in history.control_status_changes(spark, root).collect()}
    assert got == expected


def test_overdue_findings_match_python(spark):
    import datetime as dt

    root = data_root("sf0.01")
    land = Landing(spark, root)
    rows = history.with_scan_time(load.findings_table(land), land.uploads).collect()
    rank = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
    days = {"CRITICAL": 0, "HIGH": 7, "MEDIUM": 30}
    per = {}
    for r in rows:
        key = (r.tool, r.host, r.cve, r.name, r.port)
        first, last = per.get(key, ((r.scanned_at, rank[r.risk]), r.scanned_at))
        per[key] = (min(first, (r.scanned_at, rank[r.risk])), max(last, r.scanned_at))
    expected = set()
    for key, ((found, rk), last) in per.items():
        risk = {v: k for k, v in rank.items()}[rk]
        if risk in days and last > found + dt.timedelta(days=days[risk]):
            expected.add((*key, risk))
    got = {(r.tool, r.host, r.cve, r.name, r.port, r.risk) for r in history.overdue_findings(spark, root).collect()}
    assert got == expected and got


def test_hot_host_and_file(spark, tmp_path):
    from collections import Counter

    src = data_root("sf0.001")
    dst = str(tmp_path / "landing")
    for t in ("uploads", "asset_vulns", "policy_checks", "bounty_units", "bounty_pages", "bounty_details"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    rows = spark.read.parquet(f"{src}/scan_rows.parquet")
    hot_file = rows.join(
        spark.read.parquet(f"{src}/uploads.parquet").where("tool = 'nessus' AND file_type = 'text/csv'").select("source_file"),
        "source_file", "left_semi",
    ).first().source_file
    n = rows.count()
    # Made-up lines: one network-scan file gains half as many lines as the table holds, all on one host.
    base = rows.first()
    cells = {c: F.lit(base[c]).cast("string") for c in ("cve", "protocol", "port", "name", "description", "solution", "plugin_output", "vpr_score")}
    extra = spark.range(n // 2).select(
        F.lit(hot_file).alias("source_file"), (F.col("id") + 100000).alias("row_no"), cells["cve"].alias("cve"),
        F.lit("High").alias("risk"), F.lit("10.9.9.9").alias("host"),
        *[cells[c].alias(c) for c in ("protocol", "port", "name", "description", "solution", "plugin_output", "vpr_score")],
    )
    rows.unionByName(extra).unionByName(extra.limit(5)).write.parquet(f"{dst}/scan_rows.parquet")
    findings = load.findings_load(spark, dst)
    expected = Counter((r.host, r.risk) for r in findings.select("host", "risk").collect())
    got = {(r.host, r.risk): r.findings for r in reports.host_risk_counts(spark, dst).collect()}
    assert got == dict(expected) and expected[("10.9.9.9", "HIGH")] >= n // 2
    latest = history.latest_findings_per_host(spark, dst).where(F.col("host") == "10.9.9.9")
    assert latest.select("source_file").distinct().count() == 1


def test_a_document_sent_again_counts_as_sent_last(spark):
    rows = [(1, "a.json", "semgrep", "json", "old"), (3, "a.json", "semgrep", "json", "new"), (2, "b.json", "semgrep", "json", None)]
    uploads = spark.createDataFrame(rows, "upload_id long, source_file string, tool string, file_type string, content string")
    got = accepted_documents(uploads, ["semgrep"]).select("source_file", "content").collect()
    assert sorted(map(tuple, got)) == [("a.json", "new"), ("b.json", None)]


def test_deadlines_do_not_depend_on_the_time_zone(spark):
    found = spark.sql("SELECT 'HIGH' AS risk, timestamp_seconds(1772800000) AS found_at")
    hours = found.select((F.unix_seconds(due_date(F.col("risk"), F.col("found_at"))) - F.unix_seconds("found_at")) / 3600)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert hours.first()[0] == 7 * 24
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_registered_compliance_tools_give_checks(spark):
    upload = [(1, "a.json", "ownaudit", "json", "{}")]
    columns = "upload_id long, source_file string, tool string, file_type string, content string"
    land = SimpleNamespace(uploads=spark.createDataFrame(upload, columns))
    registry.register("ownaudit", "compliance", ["json"], lambda rows: rows.select("source_file", F.lit("failed").alias("status")))
    try:
        outputs = registry.custom_outputs(land, "compliance")
        checks = conform_compliance(outputs["ownaudit"], keep=("source_file",)).select("source_file", "status")
        assert list(outputs) == ["ownaudit"] and checks.collect() == [("a.json", "FAILED")]
        assert registry.custom_outputs(land, "findings") == {}
    finally:
        registry.unregister("ownaudit")
