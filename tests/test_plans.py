"""Physical-plan properties: everything stays in the JVM, and scans read only what a job needs."""

import re

import pytest

from scanfold.plans import history, imports, reports

from tests.conftest import data_root


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def scan_columns(plan, table):
    cols = []
    for m in re.finditer(r"FileScan parquet \[([^\]]*)\][^\n]*?/" + table + r"\.parquet", plan):
        cols.append({re.sub(r"#\d+L?$", "", c.strip()) for c in m.group(1).split(",")})
    return cols


def test_narrow_report_prunes_line_cells(spark):
    plan = plan_of(reports.host_risk_counts(spark, data_root("sf0.001")))
    scans = scan_columns(plan, "scan_rows")
    assert scans and all("description" not in c and "plugin_output" not in c for c in scans)


def test_filters_reach_the_uploads_scan(spark):
    plan = plan_of(imports.trivy_import(spark, data_root("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(tool,trivy\)", plan)


@pytest.mark.parametrize("job", [reports.host_risk_counts, reports.cve_host_spread, reports.distinct_findings, history.weekly_risk_trend])
def test_grouped_reports_aggregate_before_the_shuffle(spark, job):
    plan = plan_of(job(spark, data_root("sf0.001")))
    # Counts are first computed per task (map side), so only one row per group and task is shuffled.
    assert "partial_count(" in plan


def test_evidence_fields_read_two_cells(spark):
    plan = plan_of(reports.plugin_output_fields(spark, data_root("sf0.001")))
    scans = scan_columns(plan, "scan_rows")
    assert scans and all(c <= {"source_file", "row_no", "risk", "plugin_output"} for c in scans)
