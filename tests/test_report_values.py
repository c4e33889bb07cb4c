"""Reports against plain-Python readings of the same rules over the loaded tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from scanfold.plans import history, imports, load, reports
from scanfold.sources.tables import Landing
from scanfold.streaming.ingest import stream_compliance_pass_rate

from tests.conftest import assert_same_bag, data_root

RANKS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]


def worst(risks):
    return min(risks, key=RANKS.index, default=None)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark):
    """The folder, its findings and checks, and each file's scan time."""
    root = data_root(request.param)
    times = {}
    for row in sorted(Landing(spark, root).uploads.drop("content").collect(), key=lambda row: row.upload_id):
        times.setdefault(row.source_file, row.scanned_at or row.uploaded_at)
    return root, load.findings_load(spark, root).collect(), load.compliance_load(spark, root).collect(), times


def grouped(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_tool_risk_counts(spark, tables):
    root, findings, _, _ = tables
    want = [(*key, len(g), len({r.host for r in g}), len({r.source_file for r in g})) for key, g in grouped(findings, "tool", "risk").items()]
    assert_same_bag(reports.tool_risk_counts(spark, root).collect(), want)


def test_cve_host_spread(spark, tables):
    root, findings, _, _ = tables
    items = defaultdict(list)
    for row in findings:
        for item in {piece.strip(" ") for piece in row.cve.split(",")}:
            if item.startswith("CVE-"):
                items[item].append(row)
    want = [(cve, len(g), len({r.host for r in g}), len({r.tool for r in g}), worst(r.risk for r in g)) for cve, g in items.items()]
    assert_same_bag(reports.cve_host_spread(spark, root).collect(), want)


def test_distinct_findings(spark, tables):
    root, findings, _, _ = tables
    groups = grouped(findings, "tool", "host", "port", "cve", "name")
    want = [(*key, len(g), len({r.source_file for r in g}), worst(r.risk for r in g)) for key, g in groups.items()]
    assert_same_bag(reports.distinct_findings(spark, root).collect(), want)


def test_weekly_risk_trend(spark, tables):
    root, findings, _, times = tables
    weeks = defaultdict(list)
    for row in findings:
        day = times[row.source_file].date()
        weeks[day - dt.timedelta(days=day.weekday()), row.risk].append(row)
    want = [(*key, len(g), len({r.host for r in g}), len({r.source_file for r in g})) for key, g in weeks.items()]
    assert_same_bag(history.weekly_risk_trend(spark, root).collect(), want)


def test_host_tool_coverage(spark, tables):
    root, findings, checks, times = tables
    want = []
    for (host,), g in grouped([*findings, *checks], "host").items():
        seen = [times[r.source_file] for r in g]
        want.append((host, len({r.tool for r in g}), min(seen), max(seen), len(g)))
    assert_same_bag(history.host_tool_coverage(spark, root).collect(), want)


def test_remediation_due_dates(spark, tables):
    root, findings, _, times = tables
    last = max(row.uploaded_at for row in Landing(spark, root).uploads.select("uploaded_at").collect())
    want = []
    for r in findings:
        days = {"CRITICAL": 0, "HIGH": 7, "MEDIUM": 30}.get(r.risk)
        due = None if days is None else times[r.source_file] + dt.timedelta(days=days)
        want.append((r.tool, r.source_file, r.host, r.cve, r.name, r.port, r.risk, times[r.source_file], due, due is not None and due < last))
    assert_same_bag(history.remediation_due_dates(spark, root).collect(), want)


def test_upload_build_gate(spark, tables):
    root, findings, _, _ = tables
    refused = {row.upload_id for row in imports.upload_quarantine(spark, root).collect()}
    tools = {"nessus", "trivy", "semgrep", "codeaudit", "burp", "yeswehack", "assetscan"}
    uploads = Landing(spark, root).uploads.select("upload_id", "source_file", "tool").collect()
    files = {(u.source_file, u.tool) for u in uploads if u.upload_id not in refused and u.tool in tools}
    counts = Counter((r.source_file, r.risk) for r in findings)
    want = []
    for name, tool in files:
        found = [counts[name, risk] for risk in RANKS]
        want.append((name, tool, *found, "block" if found[0] + found[1] else "warn" if found[2] + found[3] else "pass"))
    assert_same_bag(history.upload_build_gate(spark, root).collect(), want)


def test_package_exposure_and_upgrades(spark, tables):
    root = tables[0]
    rows = imports.trivy_import(spark, root).collect()
    want = [
        (*key, len(g), len({r.host for r in g}), len({r.cve for r in g if r.cve}), worst(r.risk for r in g))
        for key, g in grouped(rows, "name").items()
    ]
    assert_same_bag(reports.package_exposure(spark, root).collect(), want)

    want = []
    for key, g in grouped(rows, "host", "name").items():
        fixes = [(r.remediation.removeprefix("Upgrade to version "), r.risk) for r in g if r.remediation not in (None, "No fix available")]
        order = lambda fix: ([int(run) for run in re.findall("[0-9]+", fix[0])], fix[0])
        want.append((*key, max(fixes, key=order)[0] if fixes else None, len(fixes), len(g) - len(fixes), worst(risk for _, risk in fixes)))
    assert_same_bag(reports.upgrade_plan(spark, root).collect(), want)


def test_versions_compare_by_their_numbers(spark):
    versions = ["1.9", "1.10", "1.2", "1.02", "1", "2.0.99999999999999999999999", "2.0.100000000000000000000000", "", "beta"]
    rows = spark.createDataFrame([(v,) for v in versions], "v string").orderBy(reports.version_key(reports.F.col("v"))).collect()
    assert [r.v for r in rows] == [
        "", "beta", "1", "1.02", "1.2", "1.9", "1.10", "2.0.99999999999999999999999", "2.0.100000000000000000000000",
    ]


def test_unified_status_field(spark, tables):
    root, findings, checks, _ = tables
    want = [("vapt", r.tool, r.source_file, r.host, r.name, r.risk, "NEW") for r in findings]
    want += [("compliance", r.tool, r.source_file, r.host, r.name, r.risk, r.status) for r in checks]
    assert_same_bag(reports.unified_status_field(spark, root).collect(), want)


def test_host_overview(spark, tables):
    root, findings, checks, times = tables
    counts, last = defaultdict(Counter), {}
    for rows, level in ((findings, "risk"), (checks, "status")):
        for (_, host), g in grouped(rows, "tool", "host").items():
            latest = max((times[r.source_file], r.source_file) for r in g)
            counts[host].update(r[level] for r in g if r.source_file == latest[1])
            last[host] = max(latest[0], last.get(host, latest[0]))
    levels = [*RANKS, "PASSED", "FAILED", "WARNING"]
    want = [(host, *[found[level] for level in levels], last[host]) for host, found in counts.items()]
    assert_same_bag(history.host_overview(spark, root).collect(), want)


def periods_of(findings, times):
    """``tool, risk, opened, fixed`` of every period in which a finding was open, host by host and file by file."""
    periods = []
    for (tool, _), g in grouped(findings, "tool", "host").items():
        files = sorted({(times[r.source_file], r.source_file) for r in g})
        contents = {name: defaultdict(list) for _, name in files}
        for r in g:
            contents[r.source_file][r.cve, r.name, r.port].append(r.risk)
        opened = {}
        for time, name in files:
            for finding in [f for f in opened if f not in contents[name]]:
                since, risk = opened.pop(finding)
                periods.append((tool, risk, since, time))
            for finding, risks in contents[name].items():
                opened.setdefault(finding, (time, worst(risks)))
        periods += [(tool, risk, since, None) for since, risk in opened.values()]
    return periods


def test_open_findings_by_day(spark, tables):
    root, findings, _, times = tables
    periods = periods_of(findings, times)
    allowed = {"CRITICAL": 0, "HIGH": 7, "MEDIUM": 30, "LOW": 10**5}
    scans = [times[row.source_file] for row in findings]
    day, last, want = min(scans).date(), max(scans).date(), []
    while day <= last:
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), min(scans).tzinfo)
        for risk in allowed:
            own = [(since, fixed) for _, level, since, fixed in periods if level == risk]
            open_then = [since for since, fixed in own if since < end and (fixed is None or fixed >= end)]
            late = sum(since + dt.timedelta(days=allowed[risk]) < end for since in open_then)
            changes = [sum(time is not None and time.date() == day for time in side) for side in ([o for o, _ in own], [f for _, f in own])]
            want.append((day, risk, *changes, len(open_then), late))
        day += dt.timedelta(days=1)
    assert_same_bag(history.open_findings_by_day(spark, root).collect(), want)
    assert any(row[-1] for row in want)


def test_fix_time_by_risk(spark, tables):
    root, findings, _, times = tables
    fixed, still_open = defaultdict(list), Counter()
    for tool, risk, since, end in periods_of(findings, times):
        if end:
            fixed[tool, risk].append((end - since) / dt.timedelta(days=1))
        else:
            still_open[tool, risk] += 1
    want = []
    for key in {*fixed, *still_open}:
        days = fixed[key]
        want.append((*key, len(days), still_open[key], sum(days) / len(days) if days else None, max(days, default=None)))
    assert_same_bag(history.fix_time_by_risk(spark, root).collect(), want)


def test_streamed_pass_rates_equal_the_batch_report(spark, tables):
    root = tables[0]
    assert_same_bag(stream_compliance_pass_rate(spark, root).collect(), reports.compliance_pass_rate(spark, root).collect())


def test_reports_on_a_stored_table_leave_the_landed_lines_alone(spark, tmp_path):
    from scanfold.sinks import read_stored, store

    root = data_root("sf0.001")
    findings = load.findings_load(spark, root)
    store(findings, str(tmp_path / "findings"))
    report = reports.cve_host_spread_of(read_stored(spark, str(tmp_path / "findings")))
    assert not any("scan_rows" in name for name in report.inputFiles())
    assert_same_bag(report.collect(), reports.cve_host_spread(spark, root).collect())
