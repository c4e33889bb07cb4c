"""Summaries of the loaded findings and compliance tables.

Each ``..._of`` takes a findings or checks table, such as a stored one; the function without the suffix makes it
from a landing folder. Every report is a grouped aggregation with map-side partial aggregation, so only one row per
group and task crosses the shuffle; none collects a group's rows in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.functions.levels import level_of_rank, map_severity, map_status, max_risk, risk_rank
from scanfold.functions.text import regex_group
from scanfold.functions.urls import url_host, url_port
from scanfold.operators.conform import conditional_field, default_compliance_risk, union_reports
from scanfold.operators import csv_adapters as C
from scanfold.plans.imports import _docs, _lines
from scanfold.operators import document_adapters as D
from scanfold.plans.load import compliance_table, findings_table, tool_lines
from scanfold.schemas import FINDINGS_COLUMNS
from scanfold.sources.tables import Landing


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def cve_items(cve: Column) -> Column:
    """Distinct CVE identifiers listed in a cve cell: split at ',', trim spaces, keep 'CVE-' pieces."""
    pieces = F.transform(F.split(cve, ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(pieces, lambda x: x.startswith("CVE-")))


def with_cve_items(findings: DataFrame) -> DataFrame:
    """One row per (findings row, CVE item it lists); a row listing an item twice gives it once."""
    return findings.withColumn("item", F.explode(cve_items(F.col("cve"))))


# ---------------------------------------------------------------- findings summaries


def host_risk_counts_of(findings: DataFrame) -> DataFrame:
    return findings.groupBy("host", "risk").agg(F.count(F.lit(1)).alias("findings"))


def host_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many loaded findings each host has at each risk level."""
    return host_risk_counts_of(findings_table(Landing(spark, root)))


def tool_risk_counts_of(findings: DataFrame) -> DataFrame:
    """Findings, distinct hosts and distinct files per tool and risk level."""
    return findings.groupBy("tool", "risk").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("source_file").alias("files"),
    )


def tool_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    """The same over the reports of a landing folder."""
    return tool_risk_counts_of(findings_table(Landing(spark, root)))


def cve_host_spread_of(findings: DataFrame) -> DataFrame:
    """Per CVE identifier: findings carrying it, distinct hosts and tools, and the highest risk."""
    items = with_cve_items(findings)
    return items.groupBy(F.col("item").alias("cve")).agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("host").alias("hosts"),
        F.countDistinct("tool").alias("tools"),
        max_risk("risk").alias("max_risk"),
    )


def cve_host_spread(spark: SparkSession, root: str) -> DataFrame:
    """The same over the reports of a landing folder."""
    return cve_host_spread_of(findings_table(Landing(spark, root)))


def distinct_findings_of(findings: DataFrame) -> DataFrame:
    """Repeated findings collapsed per tool, host, port, CVE and name, with occurrences and files."""
    return findings.groupBy("tool", "host", "port", "cve", "name").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("source_file").alias("files"),
        max_risk("risk").alias("max_risk"),
    )


def distinct_findings(spark: SparkSession, root: str) -> DataFrame:
    """The same over the reports of a landing folder."""
    return distinct_findings_of(findings_table(Landing(spark, root)))


def findings_filter_of(
    findings: DataFrame,
    hosts: Sequence[str],
    risks: Sequence[str],
    mode: str = "and",
    predicate: Column | None = None,
) -> DataFrame:
    """Findings whose host is in ``hosts`` and (or) whose risk is in ``risks``; an empty list matches
    nothing. An extra ``predicate`` (for example on the port) is combined the same way."""
    host_ok = F.col("host").isin(list(hosts)) if hosts else F.lit(False)
    risk_ok = F.col("risk").isin(list(risks)) if risks else F.lit(False)
    if mode not in ("and", "or"):
        raise ValueError("mode must be 'and' or 'or'")
    tests = [host_ok, risk_ok] + ([F.coalesce(predicate, F.lit(False))] if predicate is not None else [])
    combined = tests[0]
    for t in tests[1:]:
        combined = (combined & t) if mode == "and" else (combined | t)
    return findings.where(combined)


def findings_filter(
    spark: SparkSession,
    root: str,
    hosts: Sequence[str] = ("10.250.0.10",),
    risks: Sequence[str] = ("CRITICAL", "HIGH"),
    mode: str = "and",
) -> DataFrame:
    """Loaded findings selected by host list and risk list, combined with AND or OR."""
    return findings_filter_of(findings_table(Landing(spark, root)), hosts, risks, mode)


ORDER_COLUMNS = ["risk_rank", *FINDINGS_COLUMNS, "tool", "source_file"]


def sort_by_risk(findings: DataFrame) -> DataFrame:
    """CRITICAL first and LOW last, then every column ascending, strings by code point."""
    ranked = findings.select(risk_rank("risk").alias("risk_rank"), *findings.columns)
    return ranked.orderBy(*[F.col(c).asc() for c in ORDER_COLUMNS])


def findings_risk_order(spark: SparkSession, root: str) -> DataFrame:
    """All loaded findings in display order, with the risk rank carried as a column."""
    return sort_by_risk(findings_table(Landing(spark, root))).select(*ORDER_COLUMNS)


def preview(findings: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` findings in display order; the order covers every column, so it is deterministic."""
    return sort_by_risk(findings).select(*ORDER_COLUMNS).limit(n)


def top_findings_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n loaded findings in display order, for a quick look."""
    return preview(findings_table(Landing(spark, root)), n)


def package_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per vulnerable package of container and dependency scans: findings, targets, CVEs, worst risk."""
    rows = D.trivy(_docs(Landing(spark, root), "trivy"))
    return rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.countDistinct("host").alias("targets"),
        F.countDistinct(F.when(F.col("cve") != "", F.col("cve"))).alias("cves"),
        max_risk("risk").alias("max_risk"),
    )


FIX = "Upgrade to version "


def version_key(version: Column) -> Column:
    """Orders versions by their runs of digits as whole numbers of any length, then by their text."""
    runs = F.transform(F.regexp_extract_all(version, F.lit("[0-9]+"), F.lit(0)), lambda run: F.regexp_replace(run, "^0+", ""))
    return F.struct(F.transform(runs, lambda run: F.struct(F.length(run), run)), version)


def upgrade_plan_of(rows: DataFrame) -> DataFrame:
    """Per scanned target and package, the highest version that fixes one of its vulnerabilities.

    ``rows`` are container and dependency findings, whose remediation names the fixed version.
    """
    version = F.when(F.col("remediation") != "No fix available", F.regexp_replace("remediation", rf"\A{FIX}", ""))
    fixable = F.col("version").isNotNull()
    return rows.withColumn("version", version).groupBy("host", "name").agg(
        F.max_by("version", F.when(fixable, version_key(F.col("version")))).alias("target_version"),
        count_if(fixable).alias("fixable"),
        count_if(~fixable).alias("unfixable"),
        level_of_rank(F.min(F.when(fixable, risk_rank("risk")))).alias("max_risk"),
    )


def upgrade_plan(spark: SparkSession, root: str) -> DataFrame:
    """The version to upgrade every vulnerable package of every scanned target to."""
    return upgrade_plan_of(D.trivy(_docs(Landing(spark, root), "trivy")))


def code_hotspot_files(spark: SparkSession, root: str) -> DataFrame:
    """Source files with the most code-scan findings, from the location in the evidence."""
    land = Landing(spark, root)
    semgrep_rows = D.semgrep(_docs(land, "semgrep")).select(
        F.lit("semgrep").alias("tool"), "host", "name",
        regex_group("evidence", r"\A[\s\S]*? in file : ([\s\S]*)\z").alias("path"),
    )
    code_rows = C.codeaudit(_lines(land, "codeaudit")).select(
        F.lit("codeaudit").alias("tool"), "host", "name",
        regex_group("evidence", r"File: ([\s\S]*?)(?:<br/>|\z)").alias("path"),
    )
    rows = semgrep_rows.unionByName(code_rows).where(F.col("path").isNotNull())
    return rows.groupBy("tool", "host", "path").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("name").alias("rules")
    )


def web_target_host_port(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct web-scan target split into host and port by the URL recipes."""
    urls = D.burp(_docs(Landing(spark, root), "burp")).select(F.col("host").alias("url")).distinct()
    return urls.select("url", url_host("url").alias("host"), url_port("url").alias("port"))


def plugin_output_fields(spark: SparkSession, root: str) -> DataFrame:
    """Named fields of network-scan evidence text by fixed patterns, null where they do not match."""
    land = Landing(spark, root)
    lines = C.drop_informational(tool_lines(land.uploads, land.scan_rows, "nessus"))
    text = F.col("plugin_output")
    return lines.select(
        "source_file",
        "row_no",
        F.trim(regex_group(text, r"Installed version :([^\n]*)")).alias("installed_version"),
        F.trim(regex_group(text, r"Banner :([^\n]*)")).alias("banner"),
        regex_group(text, r"\A([^\n:]*):").alias("first_label"),
    )


def severity_word_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scanner severity word, the risk level it maps to, or dropped."""
    words = Landing(spark, root).asset_vulns.groupBy(F.col("Severity").alias("severity")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    mapped = map_severity("severity")
    return words.select("severity", mapped.alias("mapped"), mapped.isNull().alias("dropped"), "rows")


def status_word_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct audit status word, the status it maps to, or dropped."""
    words = Landing(spark, root).policy_checks.groupBy(F.col("Status").alias("status")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    mapped = map_status("status")
    return words.select("status", mapped.alias("mapped"), mapped.isNull().alias("dropped"), "rows")


# ---------------------------------------------------------------- compliance summaries


def compliance_pass_rate_of(checks: DataFrame) -> DataFrame:
    """Passed, failed and warning checks and the pass rate per audited host and tool."""
    s = F.col("status")
    agg = checks.groupBy("tool", "host").agg(
        count_if(s == "PASSED").alias("passed"),
        count_if(s == "FAILED").alias("failed"),
        count_if(s == "WARNING").alias("warning"),
    )
    total = F.col("passed") + F.col("failed") + F.col("warning")
    return agg.withColumn("pass_rate", (F.col("passed") / total).cast("double"))


def compliance_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """The same over the reports of a landing folder."""
    return compliance_pass_rate_of(compliance_table(Landing(spark, root)))


def failed_controls_ranking_of(checks: DataFrame, k: int = 20) -> DataFrame:
    """The k controls that fail most often across all audited hosts."""
    failed = checks.where(F.col("status") == "FAILED")
    counts = failed.groupBy("name").agg(
        F.count(F.lit(1)).alias("failed"), F.countDistinct("host").alias("hosts")
    )
    order = [F.col("failed").desc(), F.col("name").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "failed", "hosts"
    )


def failed_controls_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The same over the reports of a landing folder."""
    return failed_controls_ranking_of(compliance_table(Landing(spark, root)), k)


def compliance_default_risk(spark: SparkSession, root: str) -> DataFrame:
    """Compliance checks with a missing risk given MEDIUM, as the platform does on import."""
    return default_compliance_risk(compliance_table(Landing(spark, root)))


def unified_status_field(spark: SparkSession, root: str) -> DataFrame:
    """Findings and checks in one list; status is the check's status, or NEW for a finding."""
    land = Landing(spark, root)
    cols = ["kind", "tool", "source_file", "host", "name", "risk", "status"]
    vapt = findings_table(land).select("tool", "source_file", "host", "name", "risk", F.lit("vapt").alias("kind"))
    checks = compliance_table(land).select("tool", "source_file", "host", "name", "risk", "status", F.lit("compliance").alias("kind"))
    both = union_reports(checks, vapt)
    is_check = F.col("kind") == "compliance"
    return conditional_field(both, "status", is_check, F.col("status"), F.lit("NEW")).select(*cols)
