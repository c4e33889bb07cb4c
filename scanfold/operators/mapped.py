"""Adapters built from a column mapping, for scanners and auditors without a dedicated adapter.

A mapping names, for each contract column, the source column (or a Column expression) that fills
it. The generic asset scanner and configuration auditor are two such mappings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions.levels import blank_to_null_upper, map_severity_strict, map_status
from scanfold.functions.text import null_if_empty
from scanfold.operators.conform import conform_compliance, conform_findings
from scanfold.schemas import COMPLIANCE_COLUMNS, FINDINGS_COLUMNS

# Columns of the generic asset scanner's export, by contract column.
ASSET_SCAN_MAPPING = {
    "cve": "CVE_ID",
    "risk": "Severity",
    "host": "Target",
    "port": "PortNumber",
    "name": "VulnName",
    "description": "Details",
    "remediation": "FixRecommendation",
    "evidence": "ScanOutput",
    "vpr_score": "VPRScore",
}
# Columns of the generic configuration auditor's export, by contract column.
POLICY_AUDIT_MAPPING = {
    "risk": "Severity",
    "host": "System",
    "name": "PolicyName",
    "description": "PolicyDescription",
    "remediation": "RecommendedFix",
    "evidence": "CurrentValue",
    "status": "Status",
}


def _source(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def apply_mapping(df: DataFrame, mapping: Mapping[str, str | Column], keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Select each contract column from its mapped source; '' cells become null."""
    return df.select(*keep, *[null_if_empty(_source(src)).alias(dst) for dst, src in mapping.items()])


def mapped_findings(df: DataFrame, mapping: Mapping[str, str | Column], keep=("source_file",)) -> DataFrame:
    """Any tool's table to the findings contract through a mapping, then the conforming step."""
    return conform_findings(apply_mapping(df, mapping, keep), keep=keep)


def mapped_compliance(df: DataFrame, mapping: Mapping[str, str | Column], keep=("source_file",)) -> DataFrame:
    """Any audit table to the compliance contract through a mapping; port 0; then conforming."""
    mapped = apply_mapping(df, mapping, keep)
    if "port" not in mapping:
        mapped = mapped.withColumn("port", F.lit(0).cast("bigint"))
    return conform_compliance(mapped, keep=keep)


def asset_scan_mapped(rows: DataFrame) -> DataFrame:
    """Asset-scanner rows mapped and filtered by severity, before the null defaults.

    Severity is lower-cased (not trimmed): critical/c, high/h, medium/m/med, low/l map to a risk;
    anything else, informational words and null included, is dropped.
    """
    mapped = apply_mapping(rows, ASSET_SCAN_MAPPING)
    mapped = mapped.withColumn("risk", map_severity_strict("risk")).where(F.col("risk").isNotNull())
    return mapped.select("source_file", *FINDINGS_COLUMNS)


def asset_scan(rows: DataFrame) -> DataFrame:
    """Asset-scanner rows to findings: mapping, severity words, port coercion, breaks, defaults."""
    return conform_findings(asset_scan_mapped(rows), keep=("source_file",)).select("source_file", *FINDINGS_COLUMNS)


def policy_audit_mapped(rows: DataFrame) -> DataFrame:
    """Auditor rows mapped, with status words mapped and filtered, before the null defaults.

    Exactly 'Pass', 'Fail' and 'Manual' give PASSED, FAILED and WARNING; other values are
    upper-cased and kept only if they are a status. risk is Severity upper-cased, null when blank.
    """
    mapped = apply_mapping(rows, POLICY_AUDIT_MAPPING)
    mapped = mapped.withColumns(
        {
            "status": map_status("status"),
            "risk": blank_to_null_upper("risk"),
            "port": F.lit(0).cast("bigint"),
        }
    ).where(F.col("status").isNotNull())
    return mapped.select("source_file", *COMPLIANCE_COLUMNS)


def policy_audit(rows: DataFrame) -> DataFrame:
    """Auditor rows to compliance checks: mapping, status words, breaks and null defaults."""
    return conform_compliance(policy_audit_mapped(rows), keep=("source_file",)).select(
        "source_file", *COMPLIANCE_COLUMNS
    )


__all__ = [
    "ASSET_SCAN_MAPPING",
    "POLICY_AUDIT_MAPPING",
    "apply_mapping",
    "mapped_findings",
    "mapped_compliance",
    "asset_scan_mapped",
    "asset_scan",
    "policy_audit_mapped",
    "policy_audit",
]
