"""One job per scanner: its accepted uploads through its adapter, before the shared conforming step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanfold.operators import csv_adapters as C
from scanfold.operators import document_adapters as D
from scanfold.operators import mapped as M
from scanfold.plans.load import docs_of, documents, mapped_rows, tool_lines
from scanfold.sources import uploads as U
from scanfold.sources.tables import Landing


def _lines(land: Landing, tool: str) -> DataFrame:
    return tool_lines(land.uploads, land.scan_rows, tool, every_cell=True)


def _docs(land: Landing, tool: str) -> DataFrame:
    return docs_of(documents(land.uploads, [tool]), tool)


def nessus_va_import(spark: SparkSession, root: str) -> DataFrame:
    """Network-scan CSV reports to findings rows, informational rows dropped."""
    return C.nessus_va(_lines(Landing(spark, root), "nessus"))


def nessus_compliance_import(spark: SparkSession, root: str) -> DataFrame:
    """Compliance-audit CSV reports to checks rows, the audit text split into its parts."""
    return C.nessus_compliance(_lines(Landing(spark, root), "nessus_compliance"))


def codeaudit_import(spark: SparkSession, root: str) -> DataFrame:
    """Code-analysis CSV reports to findings rows, the port taken from the evidence's line number."""
    return C.codeaudit(_lines(Landing(spark, root), "codeaudit"))


def yeswehack_csv_import(spark: SparkSession, root: str) -> DataFrame:
    """Bug-bounty interchange CSV files to findings rows with every null filled."""
    return C.yeswehack_csv(_lines(Landing(spark, root), "yeswehack"))


def trivy_import(spark: SparkSession, root: str) -> DataFrame:
    """Container and dependency scan JSON documents, in either layout, to findings rows."""
    return D.trivy(_docs(Landing(spark, root), "trivy"))


def semgrep_import(spark: SparkSession, root: str) -> DataFrame:
    """Code-scan JSON result documents to one findings row per result."""
    return D.semgrep(_docs(Landing(spark, root), "semgrep"))


def burp_import(spark: SparkSession, root: str) -> DataFrame:
    """Web-scan XML exports to findings rows, one per top-level issue with a real risk level."""
    return D.burp(_docs(Landing(spark, root), "burp"))


def web_issue_text_combined(spark: SparkSession, root: str) -> DataFrame:
    """Background and detail text of each top-level web-scan issue, joined by both recipes."""
    return D.web_issue_text_combined(_docs(Landing(spark, root), "burp"))


def asset_scan_import(spark: SparkSession, root: str) -> DataFrame:
    """Generic asset-scanner CSV exports mapped column by column onto the findings contract."""
    land = Landing(spark, root)
    return M.asset_scan(mapped_rows(land.uploads, land.asset_vulns, "assetscan"))


def policy_audit_import(spark: SparkSession, root: str) -> DataFrame:
    """Generic configuration-audit CSV exports mapped onto the compliance contract."""
    land = Landing(spark, root)
    return M.policy_audit(mapped_rows(land.uploads, land.policy_checks, "policyaudit"))


def upload_routing(spark: SparkSession, root: str) -> DataFrame:
    """Whether each upload's tool accepts its file type, why not, and which reader applies."""
    return U.upload_routing(Landing(spark, root).uploads)


def upload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every upload that yields no rows because it was refused or unreadable, with the reason."""
    land = Landing(spark, root)
    return U.upload_quarantine(land.uploads, land.scan_rows, land.asset_vulns, land.policy_checks)
