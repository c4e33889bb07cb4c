"""The two output contracts and the level vocabularies they allow."""

from __future__ import annotations

from pyspark.sql import types as T

# Risk levels a findings row may carry, highest first.
RISK_LEVELS = ["CRITICAL", "HIGH", "MEDIUM", "LOW"]
# Risk levels a compliance row may carry (besides null).
COMPLIANCE_RISKS = ["HIGH", "MEDIUM", "LOW"]
# Statuses a compliance row may carry.
STATUS_LEVELS = ["PASSED", "FAILED", "WARNING"]

# The line-break token that replaces LF in text columns.
BREAK = "<br/>"

FINDINGS_COLUMNS = [
    "cve", "risk", "host", "port", "name", "description", "remediation", "evidence", "vpr_score",
]
COMPLIANCE_COLUMNS = [
    "risk", "host", "port", "name", "description", "remediation", "evidence", "status",
]

FINDINGS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "port" else T.StringType()) for c in FINDINGS_COLUMNS]
)
COMPLIANCE_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "port" else T.StringType()) for c in COMPLIANCE_COLUMNS]
)

# Null replacements applied when conforming to the findings contract.
FINDINGS_DEFAULTS = {
    "cve": "",
    "host": "unknown",
    "name": "Unknown Vulnerability",
    "description": "No description available",
    "remediation": "No remediation available",
    "evidence": "",
    "vpr_score": "",
}
# Null replacements applied when conforming to the compliance contract (risk stays nullable).
COMPLIANCE_DEFAULTS = {
    "host": "unknown",
    "name": "Unknown Vulnerability",
    "description": "No description available",
    "remediation": "No remediation available",
    "evidence": "",
}
# Null replacements of the bug-bounty interchange CSV import; cve differs from the contract's.
INTERCHANGE_DEFAULTS = dict(FINDINGS_DEFAULTS, cve="UNKNOWN")

# Header of the bug-bounty interchange CSV, in file order.
INTERCHANGE_HEADER = [
    "CVE", "Risk", "Host", "Port", "Name", "Description", "Solution", "Plugin Output", "VPR Score",
]

# Text columns whose LF characters become the break token.
TEXT_COLUMNS = ["description", "remediation", "evidence"]

# Lineage columns carried next to the contract columns.
LINEAGE_COLUMNS = ["tool", "source_file"]

# Categories held by the tools.
VULNERABILITY_TOOLS = ["nessus", "trivy", "semgrep", "codeaudit", "burp", "yeswehack", "assetscan"]
COMPLIANCE_TOOLS = ["nessus_compliance", "policyaudit"]
