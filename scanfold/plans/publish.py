"""Publishing every table of one landing folder in one run.

Stores the findings, with the exported bug-bounty rows, the compliance checks and the refused uploads
with their reasons. A later folder adds its files to the tables and replaces those sent again.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from scanfold.plans.bounty import bounty_findings_load
from scanfold.plans.load import compliance_table, findings_table
from scanfold.sinks import store
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import upload_quarantine


def publish_tables(spark: SparkSession, root: str, out: str, include_bounty: bool = True) -> dict[str, str]:
    """Write ``findings``, ``compliance`` and ``quarantine`` under ``out``; returns their paths."""
    land = Landing(spark, root)
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("findings", "compliance", "quarantine")}
    findings = findings_table(land)
    files = land.uploads.select("source_file")
    if include_bounty:
        exported = bounty_findings_load(spark, root)
        findings = findings.unionByName(exported)
        files = files.union(exported.select("source_file"))
    store(findings, paths["findings"], files, parted=True)
    store(compliance_table(land), paths["compliance"], files, parted=True)
    store(upload_quarantine(land.uploads, land.scan_rows, land.asset_vulns, land.policy_checks), paths["quarantine"], files)
    return paths
