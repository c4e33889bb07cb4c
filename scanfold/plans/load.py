"""Loading every accepted report into the findings and compliance tables.

Copies of a landed CSV line (a file landed twice) are removed with a shuffle on ``(source_file, row_no)``,
which spreads evenly even when one file or host dominates, and only then are the lines joined to their
file's tool. Each CSV tool reads the lines on its own; the adapters are narrow transformations of them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.functions.text import null_if_empty, sql_literal, sql_name
from scanfold.operators import csv_adapters as C
from scanfold.operators import document_adapters as D
from scanfold.operators import mapped as M
from scanfold.operators.conform import conform_compliance, conform_findings
from scanfold.operators.registry import custom_outputs
from scanfold.schemas import COMPLIANCE_COLUMNS, FINDINGS_COLUMNS
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import accepted_documents, accepted_files, accepted_uploads

# Cells of a landed CSV line under the interchange header, with normalised names.
SCAN_ROW_CELLS = [
    "cve", "risk", "host", "protocol", "port", "name", "description", "solution", "plugin_output", "vpr_score",
]
CSV_TOOLS = ["nessus", "nessus_compliance", "codeaudit", "yeswehack"]
DOCUMENT_TOOLS = ["trivy", "semgrep", "burp"]


def distinct_lines(scan_rows: DataFrame) -> DataFrame:
    """One row per ``(source_file, row_no)``: rows equal in those two are copies of one line.

    De-duplicating on the key (not on the whole row) lets Spark prune every cell a job does not
    read, so a two-column report scans two columns of the largest table.
    """
    return scan_rows.dropDuplicates(["source_file", "row_no"])


def accepted_file_names(uploads: DataFrame, tools: Iterable[str]) -> DataFrame:
    """``source_file`` of every accepted upload of ``tools`` (repeated for re-sent files)."""
    return accepted_uploads(uploads.select("source_file", "tool", "file_type"), tools).select("source_file")


def tool_lines(
    uploads: DataFrame, scan_rows: DataFrame, tool: str, as_written: bool = False, every_cell: bool = False
) -> DataFrame:
    """Data lines of every accepted CSV file of ``tool``, once each.

    A left semi join keeps each line once however often its file was uploaded, so the file list
    needs no de-duplication of its own. With ``every_cell`` (the caller reads all cells, so
    nothing could be pruned) copies are removed as whole rows, a hash aggregation without a sort.
    """
    cells_in = scan_rows.select("source_file", "row_no", *SCAN_ROW_CELLS)
    lines = cells_in.distinct() if every_cell else distinct_lines(cells_in)
    cells = [sql_name(c) if as_written else f"nullif({sql_name(c)}, '') AS {sql_name(c)}" for c in SCAN_ROW_CELLS]
    return lines.join(accepted_file_names(uploads, [tool]), "source_file", "left_semi").selectExpr(
        "source_file", "row_no", *cells
    )


def csv_lines(
    uploads: DataFrame, scan_rows: DataFrame, tools: Iterable[str] = CSV_TOOLS, as_written: bool = False
) -> DataFrame:
    """Data lines of every accepted CSV file of ``tools``, once each, with the file's tool.

    Empty cells read as null, as a CSV reader mapping empty cells to null gives them, unless
    ``as_written`` keeps '' and null apart.
    """
    files = accepted_files(uploads, tools)
    lines = distinct_lines(scan_rows.select("source_file", "row_no", *SCAN_ROW_CELLS))
    cells = [F.col(c) if as_written else null_if_empty(c).alias(c) for c in SCAN_ROW_CELLS]
    return lines.join(files, "source_file").select("source_file", "row_no", "tool", *cells)


def mapped_rows(uploads: DataFrame, rows: DataFrame, tool: str) -> DataFrame:
    """Rows of a mapped tool's export whose file has an accepted upload; repeated rows stay repeated."""
    return rows.join(accepted_file_names(uploads, [tool]), "source_file", "left_semi")


def documents(uploads: DataFrame, tools: Iterable[str] = DOCUMENT_TOOLS) -> DataFrame:
    return accepted_documents(uploads, tools)


def docs_of(docs: DataFrame, tool: str) -> DataFrame:
    return docs.where(F.col("tool") == F.lit(tool)).select("source_file", "content")


def adapter_outputs(land: Landing) -> dict[str, DataFrame]:
    """Each vulnerability tool's adapter output (``source_file`` plus the adapter's columns)."""
    uploads, scan_rows = land.uploads, land.scan_rows
    docs = documents(uploads)
    return {
        "nessus": C.nessus_va(tool_lines(uploads, scan_rows, "nessus")),
        "trivy": D.trivy(docs_of(docs, "trivy")),
        "semgrep": D.semgrep(docs_of(docs, "semgrep")),
        "codeaudit": C.codeaudit(tool_lines(uploads, scan_rows, "codeaudit")),
        "burp": D.burp(docs_of(docs, "burp")),
        "yeswehack": C.yeswehack_csv(tool_lines(uploads, scan_rows, "yeswehack")),
        "assetscan": M.asset_scan(mapped_rows(uploads, land.asset_vulns, "assetscan")),
    }


def compliance_adapter_outputs(land: Landing) -> dict[str, DataFrame]:
    uploads = land.uploads
    return {
        "nessus_compliance": C.nessus_compliance(tool_lines(uploads, land.scan_rows, "nessus_compliance")),
        "policyaudit": M.policy_audit(mapped_rows(uploads, land.policy_checks, "policyaudit")),
    }


def tagged_union(outputs: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    # Adapters differ in the port's type (text for some scanners); the union carries it as text
    # and the conforming step turns it into the contract's integer.
    exprs = [f"CAST(port AS STRING) AS port" if c == "port" else sql_name(c) for c in columns]
    parts = [df.selectExpr(*exprs, f"{sql_literal(tool)} AS tool", "source_file") for tool, df in outputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_table(land: Landing) -> DataFrame:
    """All accepted vulnerability reports in the nine-column contract, with tool and file lineage."""
    outputs = adapter_outputs(land)
    outputs.update(custom_outputs(land, "findings"))
    return conform_findings(tagged_union(outputs, FINDINGS_COLUMNS), keep=("tool", "source_file"))


def compliance_table(land: Landing) -> DataFrame:
    """All accepted compliance audits in the eight-column contract, with tool and file lineage."""
    outputs = compliance_adapter_outputs(land) | custom_outputs(land, "compliance")
    return conform_compliance(tagged_union(outputs, COMPLIANCE_COLUMNS), keep=("tool", "source_file"))


def findings_load(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted vulnerability report of every tool, conformed into one findings table."""
    return findings_table(Landing(spark, root))


def compliance_load(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted compliance audit, conformed into one checks table."""
    return compliance_table(Landing(spark, root))
