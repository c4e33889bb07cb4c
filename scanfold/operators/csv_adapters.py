"""Adapters for CSV reports that share the nine-column interchange header.

Each takes the report's data lines with normalised column names (``cve, risk, host, protocol,
port, name, description, solution, plugin_output, vpr_score``) and empty cells as null, plus
``source_file`` and ``row_no``. All are narrow transformations: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.functions.text import breaks, coerce_port_sql, split_audit_text, sql_literal
from scanfold.schemas import INTERCHANGE_DEFAULTS

# LF in network-scan text becomes the break token padded with spaces.
PADDED_BREAK = " <br/> "


def drop_informational(df: DataFrame, col: str = "risk") -> DataFrame:
    """Remove rows whose level is null or exactly 'None' ('none' and 'Info' stay)."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit("None")))


def nessus_va(rows: DataFrame) -> DataFrame:
    """Network-scan lines to findings as the network-scan adapter gives them.

    Informational rows are dropped; LF in description, solution and plugin output becomes
    ' <br/> '; solution is renamed remediation and plugin_output evidence. Nothing else changes:
    risk keeps its case, port stays text and nulls stay null.
    """
    return drop_informational(rows).select(
        "source_file",
        "row_no",
        "cve",
        "risk",
        "host",
        "protocol",
        "port",
        "name",
        breaks("description", PADDED_BREAK).alias("description"),
        breaks("solution", PADDED_BREAK).alias("remediation"),
        breaks("plugin_output", PADDED_BREAK).alias("evidence"),
        "vpr_score",
    )


def nessus_compliance(rows: DataFrame) -> DataFrame:
    """Compliance-audit lines to checks, splitting the audit text into name, description, evidence.

    The input risk column is the check's status; output risk is null. Host, port text and
    solution are copied.
    """
    parts = split_audit_text(F.col("description"))
    return drop_informational(rows).select(
        "source_file",
        "row_no",
        F.col("risk").alias("status"),
        "host",
        "port",
        F.col("solution").alias("remediation"),
        parts["name"].alias("name"),
        parts["description"].alias("description"),
        parts["evidence"].alias("evidence"),
        F.lit(None).cast("string").alias("risk"),
    )


def codeaudit(rows: DataFrame) -> DataFrame:
    """Code-analysis lines to findings; the port is the first line number in the evidence text."""
    line = "coalesce(try_cast(CASE WHEN plugin_output RLIKE '(?U)Line:\\\\s*([0-9]+)' THEN regexp_extract(plugin_output, '(?U)Line:\\\\s*([0-9]+)', 1) END AS BIGINT), 0L)"
    return rows.selectExpr(
        "source_file",
        "row_no",
        "coalesce(cve, '') AS cve",
        "upper(risk) AS risk",
        "host",
        f"CASE WHEN plugin_output IS NULL THEN CAST(NULL AS BIGINT) ELSE {line} END AS port",
        "name",
        "replace(description, char(10), '<br/>') AS description",
        "replace(solution, char(10), '<br/>') AS remediation",
        "replace(plugin_output, char(10), '<br/>') AS evidence",
        "coalesce(vpr_score, '0') AS vpr_score",
    ).where("risk IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')")


def yeswehack_csv(rows: DataFrame) -> DataFrame:
    """Bug-bounty interchange lines to findings, every null filled by the interchange defaults.

    The risk must already be one of the four levels, case-sensitively; the port is coerced to an
    integer (junk gives 0).
    """
    d = INTERCHANGE_DEFAULTS

    def filled(expr: str, key: str) -> str:
        return f"coalesce({expr}, {sql_literal(d[key])})"

    description = filled("replace(description, char(10), '<br/>')", "description")
    remediation = filled("replace(solution, char(10), '<br/>')", "remediation")
    evidence = filled("replace(plugin_output, char(10), '<br/>')", "evidence")
    return rows.where("risk IN ('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')").selectExpr(
        "source_file",
        "row_no",
        f"{filled('cve', 'cve')} AS cve",
        "risk",
        f"{filled('host', 'host')} AS host",
        f"{coerce_port_sql('port')} AS port",
        f"{filled('name', 'name')} AS name",
        f"{description} AS description",
        f"{remediation} AS remediation",
        f"{evidence} AS evidence",
        f"{filled('vpr_score', 'vpr_score')} AS vpr_score",
    )
