"""Routing of uploaded reports to adapters, and the quarantine of uploads that give no rows.

Every upload names its tool and a MIME-like file type. A tool accepts a fixed set of types; the
test is exact except for the web scanner, whose XML types are matched in any letter case. The
routing is a column expression over the uploads table, so it needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanfold.functions import variant as V
from scanfold.functions.large_json import parse_outline
from scanfold.sources.json_records import record_layout
from scanfold.sources.xml_reports import xml_is_malformed

# Accepted file types per tool: (reader, accepted types, case-insensitive match).
ROUTES: dict[str, tuple[str, tuple[str, ...], bool]] = {
    "nessus": ("csv", ("text/csv",), False),
    "nessus_compliance": ("csv", ("text/csv",), False),
    "codeaudit": ("csv", ("text/csv", "csv"), False),
    "yeswehack": ("csv", ("text/csv", "csv"), False),
    "assetscan": ("csv", ("text/csv", "csv"), False),
    "policyaudit": ("csv", ("text/csv", "csv"), False),
    "trivy": ("json", ("application/json", "json"), False),
    "semgrep": ("json", ("application/json", "json"), False),
    "burp": ("xml", ("xml", "application/xml", "text/xml", "application/x-xml"), True),
}

# The landed row table that holds the data lines of each CSV tool's files.
ROW_TABLES = {"assetscan": "asset_vulns", "policyaudit": "policy_checks"}
DEFAULT_ROW_TABLE = "scan_rows"

UNKNOWN_TOOL = "unknown tool"
UNSUPPORTED_TYPE = "unsupported file type"
EMPTY_FILE = "empty file"
MALFORMED = "malformed"
UNKNOWN_LAYOUT = "unknown layout"


def register_route(tool: str, reader: str, file_types: Iterable[str], case_insensitive: bool = False) -> None:
    """Accept ``file_types`` for a new ``tool``, read with ``reader`` ('csv', 'json', 'records' or 'xml')."""
    ROUTES[tool] = (reader, tuple(file_types), case_insensitive)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values) -> str:
    return ", ".join(_quote(v) for v in values)


def accepted_sql(tool: str = "tool", file_type: str = "file_type") -> str:
    """SQL for whether the tool accepts the file type: exact, or case-insensitive where the route says."""
    arms = []
    for name, (_, types, ci) in ROUTES.items():
        if ci:
            test = f"lower({file_type}) IN ({_in_list(t.lower() for t in types)})"
        else:
            test = f"{file_type} IN ({_in_list(types)})"
        arms.append(f"WHEN {tool} = {_quote(name)} THEN coalesce({test}, false)")
    return f"coalesce(CASE {' '.join(arms)} ELSE false END, false)"


def known_tool_sql(tool: str = "tool") -> str:
    return f"coalesce({tool} IN ({_in_list(ROUTES)}), false)"


def reader_sql(tool: str = "tool") -> str:
    arms = " ".join(f"WHEN {tool} = {_quote(name)} THEN {_quote(reader)}" for name, (reader, _, _) in ROUTES.items())
    return f"CASE {arms} END"


def route(uploads: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``reader`` to every upload row."""
    accepted = accepted_sql()
    routed = uploads.selectExpr(
        "*",
        f"{accepted} AS accepted",
        f"CASE WHEN NOT {known_tool_sql()} THEN {_quote(UNKNOWN_TOOL)} WHEN NOT {accepted} THEN {_quote(UNSUPPORTED_TYPE)} END AS reason",
        f"CASE WHEN {accepted} THEN {reader_sql()} END AS reader",
    )
    return routed


def upload_routing(uploads: DataFrame) -> DataFrame:
    """One row per upload: whether its tool accepts its file type, why not, and the reader to use."""
    return route(uploads).select("upload_id", "source_file", "tool", "accepted", "reason", "reader")


def accepted_uploads(uploads: DataFrame, tools: Iterable[str]) -> DataFrame:
    return route(uploads).where(f"accepted AND tool IN ({_in_list(tools)})")


def accepted_files(uploads: DataFrame, tools: Iterable[str]) -> DataFrame:
    """Distinct ``(source_file, tool)`` of accepted uploads of ``tools``; a re-sent file counts once."""
    return accepted_uploads(uploads.select("source_file", "tool", "file_type"), tools).select(
        "source_file", "tool"
    ).distinct()


def accepted_documents(uploads: DataFrame, tools: Iterable[str]) -> DataFrame:
    """``(source_file, tool, content)`` of accepted document uploads, one row per file.

    A file that was sent again counts as it was sent last (by ``upload_id``, which is unique). The few
    uploads that this leaves out are found without their content, so that documents stay where they were read.
    """
    accepted = accepted_uploads(uploads.select("upload_id", "source_file", "tool", "file_type", "content"), tools)
    later = Window.partitionBy("source_file", "tool").orderBy(F.desc("upload_id"))
    narrow = accepted_uploads(uploads.select("upload_id", "source_file", "tool", "file_type"), tools)
    replaced = narrow.withColumn("place", F.row_number().over(later)).where("place > 1").select("upload_id")
    return accepted.join(replaced, "upload_id", "left_anti").select("source_file", "tool", "content")


def trivy_layout(doc: Column) -> Column:
    """'legacy' when the top-level object has ``vulnerabilities``, else 'modern' with ``Results``, else null."""
    obj = V.is_object(doc)
    return (
        F.when(obj & V.has_key(doc, "vulnerabilities"), F.lit("legacy"))
        .when(obj & V.has_key(doc, "Results"), F.lit("modern"))
    )


def csv_files_with_rows(scan_rows: DataFrame, asset_vulns: DataFrame, policy_checks: DataFrame) -> DataFrame:
    """``(row_table, source_file)`` for every file that has at least one landed row."""
    parts = [
        scan_rows.select(F.lit("scan_rows").alias("row_table"), "source_file"),
        asset_vulns.select(F.lit("asset_vulns").alias("row_table"), "source_file"),
        policy_checks.select(F.lit("policy_checks").alias("row_table"), "source_file"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def row_table_expr(tool: str = "tool") -> Column:
    arms = " ".join(f"WHEN {tool} = {_quote(name)} THEN {_quote(table)}" for name, table in ROW_TABLES.items())
    return F.expr(f"CASE {arms} ELSE {_quote(DEFAULT_ROW_TABLE)} END" if arms else _quote(DEFAULT_ROW_TABLE))


def upload_quarantine(
    uploads: DataFrame, scan_rows: DataFrame, asset_vulns: DataFrame, policy_checks: DataFrame
) -> DataFrame:
    """Every upload that yields no rows because it was refused or unreadable, with the first reason.

    Reasons, in order: unknown tool, unsupported file type, empty file (no content, or a CSV file
    without landed rows), malformed (not one well-formed JSON value or XML document; a repeated JSON
    key counts), unknown layout (a container-scan document with neither known top-level key).
    """
    with_rows = csv_files_with_rows(scan_rows, asset_vulns, policy_checks).withColumn("has_rows", F.lit(True))
    routed = route(uploads).withColumn("row_table", F.when(F.col("reader") == "csv", row_table_expr()))
    joined = V.with_parsed(routed.join(with_rows, ["row_table", "source_file"], "left"), "content", "doc", parse_outline)
    content = F.col("content")
    reader = F.col("reader")
    no_content = content.isNull() | (content == F.lit(""))
    doc = F.col("doc")
    reason = F.coalesce(
        F.col("reason"),
        F.when(reader.isin("json", "records", "xml") & no_content, F.lit(EMPTY_FILE)),
        F.when((reader == "csv") & F.col("has_rows").isNull(), F.lit(EMPTY_FILE)),
        F.when((reader == "json") & doc.isNull(), F.lit(MALFORMED)),
        F.when((reader == "records") & record_layout(content).isNull(), F.lit(MALFORMED)),
        F.when((reader == "xml") & xml_is_malformed(content), F.lit(MALFORMED)),
        F.when((F.col("tool") == "trivy") & trivy_layout(doc).isNull(), F.lit(UNKNOWN_LAYOUT)),
    )
    return (
        joined.select("upload_id", "source_file", "tool", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
