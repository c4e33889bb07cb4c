"""User-registered adapters for tools the library does not know.

``register`` names a tool, the table it produces (findings or compliance), the file types it
accepts and a ``DataFrame -> DataFrame`` adapter. The shared reader routes the tool's uploads to
it, and the conforming step runs on its output, so a new tool needs only its own mapping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanfold.sources import uploads as U
from scanfold.sources.json_records import json_records, record_layout

Adapter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CustomAdapter:
    tool: str
    kind: str  # 'findings' or 'compliance'
    reader: str  # 'csv', 'json', 'records' or 'xml'
    adapter: Adapter
    row_table: str | None = None
    columns: tuple[str, ...] = ()


_ADAPTERS: dict[str, CustomAdapter] = {}


def register(
    tool: str,
    kind: str,
    file_types: Iterable[str],
    fn: Adapter,
    reader: str = "json",
    row_table: str | None = None,
    case_insensitive: bool = False,
    columns: Iterable[str] = (),
) -> CustomAdapter:
    """Register ``fn`` as the adapter of ``tool``.

    For a document reader the adapter receives ``(source_file, content)`` rows of the tool's
    accepted uploads; for a CSV reader it receives the rows of ``row_table`` whose file has an
    accepted upload. Of whole CSV files (``scanfold.plans.files``) it receives the ``columns``, named as in
    the files' headers. The reader 'records' takes JSON files whose objects stand in an array, under ``records`` or
    one on a line, and gives the adapter a row for each, with its ``columns`` as text. It must return ``source_file`` plus the contract columns it can fill.
    """
    if kind not in ("findings", "compliance"):
        raise ValueError("kind must be 'findings' or 'compliance'")
    U.register_route(tool, reader, file_types, case_insensitive)
    if row_table:
        U.ROW_TABLES[tool] = row_table
    entry = CustomAdapter(tool, kind, reader, fn, row_table, tuple(columns))
    _ADAPTERS[tool] = entry
    return entry


def unregister(tool: str) -> None:
    _ADAPTERS.pop(tool, None)
    U.ROUTES.pop(tool, None)
    U.ROW_TABLES.pop(tool, None)


def registered(kind: str | None = None) -> list[CustomAdapter]:
    return [a for a in _ADAPTERS.values() if kind is None or a.kind == kind]


def document_rows(docs: DataFrame, entry: CustomAdapter) -> DataFrame:
    """What the adapter gets of its tool's documents (``source_file, content``)."""
    docs = docs.select("source_file", "content")
    if entry.reader != "records":
        return docs
    return json_records(docs.withColumn("layout", record_layout(F.col("content"))).where("layout IS NOT NULL"), entry.columns)


def adapter_input(land, entry: CustomAdapter) -> DataFrame:
    if entry.reader == "csv":
        rows = land.table(entry.row_table or U.DEFAULT_ROW_TABLE)
        files = U.accepted_files(land.uploads, [entry.tool]).select("source_file")
        return rows.join(files, "source_file", "left_semi")
    return document_rows(U.accepted_documents(land.uploads, [entry.tool]), entry)


def run_adapter(land, tool: str) -> DataFrame:
    entry = _ADAPTERS[tool]
    return adapter_input(land, entry).transform(entry.adapter)


def custom_outputs(land, kind: str) -> dict[str, DataFrame]:
    """Outputs of the registered adapters of one kind, with absent contract columns added."""
    from scanfold.operators.conform import add_missing_columns
    from scanfold.schemas import COMPLIANCE_COLUMNS, FINDINGS_COLUMNS

    columns = FINDINGS_COLUMNS if kind == "findings" else COMPLIANCE_COLUMNS
    return {a.tool: add_missing_columns(run_adapter(land, a.tool), columns) for a in registered(kind)}
