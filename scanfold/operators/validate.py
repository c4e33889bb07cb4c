"""Validation of findings and compliance tables against their contracts.

Row rules are evaluated per row into an array of broken rules and exploded, so the check is one
pass plus one grouped count; schema checks compare ``df.schema`` with the contract.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.schemas import (
    COMPLIANCE_COLUMNS,
    COMPLIANCE_RISKS,
    COMPLIANCE_SCHEMA,
    FINDINGS_COLUMNS,
    FINDINGS_SCHEMA,
    RISK_LEVELS,
    STATUS_LEVELS,
    TEXT_COLUMNS,
)

# Shape of a CVE identifier: CVE, four digits for the year, four or more digits.
CVE_SHAPE = r"\ACVE-[0-9]{4}-[0-9]{4,}\z"
MAX_PORT = 65535


def _rule(cond: Column, name: str, level: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("rule"), F.lit(level).alias("level")))


def row_rules(kind: str) -> list[Column]:
    """The rules a row of ``kind`` ('findings' or 'compliance') can break, as nullable structs."""
    risk = F.col("risk")
    if kind == "findings":
        columns = FINDINGS_COLUMNS
        risk_bad = risk.isNull() | ~risk.isin(RISK_LEVELS)
        nullable = []
    else:
        columns = COMPLIANCE_COLUMNS
        risk_bad = risk.isNotNull() & ~risk.isin(COMPLIANCE_RISKS)
        nullable = ["risk"]
    rules = [_rule(risk_bad, "risk", "error")]
    if kind == "compliance":
        status = F.col("status")
        rules.append(_rule(status.isNull() | ~status.isin(STATUS_LEVELS), "status", "error"))
    any_null = F.lit(False)
    for c in columns:
        if c not in nullable:
            any_null = any_null | F.col(c).isNull()
    rules.append(_rule(any_null, "null", "error"))
    newline = F.lit(False)
    for c in TEXT_COLUMNS:
        newline = newline | F.col(c).rlike("[\r\n]")
    rules.append(_rule(newline, "newline", "error"))
    if kind == "findings":
        cve = F.col("cve")
        rules.append(_rule((cve != "") & ~cve.rlike(CVE_SHAPE), "cve_shape", "warning"))
    port = F.col("port")
    rules.append(_rule((port < 0) | (port > MAX_PORT), "port_range", "warning"))
    return rules


def validate_rows(df: DataFrame, kind: str) -> DataFrame:
    """Each offending row with one output row per rule it breaks (``rule``, ``level``)."""
    broken = F.array_compact(F.array(*row_rules(kind)))
    return df.withColumn("broken", F.explode(broken)).select("*", "broken.rule", "broken.level").drop("broken")


def violations(df: DataFrame, kind: str) -> DataFrame:
    """Offending rows per (table, tool, source_file, rule), with the rule's level."""
    return (
        validate_rows(df.select(*(FINDINGS_COLUMNS if kind == "findings" else COMPLIANCE_COLUMNS), "tool", "source_file"), kind)
        .groupBy("tool", "source_file", "rule", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(kind).alias("table"), "tool", "source_file", "rule", "level", "rows")
    )


def distinct_value_check(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Every distinct value of ``col`` with its row count, flagged valid when it is in ``allowed``."""
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("value", F.coalesce(F.col("value").isin(list(allowed)), F.lit(False)).alias("valid"), "rows")


def schema_problems(
    actual: T.StructType, contract: T.StructType, ignore: Iterable[str] = ()
) -> list[tuple[str, str, int | None, int | None, str | None, str | None]]:
    """``(column, problem, expected_position, actual_position, expected_type, actual_type)`` rows.

    Problems are 'missing', 'extra', 'misplaced' (present at another position, positions counted
    from 1 without the ignored columns) and 'mistyped'.
    """
    ignore = set(ignore)
    fields = [f for f in actual.fields if f.name not in ignore]
    actual_pos = {f.name: i for i, f in enumerate(fields, 1)}
    actual_type = {f.name: f.dataType.simpleString() for f in fields}
    out = []
    for i, f in enumerate(contract.fields, 1):
        want = f.dataType.simpleString()
        if f.name not in actual_pos:
            out.append((f.name, "missing", i, None, want, None))
            continue
        if actual_pos[f.name] != i:
            out.append((f.name, "misplaced", i, actual_pos[f.name], want, actual_type[f.name]))
        if actual_type[f.name] != want:
            out.append((f.name, "mistyped", i, actual_pos[f.name], want, actual_type[f.name]))
    names = set(contract.names)
    for f in fields:
        if f.name not in names:
            out.append((f.name, "extra", None, actual_pos[f.name], None, actual_type[f.name]))
    return out


def validate_schema(df: DataFrame, kind: str, ignore: Iterable[str] = ()) -> DataFrame:
    """Schema problems of ``df`` against the ``kind`` contract, as a small DataFrame."""
    contract = FINDINGS_SCHEMA if kind == "findings" else COMPLIANCE_SCHEMA
    schema = "column string, problem string, expected_position int, actual_position int, expected_type string, actual_type string"
    return df.sparkSession.createDataFrame(schema_problems(df.schema, contract, ignore), schema)


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Fail when any of ``columns`` is absent, as an import of a file lacking a header column must."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def record_counts(df: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """Rows per value of ``by`` (for example per program or file), plus a total row with ``by`` null."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupingSets([keys, []], *keys).agg(F.count(F.lit(1)).alias("rows"))


def value_distribution(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col`` (null is its own group), for checking levels before or after filtering."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
