"""Conforming adapter output to the fixed findings and compliance contracts.

Both steps are one ``select`` and one ``filter``; they are idempotent, keep duplicate rows and need
no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions.levels import is_risk, is_status
from scanfold.functions.text import coerce_port_sql, sql_literal, sql_name
from scanfold.schemas import (
    COMPLIANCE_COLUMNS,
    COMPLIANCE_DEFAULTS,
    FINDINGS_COLUMNS,
    FINDINGS_DEFAULTS,
    TEXT_COLUMNS,
)


# Contract columns that may legitimately be '' and are added as '' when an adapter lacks them.
OPTIONAL_TEXT = ("cve", "evidence", "vpr_score")


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add an absent ``port`` as 0, absent optional text as '' and other absent text as null.

    A null then receives the contract default when the rows are conformed.
    """
    present = set(df.columns)

    def filler(c: str) -> Column:
        if c == "port":
            return F.lit(0).cast("bigint")
        return F.lit("") if c in OPTIONAL_TEXT else F.lit(None).cast("string")

    missing = {c: filler(c) for c in columns if c not in present}
    return df.withColumns(missing) if missing else df


def _text_sql(name: str, defaults: dict[str, str]) -> str:
    expr = f"CAST({sql_name(name)} AS STRING)"
    if name in defaults:
        expr = f"coalesce({expr}, {sql_literal(defaults[name])})"
    if name in TEXT_COLUMNS:
        expr = f"replace({expr}, char(10), '<br/>')"
    return f"{expr} AS {sql_name(name)}"


PORT_SQL = coerce_port_sql("CAST(port AS STRING)") + " AS port"
LEVELS_SQL = "('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')"
STATUSES_SQL = "('PASSED', 'FAILED', 'WARNING')"


def conform_findings(df: DataFrame, keep: Iterable[str] = (), null_risk: str = "drop") -> DataFrame:
    """Conform rows to the nine findings columns, followed by the ``keep`` lineage columns.

    risk is upper-cased without trimming and kept only if CRITICAL, HIGH, MEDIUM or LOW; port is
    the integer when its text is an optional sign and digits only, else 0; nulls get the contract
    defaults ('' kept); LF in description, remediation and evidence becomes the break token.
    ``null_risk='medium'`` gives a null risk MEDIUM before the filter.
    """
    df = add_missing_columns(df, FINDINGS_COLUMNS)
    risk = "upper(CAST(risk AS STRING))"
    if null_risk == "medium":
        risk = f"coalesce({risk}, 'MEDIUM')"
    exprs = []
    for name in FINDINGS_COLUMNS:
        if name == "risk":
            exprs.append(f"{risk} AS risk")
        elif name == "port":
            exprs.append(PORT_SQL)
        else:
            exprs.append(_text_sql(name, FINDINGS_DEFAULTS))
    return df.selectExpr(*exprs, *[sql_name(k) for k in keep]).where(f"risk IN {LEVELS_SQL}")


def conform_compliance(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Conform rows to the eight compliance columns, followed by the ``keep`` lineage columns.

    status is upper-cased and kept only if PASSED, FAILED or WARNING; risk is upper-cased, null
    when null, '' or spaces only, and never filtered; port and text as for findings.
    """
    df = add_missing_columns(df, [c for c in COMPLIANCE_COLUMNS if c != "risk"])
    if "risk" not in df.columns:
        df = df.withColumn("risk", F.lit(None).cast("string"))
    exprs = []
    for name in COMPLIANCE_COLUMNS:
        if name == "risk":
            exprs.append("CASE WHEN trim(CAST(risk AS STRING)) != '' THEN upper(CAST(risk AS STRING)) END AS risk")
        elif name == "status":
            exprs.append("upper(CAST(status AS STRING)) AS status")
        elif name == "port":
            exprs.append(PORT_SQL)
        else:
            exprs.append(_text_sql(name, COMPLIANCE_DEFAULTS))
    return df.selectExpr(*exprs, *[sql_name(k) for k in keep]).where(f"status IN {STATUSES_SQL}")


def default_compliance_risk(df: DataFrame) -> DataFrame:
    """Give a null compliance risk the value MEDIUM, as the platform does on import."""
    return df.withColumn("risk", F.coalesce(F.col("risk"), F.lit("MEDIUM")))


def conditional_field(df: DataFrame, name: str, condition: Column, then: Column, otherwise: Column) -> DataFrame:
    """Choose a field by row type, e.g. a check's status for compliance rows and NEW otherwise."""
    return df.withColumn(name, F.when(condition, then).otherwise(otherwise))


def project_fields(
    df: DataFrame,
    rename: dict[str, str] | None = None,
    constants: dict[str, object] | None = None,
    drop: Iterable[str] = (),
    order: Iterable[str] | None = None,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Rename columns, add literal (or typed null) columns, drop columns and fix the order, in one select.

    ``types`` gives the type of a constant, so ``None`` can become a typed null.
    """
    rename, constants, types = rename or {}, constants or {}, types or {}
    dropped = set(drop)
    cols = {rename.get(c, c): F.col(c) for c in df.columns if c not in dropped}
    for name, value in constants.items():
        lit = F.lit(value)
        cols[name] = lit.cast(types[name]) if name in types else lit
    names = list(order) if order is not None else list(cols)
    return df.select(*[cols[n].alias(n) for n in names])


def union_reports(*dfs: DataFrame) -> DataFrame:
    """Concatenate reports by column name, keeping duplicates; absent columns are null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def filter_valid_risk(df: DataFrame, col: str = "risk") -> DataFrame:
    """Keep rows whose level is exactly CRITICAL, HIGH, MEDIUM or LOW (nulls dropped)."""
    return df.where(is_risk(col))


def filter_valid_status(df: DataFrame, col: str = "status") -> DataFrame:
    """Keep rows whose status is exactly PASSED, FAILED or WARNING."""
    return df.where(is_status(col))
