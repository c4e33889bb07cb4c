"""Text expressions used by the adapters and the conforming step.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.schemas import BREAK

# An optional sign followed by ASCII digits only, the whole value.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """A column name as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


# Expressions on named columns are written as one SQL expression each: the same expression tree,
# built with one call into the JVM instead of one call per operator.


def null_if_empty(c: str | Column) -> Column:
    """'' becomes null, as a CSV reader that maps empty cells to null would give."""
    if isinstance(c, str):
        return F.expr(f"nullif({sql_name(c)}, '')")
    return F.nullif(c, F.lit(""))


def breaks(c: str | Column, token: str = BREAK) -> Column:
    """Replace every LF by ``token``; CR and HTML stay as they are. Null stays null."""
    if isinstance(c, str):
        return F.expr(f"replace({sql_name(c)}, char(10), {sql_literal(token)})")
    return F.replace(c, F.lit("\n"), F.lit(token))


def first_non_empty(*cols: str | Column) -> Column:
    """The first value that is neither null nor ''; null when there is none."""
    return F.coalesce(*[null_if_empty(c) for c in cols])


def first_non_empty_or_last(*cols: str | Column) -> Column:
    """Like ``a or b or c`` in Python: the first value neither null nor '', else the last value."""
    *head, last = cols
    return F.coalesce(*[null_if_empty(c) for c in head], col_of(last)) if head else col_of(last)


def coerce_port_sql(expr: str) -> str:
    return f"coalesce(CASE WHEN {expr} RLIKE {sql_literal(INTEGER_TEXT)} THEN try_cast({expr} AS BIGINT) END, 0L)"


def coerce_port(c: str | Column) -> Column:
    """Text to a 64-bit integer when it is an optional sign and digits only; anything else is 0."""
    if isinstance(c, str):
        return F.expr(coerce_port_sql(sql_name(c)))
    return F.coalesce(F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def fill_defaults(defaults: dict[str, str]) -> dict[str, Column]:
    """Per column, text with nulls replaced by the default; '' is kept."""
    return {name: F.coalesce(F.col(name).cast("string"), F.lit(value)) for name, value in defaults.items()}


def regex_group(c: str | Column, pattern: str, group: int = 1) -> Column:
    """The ``group`` of the first match of ``pattern``; null (not '') when there is no match."""
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def extract_line_number(c: str | Column) -> Column:
    """First ``Line:`` followed by optional whitespace and digits, as an integer.

    0 when the text has no such match (``line: 7`` does not match); null when the text is null.
    """
    c = col_of(c)
    pattern = r"(?U)Line:\s*([0-9]+)"
    return F.when(c.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(regex_group(c, pattern).try_cast("bigint"), F.lit(0).cast("bigint"))
    )


def trim_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` removes only spaces)."""
    return F.regexp_replace(col_of(c), r"(?U)\A\s+|\s+\z", "")


# Patterns of an audit text: a title line, a blank line, the body and an "Actual Value:" block.
# Lines are split at LF only; CR is an ordinary character.
AUDIT_NAME = r"\A([^\n]*): \[[^\n]*\]"
AUDIT_BODY = r"\A[^\n]*\n[^\n]*\n([\s\S]*)"
AUDIT_MARKER_TAIL = r"(?U)Actual Value:\s*\n[\s\S]*"
AUDIT_EVIDENCE = r"(?U)Actual Value:\s*\n([\s\S]*)"


def split_audit_text(c: str | Column) -> dict[str, Column]:
    """Split an audit text into name, description and evidence.

    * name: line 1 up to the last ``: [`` that has a ``]`` later on the line, untrimmed.
    * description: everything after the second LF, cut before the first ``Actual Value:``
      followed by optional whitespace and a LF, then breaks.
    * evidence: the text after the last LF of the whitespace that follows that marker, breaks,
      then surrounding whitespace removed. Null without the marker.
    """
    c = col_of(c)
    body = regex_group(c, AUDIT_BODY)
    description = breaks(F.regexp_replace(body, AUDIT_MARKER_TAIL, ""))
    evidence = trim_whitespace(breaks(regex_group(c, AUDIT_EVIDENCE)))
    return {"name": regex_group(c, AUDIT_NAME), "description": description, "evidence": evidence}


def format_description(c: str | Column, max_length: int | None = None) -> Column:
    """Null becomes '' and LF the break token. With ``max_length``, longer text is cut there and ends in '...'."""
    text = F.coalesce(breaks(col_of(c)), F.lit(""))
    if max_length is None:
        return text
    return F.when(F.length(text) > max_length, F.concat(F.substring(text, 1, max_length), F.lit("..."))).otherwise(text)


def combine_fields(cols: Iterable[str | Column], sep: str, fill_nulls: bool) -> Column:
    """Join text columns with ``sep``. With ``fill_nulls`` a null part counts as ''; else any null gives null."""
    parts = [F.coalesce(col_of(c), F.lit("")) if fill_nulls else col_of(c) for c in cols]
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(sep))
        out.append(p)
    return F.concat(*out)


def extract_fields(df: DataFrame, col: str, patterns: dict[str, str]) -> DataFrame:
    """Add one column per named pattern: its first capture group, null where it does not match."""
    return df.withColumns({name: regex_group(col, pattern) for name, pattern in patterns.items()})


def normalize_header(name: str, strip: bool = False, hyphens: bool = False) -> str:
    """Lower-case a column name and turn each space into '_'; optionally trim first or also map '-'."""
    if strip:
        name = name.strip()
    name = name.lower().replace(" ", "_")
    return name.replace("-", "_") if hyphens else name


def normalize_headers(df: DataFrame, strip: bool = False, hyphens: bool = False) -> DataFrame:
    return df.toDF(*[normalize_header(c, strip, hyphens) for c in df.columns])
