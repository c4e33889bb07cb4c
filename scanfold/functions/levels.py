"""Risk and status vocabularies: mapping scanner words onto the contract levels and ranking them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfold.functions.text import col_of, trim_whitespace
from scanfold.schemas import RISK_LEVELS, STATUS_LEVELS

# Bug-bounty criticality words (lower case) and the risk level each gives.
CRITICALITY_WORDS = {
    "critical": "CRITICAL",
    "c": "CRITICAL",
    "high": "HIGH",
    "h": "HIGH",
    "medium": "MEDIUM",
    "m": "MEDIUM",
    "low": "LOW",
    "l": "LOW",
}
# Generic scanner severity words: the criticality words plus 'med'.
SEVERITY_WORDS = dict(CRITICALITY_WORDS, med="MEDIUM")
# Severity words that mark an informational finding, which is dropped.
INFORMATIONAL_WORDS = ["info", "informational"]
# Audit status words written by configuration auditors and the status each gives.
STATUS_WORDS = {"Pass": "PASSED", "Fail": "FAILED", "Manual": "WARNING"}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, key)


def uppercase_level(c: str | Column) -> Column:
    """Upper-case a level without trimming."""
    return F.upper(col_of(c))


def is_risk(c: str | Column) -> Column:
    return col_of(c).isin(RISK_LEVELS)


def is_status(c: str | Column) -> Column:
    return col_of(c).isin(STATUS_LEVELS)


def map_criticality(c: str | Column) -> Column:
    """Trim and lower-case, then look the word up; unknown words and null give null."""
    return _lookup(CRITICALITY_WORDS, F.lower(trim_whitespace(c)))


def map_severity_strict(c: str | Column) -> Column:
    """Lower-case without trimming and look the word up; anything else, null included, gives null."""
    return _lookup(SEVERITY_WORDS, F.lower(col_of(c)))


def map_severity(c: str | Column) -> Column:
    """Lower-case; known words map to a level, informational words give null, others pass lower-cased."""
    low = F.lower(col_of(c))
    return F.when(low.isin(INFORMATIONAL_WORDS), F.lit(None).cast("string")).otherwise(
        F.coalesce(_lookup(SEVERITY_WORDS, low), low)
    )


def map_status(c: str | Column) -> Column:
    """Exact words Pass, Fail, Manual map to a status; others are upper-cased; non-statuses give null."""
    c = col_of(c)
    mapped = F.coalesce(_lookup(STATUS_WORDS, c), F.upper(c))
    return F.when(mapped.isin(STATUS_LEVELS), mapped)


def blank_to_null_upper(c: str | Column) -> Column:
    """Upper-case a compliance risk; null, '' and spaces-only values give null."""
    c = col_of(c)
    return F.when(F.trim(c) != F.lit(""), F.upper(c))


def risk_rank(c: str | Column) -> Column:
    """1 for CRITICAL down to 4 for LOW; null for anything else."""
    c = col_of(c)
    out = F.lit(None).cast("int")
    for i, level in reversed(list(enumerate(RISK_LEVELS, 1))):
        out = F.when(c == F.lit(level), F.lit(i)).otherwise(out)
    return out


def level_of_rank(c: str | Column) -> Column:
    """The risk level of a rank from ``risk_rank``; null for null."""
    return F.get(F.array(*[F.lit(x) for x in RISK_LEVELS]), col_of(c) - 1)


def max_risk(c: str | Column) -> Column:
    """Aggregate: the highest risk level in the group."""
    return level_of_rank(F.min(risk_rank(c)))


def status_severity(c: str | Column) -> Column:
    """Order of audit statuses from good to bad: PASSED 0, WARNING 1, FAILED 2."""
    c = col_of(c)
    return F.when(c == "FAILED", 2).when(c == "WARNING", 1).when(c == "PASSED", 0)


def status_of_severity(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c == 2, "FAILED").when(c == 1, "WARNING").when(c == 0, "PASSED")
