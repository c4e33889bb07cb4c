"""Licence scans: notice phrases and SPDX identifier tags in texts.

One Aho-Corasick automaton finds all phrases and tags in a single pass over the text's words. What
follows a tag is a licence expression, in which ``with`` binds more than ``and``, and ``and`` more than
``or``; a shunting-yard parser evaluates it to the licences it names and those that it always requires.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.benchmark_overlap import words_of
from scanfold.llm.columns import append_columns

#: Words of notices, and the label each stands for.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TAG = "spdx license identifier"
#: Families of SPDX identifiers by how the identifiers begin.
FAMILIES = {"gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "apache": "apache", "mit": "mit", "cc-by": "cc-by", "cc0": "cc0", "bsd": "bsd", "mpl": "mpl", "isc": "isc", "epl": "epl", "unlicense": "unlicense"}
BINDING = {"or": 1, "and": 2, "with": 3}
EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE | re.ASCII)
PART = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")


def joined(a: set[str], b: set[str]) -> set[str]:
    """Both sets in one, made by adding the smaller one to the larger."""
    small, large = sorted((a, b), key=len)
    large |= small
    return large


def parse_expression(text: str) -> tuple[set[str], set[str]] | None:
    """The identifiers that a licence expression names, and those that apply whichever choice one takes.

    An exception joins its licence as ``licence with exception``. Words that no operator joins to the
    expression end it. Returns None if the expression is incomplete, its brackets do not match or ``with``
    joins more than a licence and an exception. Time grows with the expression's length, not its choices.
    """
    output: list[tuple[set[str], set[str]]] = []
    waiting: list[str] = []

    def apply(operator: str) -> bool:
        (right, right_needed), (left, left_needed) = output.pop(), output.pop()
        if operator == "with":
            if len(left) > 1 or len(right) > 1 or any(" with " in name for name in left | right):
                return False
            name = " with ".join([*left, *right])
            output.append(({name}, {name}))
            return True
        if operator == "or":
            needed = left_needed & right_needed
        else:
            needed = joined(left_needed, right_needed)
        output.append((joined(left, right), needed))
        return True

    operand_next = True
    for part in PART.findall(text.lower()):
        if operand_next and part == "(":
            waiting.append(part)
        elif operand_next and part not in BINDING and part != ")":
            output.append(({part}, {part}))
            operand_next = False
        elif not operand_next and part == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                if not apply(operator):
                    return None
        elif not operand_next and part in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[part]:
                if not apply(waiting.pop()):
                    return None
            waiting.append(part)
            operand_next = True
        elif operand_next:
            return None
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        if not apply(waiting.pop()):
            return None
    return output[0]


def family(identifier: str) -> str:
    """The label of an SPDX identifier: its family's, or the identifier itself."""
    name = identifier.split(" with ")[0]
    fitting = [start for start in FAMILIES if name == start or name.startswith(start + "-")]
    return FAMILIES[max(fitting, key=len)] if fitting else name


@cache
def automaton() -> ahocorasick.Automaton:
    """Phrases and the tag between spaces, as they stand in a text's joined words."""
    found = ahocorasick.Automaton()
    for phrase in [*PHRASES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """Licences that one text names; see :func:`mark_licenses`."""
    words = words_of(text.encode("utf-8", "replace"))
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, tagged, counted, at = [], False, 0, 0
    for end, phrase in automaton().iter(joined):
        start = end - len(phrase) - 1
        counted += joined.count(" ", at, start)
        at = start
        if phrase == TAG:
            tagged = True
        else:
            places.append((counted, PHRASES[phrase]))
    expressions = [found for match in EXPRESSION.finditer(text) if (found := parse_expression(match[1]))] if tagged else []
    base = sorted({label for _, label in places})
    tags = {family(name) for named, _ in expressions for name in named}
    starts = [start for start, _ in places]
    return {
        "n_words": len(words), "n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
        "base_labels": base, "labels": sorted(tags | set(base)),
        "expressions": [{"named": sorted(named), "required": sorted(required)} for named, required in expressions],
        "score": 1.0 if expressions else 1 - 0.5 ** len(places),
    }


FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels array<string>, labels array<string>, "
    "expressions array<struct<named:array<string>,required:array<string>>>, score double"
)


def mark_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the licences that each whole text names.

    ``n_base`` counts the places of notice phrases, ``first_word`` and ``last_word`` are the first and
    last place (word number from 0, null without any) and ``base_labels`` their licences; ``labels`` adds
    those of tags' ``expressions``. ``score`` is 1 with a valid tag, else it halves its distance to 1 with
    each phrase, from 0. A null text counts as empty. Existing columns of these names are replaced.
    """
    names = pa.list_(pa.string())
    expression = pa.struct([("named", names), ("required", names)])
    kinds = [pa.int64()] * 4 + [names] * 2 + [pa.list_(expression), pa.float64()]

    def make():
        def compute(texts):
            rows = [scan(value or "") for value in texts.to_pylist()]
            return [pa.array([row[name] for row in rows], kind) for name, kind in zip(rows[0], kinds)]

        return compute

    return append_columns(docs, text, FIELDS, make)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and tags of every document."""
    marked = mark_licenses(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return marked.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
