"""Access to parsed JSON documents held as VARIANT values.

A JSON document is parsed once with ``try_parse_json``; malformed text, text after the end of the value
and objects with a repeated key parse to null. Paths are case-sensitive. An absent key and an explicit JSON null are told apart
as a Python ``dict.get(key, default)`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanfold.functions.text import col_of


#: Stands after the value while it is parsed, as Spark's parser stops at the end of the first value.
END = "end of the document"


def parse_json(c: str | Column) -> Column:
    """Parse JSON text to a variant; null for null, '', malformed text, duplicate keys or more than one value."""
    pair = F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(f', "{END}"]')))
    ended = lambda p: F.try_variant_get(p, "$[1]", "string") == F.lit(END)
    return F.get(F.transform(F.array(pair), lambda p: F.when(ended(p), F.try_variant_get(p, "$[0]", "variant"))), 0)


def path(key: str) -> str:
    return "$" + "".join(f"['{k}']" for k in key.split("."))


def node(v: Column, key: str) -> Column:
    """The variant at ``key`` (dotted); SQL null when absent or when a parent is not an object."""
    return F.try_variant_get(v, path(key), "variant")


def text(v: Column, key: str) -> Column:
    """The value at ``key`` as text; null when absent or explicit null."""
    return F.try_variant_get(v, path(key), "string")


def text_or(v: Column, key: str, default: str = "") -> Column:
    """Like ``d.get(key, default)``: ``default`` when absent, null when explicit null, else the text."""
    return F.when(node(v, key).isNull(), F.lit(default)).otherwise(text(v, key))


def is_null_value(v: Column) -> Column:
    """True for an explicit JSON null."""
    return F.is_variant_null(v)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def has_key(v: Column, key: str) -> Column:
    """True when the object ``v`` has ``key`` (even with a null value)."""
    return node(v, key).isNotNull()


def items(v: Column, key: str | None = None) -> Column:
    """The array at ``key`` (or ``v`` itself) as ``array<variant>``; null when absent, null or not an array."""
    target = v if key is None else node(v, key)
    return F.try_variant_get(target, "$", "array<variant>")


def size_of(v: Column, key: str | None = None) -> Column:
    """Length of the array at ``key``; null when it is not an array."""
    return F.size(items(v, key))


def with_parsed(df, source: str, name: str, parse=parse_json):
    """Add ``name``, the variant parse of the JSON text column ``source``, computed once per row.

    The value comes out of a one-element generator. Filters and projections that use it cannot
    be pushed below a generator's output, so Catalyst cannot copy the parse into every field
    and filter that reads the document.
    """
    return df.select("*", F.explode(F.array(parse(F.col(source)))).alias(name))


def flatten_nested(df, col: str, array_path: str, fields: dict, keep=("source_file",)):
    """One row per element of the array at ``array_path`` of the variant ``col``.

    ``fields`` maps output names to a dotted path inside the element, or to ``(path, default)``:
    the default replaces an absent key while an explicit null stays null. A null, absent or
    empty array gives no row.
    """
    exploded = df.select(*keep, F.explode(items(F.col(col), array_path)).alias("_e"))
    e = F.col("_e")
    out = []
    for name, spec in fields.items():
        p, default = spec if isinstance(spec, tuple) else (spec, None)
        out.append((text(e, p) if default is None else text_or(e, p, default)).alias(name))
    return exploded.select(*keep, *out)


# The same accessors as SQL text, for projections written as one SQL expression per column.


def sql_path(key: str) -> str:
    return "'" + path(key).replace("'", "\\'") + "'"


def sql_node(v: str, key: str) -> str:
    return f"try_variant_get({v}, {sql_path(key)}, 'variant')"


def sql_text(v: str, key: str) -> str:
    return f"try_variant_get({v}, {sql_path(key)}, 'string')"


def sql_text_or(v: str, key: str, default: str = "") -> str:
    return f"CASE WHEN {sql_node(v, key)} IS NULL THEN '{default}' ELSE {sql_text(v, key)} END"


def sql_is_object(v: str) -> str:
    return f"coalesce(startswith(schema_of_variant({v}), 'OBJECT'), false)"
