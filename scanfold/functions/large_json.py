"""JSON reports that are too large for one VARIANT value.

A VARIANT holds up to 128 MB. A larger document is cut into its records, which are then parsed one by one.
Documents up to ``LARGE`` bytes pass through unchanged, so they cost one comparison. What is refused is the same at
every size: malformed text, text after the end of the document, and a repeated key in a record or beside the records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanfold.functions import variant as V

#: Documents of more bytes are cut.
LARGE = 100_000_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), 0)


def is_large(content: Column) -> Column:
    return F.octet_length(content) > LARGE


def _once_each(text: Column) -> Column:
    """The keys of an object, null if one is repeated or the text is no object."""
    keys = F.json_object_keys(text)
    return _with(keys, lambda k: F.when(F.size(k) == F.size(F.array_distinct(k)), k))


def _texts(texts: Column) -> Column:
    """The texts of records in an array. Values that are no objects have no fields, so null stands for them."""
    return F.transform(texts, lambda text: F.when(F.startswith(text, F.lit("{")), text).otherwise(F.lit("null")))


def _read(content: Column, kind: str, use: Callable[[Column], Column]) -> Column:
    """``use`` of a whole document read as the type ``kind``; null for malformed text and text after its end."""
    ended = F.concat(F.lit('{"doc": '), content, F.lit(', "end": true}'))
    return _with(F.from_json(ended, f"doc {kind}, end boolean"), lambda read: F.when(read["end"], use(read["doc"])))


def _checked(pieces: Column) -> Column:
    """The pieces if each of them is a readable document, else null."""
    return _with(pieces, lambda all_: F.when(F.forall(all_, lambda piece: F.from_json(piece, "variant", {"mode": "PERMISSIVE"}).isNotNull()), all_))


def _result_pieces(result: Column) -> Column:
    """A scan result as documents of the current layout, one for each vulnerability if the result is large."""

    def cut(keys: Column) -> Column:
        read = F.from_json(result, "Target string, Vulnerabilities array<string>")
        quoted = F.regexp_replace(F.to_json(F.array(read["Target"])), r"^\[|\]$", "")
        target = F.when(F.array_contains(keys, "Target"), F.concat(F.lit('"Target":'), quoted, F.lit(","))).otherwise(F.lit(""))
        start = F.concat(F.lit('{"Results":[{'), target, F.lit('"Vulnerabilities":['))
        records = F.coalesce(_texts(read["Vulnerabilities"]), F.array().cast("array<string>"))
        pieces = _with(start, lambda begin: F.transform(records, lambda record: F.concat(begin, record, F.lit("]}]}"))))
        return F.when(keys.isNotNull(), pieces).otherwise(F.array(F.lit(None).cast("string")))

    whole = F.array(F.concat(F.lit('{"Results":['), result, F.lit("]}")))
    return F.when(is_large(result), _with(_once_each(result), cut)).otherwise(whole)


def container_scan_pieces(content: Column) -> Column:
    """A large container or dependency scan as small documents of its layout; none if it has no known one, null if it is refused."""

    def cut(doc: Column) -> Column:
        none = F.array().cast("array<string>")
        old = F.transform(_texts(doc["vulnerabilities"]), lambda record: F.concat(F.lit('{"vulnerabilities":['), record, F.lit("]}")))
        new = F.flatten(F.transform(_texts(doc["Results"]), _result_pieces))
        pieces = lambda keys: F.when(F.array_contains(keys, "vulnerabilities"), F.coalesce(old, none)).when(keys.isNotNull(), F.coalesce(new, none))
        return F.when(doc.isNull(), none).otherwise(_with(_once_each(content), pieces))

    return _checked(_read(content, "struct<Results: array<string>, vulnerabilities: array<string>>", cut))


def code_scan_pieces(content: Column) -> Column:
    """A large code scan as documents of one result each; null if it is refused."""

    def cut(doc: Column) -> Column:
        none = F.array().cast("array<string>")
        pieces = F.transform(_texts(doc["results"]), lambda record: F.concat(F.lit('{"results":['), record, F.lit("]}")))
        return F.when(doc.isNull(), none).when(_once_each(content).isNotNull(), F.coalesce(pieces, none))

    return _checked(_read(content, "struct<results: array<string>>", cut))


def small_documents(docs: DataFrame, pieces: Callable[[Column], Column]) -> DataFrame:
    """``(source_file, content)`` with every large document replaced by its ``pieces``."""
    content = F.col("content")
    cut = F.when(is_large(content), pieces(content)).otherwise(F.array(content))
    return docs.select("source_file", F.explode(cut).alias("content"))


def array_items(content: Column, key: str | None = None) -> Column:
    """The array of a document of any size, or the one under ``key``, as ``array<variant>``; null if there is none."""
    whole = _with(V.parse_json(content), lambda doc: V.items(doc, key))
    kind = f"struct<`{key}`: array<string>>" if key else "array<string>"
    texts = _read(content, kind, lambda doc: _texts(doc[key] if key else doc))
    parsed = _with(F.transform(texts, V.parse_json), lambda all_: F.when(F.forall(all_, lambda item: item.isNotNull()), all_))
    if key:
        parsed = F.when(_once_each(content).isNotNull(), parsed)
    return F.when(is_large(content), parsed).otherwise(whole)


def parse_outline(content: Column) -> Column:
    """A scan document as a variant; a large one has its keys without their values. Null if it is refused."""
    keys = F.transform(_once_each(content), lambda key: F.regexp_replace(F.to_json(F.array(key)), r"^\[|\]$", ""))
    outline = F.concat(F.lit("{"), F.array_join(F.transform(keys, lambda key: F.concat(key, F.lit(":0"))), ","), F.lit("}"))
    readable = container_scan_pieces(content).isNotNull() & code_scan_pieces(content).isNotNull()
    large = F.when(readable, V.parse_json(F.coalesce(outline, F.lit("[]"))))
    return F.when(is_large(content), large).otherwise(V.parse_json(content))
