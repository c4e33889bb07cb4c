"""XML report documents read with Spark's ``from_xml``.

The whole document is parsed as one record whose fields are the root's direct children, so an
element nested deeper (an issue inside a group) is not picked up. Surrounding whitespace is kept,
entities and CDATA are decoded, and every repeatable element is declared as an array so that the
first occurrence can be taken, as an element-tree ``find`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}

_TEXT = T.ArrayType(T.StringType())
_HOST = T.ArrayType(T.StructType([T.StructField("_VALUE", T.StringType()), T.StructField("_ip", T.StringType())]))
_REQUEST = T.ArrayType(T.StructType([T.StructField("_VALUE", T.StringType())]))

# The fields of a web-scan issue element that the adapters read.
ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("severity", _TEXT),
        T.StructField("name", _TEXT),
        T.StructField("host", _HOST),
        T.StructField("issueBackground", _TEXT),
        T.StructField("issueDetail", _TEXT),
        T.StructField("remediationBackground", _TEXT),
        T.StructField("remediationDetail", _TEXT),
        T.StructField(
            "requestresponse", T.ArrayType(T.StructType([T.StructField("request", _REQUEST)]))
        ),
    ]
)
ISSUES_DOCUMENT = T.StructType(
    [T.StructField("issue", T.ArrayType(ISSUE_SCHEMA)), T.StructField(CORRUPT, T.StringType())]
)
_VALIDITY_ONLY = T.StructType([T.StructField(CORRUPT, T.StringType())])


# What a document holds besides its elements and their texts, and the rest of a tag after its name.
_ASIDE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
_TAG_END = r"""(?=[\s/>])[^>"']*+(?:"[^"]*+"[^>"']*+|'[^']*+'[^>"']*+)*+>"""
#: Stands before a text of white space alone, which Spark's parser would drop beside an attribute.
BLANK = "\ue000"


def has_one_root(content: Column) -> Column:
    """True if the document ends where its first element ends; the parser itself stops there.

    Only tags with the root's name matter: their opening ones (1) and closing ones (-1) add up to 0 at the last tag, not before.
    """

    def ends_once(bare: Column) -> Column:
        name = F.regexp_extract(bare, r"<([^\s!?/>]+)", 1)
        tags = F.regexp_extract_all(bare, F.concat(F.lit(r"</?\Q"), name, F.lit(r"\E" + _TAG_END)), F.lit(0))
        step = lambda tag: F.when(F.startswith(tag, F.lit("</")), -1).when(F.endswith(tag, F.lit("/>")), 0).otherwise(1)
        start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("ends"))

        def add(state: Column, tag: Column) -> Column:
            depth = state["depth"] + step(tag)
            return F.struct(depth.alias("depth"), (state["ends"] + (depth == 0).cast("int")).alias("ends"))

        at_end = F.endswith(F.regexp_replace(bare, r"\s+\z", ""), F.element_at(tags, -1))
        return (F.size(tags) > 0) & at_end & (F.aggregate(tags, start, add) == F.struct(F.lit(0), F.lit(1)))

    return F.coalesce(F.get(F.transform(F.array(F.regexp_replace(content, _ASIDE, "")), ends_once), 0), F.lit(False))


def _names(kind: T.DataType) -> set[str]:
    """The element names in a schema."""
    if isinstance(kind, T.ArrayType):
        return _names(kind.elementType)
    if not isinstance(kind, T.StructType):
        return set()
    return {f.name for f in kind if not f.name.startswith("_")}.union(*(_names(f.dataType) for f in kind))


def exact_names(content: Column, schema: T.StructType) -> Column:
    """The document so that Spark's parser, which ignores letter case and some white space, reads it as written.

    Elements whose names differ from those of ``schema`` in letter case alone get another name, and ``BLANK``
    stands before white space that is all the text of an element with attributes. CDATA sections stay as they are.
    """
    names = "|".join(sorted(_names(schema)))
    if not names:
        return content
    other_case = rf"(</?)(?!(?:{names})[\s/>])((?i:{names})[\s/>])"
    blank = r"(<[^\s!?/>]+\s[^<>]*[^<>/]>)(\s+</)"

    def corrected(part: Column) -> Column:
        changed = F.regexp_replace(F.regexp_replace(part, other_case, "$1other.$2"), blank, f"$1{BLANK}$2")
        return F.when(F.startswith(part, F.lit("<![CDATA[")), part).otherwise(changed)

    parts = F.split(content, r"(?=<!\[CDATA\[)|(?<=\]\]>)")
    needed = F.regexp_like(content, F.lit(f"{other_case}|{blank}"))
    return F.when(needed, F.array_join(F.transform(parts, corrected), "")).otherwise(content)


def parse_xml(content: Column, schema: T.StructType = ISSUES_DOCUMENT) -> Column:
    """Parse a whole XML document with ``schema``; malformed text sets ``_corrupt_record``.

    A second root element or text after the root's end, which Spark's parser does not reach, gives null.
    """
    return F.from_xml(F.when(has_one_root(content), exact_names(content, schema)), schema, XML_OPTIONS)


def xml_is_malformed(content: Column) -> Column:
    """True when non-empty text is not a well-formed XML document."""
    parsed = parse_xml(content, _VALIDITY_ONLY)
    return content.isNotNull() & (content != F.lit("")) & (parsed.isNull() | parsed[CORRUPT].isNotNull())


def scan_xml_records(docs, tag: str, schema: T.StructType):
    """The root's direct children named ``tag`` as rows of ``schema``, with ``source_file`` and position."""
    doc_schema = T.StructType([T.StructField(tag, T.ArrayType(schema)), T.StructField(CORRUPT, T.StringType())])
    parsed = docs.select("source_file", parse_xml(F.col("content"), doc_schema).alias("doc"))
    return parsed.select("source_file", F.posexplode(F.col("doc")[tag]).alias("position", "record")).select(
        "source_file", "position", "record.*"
    )
