"""Secret scans: credentials in texts, by known forms and by how random a string looks.

Known forms are assignments to password-like names, access key ids and long hexadecimal strings. Other
strings of at least 20 letters and digits go through a battery of tests for the alphabet they seem to be
written in: a chi-squared test of uniform use, a runs test of its halves and a test of serial correlation.
A string that passes all three is a secret if ordinary names hardly switch so often between capitals,
small letters and digits. That chance falls with the string's length, and the share of false finds among
all documents' strings is kept under ``FALSE_SHARE`` (Benjamini-Hochberg, over a histogram of chances).

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.benchmark_overlap import merged_ranges

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
MIXED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
#: Kinds of spans in the order in which those of one start are listed.
KINDS = ["assign", "access", "hex", "random"]

DIGITS, CAPITALS, SMALL = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What strings of an encoding look like, and its alphabet.
ENCODINGS = [
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+=*$", CAPITALS + "234567"),
    ("^[A-Za-z0-9]+$", DIGITS + CAPITALS + SMALL),
    (".", CAPITALS + SMALL + DIGITS + "+/"),
]
#: The battery's level for calling a random string not random.
LEVEL = 0.001
#: The chance that the next character of an ordinary name is of another class.
SWITCHES = 0.2
FALSE_SHARE = 0.01
#: Chances are counted in tenths of a power of ten, down to this many.
SMALLEST = 3000

SPANS = "array<struct<start:long,end:long,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """``start, end, value`` of the leftmost matches that do not overlap, in code points from 0."""

    def place(state, part):
        start = state["at"] + F.char_length(part["between"])
        end = start + F.char_length(part["value"])
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(found))).alias("found"))

    none = F.expr(f"cast(array() as {SPANS})")
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("between"), values.alias("value"))
    placed = F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), place, lambda state: state["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(none)


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, by a logistic curve."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * F.pow(z, F.lit(3)))))


def _occurrences(text: Column, part: Column | str) -> Column:
    part = F.lit(part) if isinstance(part, str) else part
    return (F.char_length(text) - F.char_length(F.replace(text, part, F.lit("")))) / F.char_length(part)


def looks_random(value: Column, alphabet: str) -> Column:
    """The battery's combined chance that a random string of ``alphabet`` looks at least as odd as ``value``."""
    size = len(alphabet)
    n = F.char_length(value).cast("double")
    counts = F.transform(F.array(*map(F.lit, alphabet)), lambda letter: F.pow(_occurrences(value, letter), F.lit(2)))
    squares = size / n * F.aggregate(counts, F.lit(0.0), lambda total, count: total + count) - n
    spread = 2 / (9 * (size - 1))
    uniform = (F.pow(F.greatest(squares, F.lit(0.0)) / (size - 1), F.lit(1 / 3)) - (1 - spread)) / spread**0.5
    halves = F.translate(value, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
    high = _occurrences(halves, "1")
    expected = 2 * high * (n - high) / n + 1
    runs = (_occurrences(halves, "01") + _occurrences(halves, "10") + 1 - expected) / F.sqrt(
        F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(1e-6))
    )
    levels = F.transform(F.split(value, ""), lambda letter: F.instr(F.lit(alphabet), letter) - (size + 1) / 2)
    products = F.zip_with(levels, F.slice(levels, 2, F.size(levels)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    serial = F.aggregate(products, F.lit(0.0), lambda total, product: total + product) / ((size**2 - 1) / 12) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(_tail(uniform), 2 * _tail(F.abs(runs)), 2 * _tail(F.abs(serial))))


def ordinary_chance(value: Column) -> Column:
    """A bound on the chance that an ordinary name of this length switches classes as often (Chernoff)."""
    classes = F.translate(value, DIGITS + CAPITALS + SMALL, "0" * 10 + "A" * 26 + "a" * 26)
    switches = reduce(lambda a, b: a + b, (_occurrences(classes, pair) for pair in ("0A", "0a", "A0", "Aa", "a0", "aA")))
    n = F.char_length(value) - 1
    share = F.least(F.greatest(switches / n, F.lit(SWITCHES)), F.lit(1 - 1e-9))
    return F.exp(-n * (share * F.log(share / SWITCHES) + (1 - share) * F.log((1 - share) / (1 - SWITCHES))))


def strings(text: Column) -> Column:
    """Mixed strings of a text that pass the battery: ``start, end, value`` and ``rank``, 10 log10 of their rarity."""

    def judged(found):
        plain = F.translate(F.rtrim(found["value"], F.lit("=")), "-_", "+/")
        random = F.lit(None).cast("double")
        for form, alphabet in reversed(ENCODINGS):
            random = F.when(F.regexp_like(plain, F.lit(form)), looks_random(plain, alphabet)).otherwise(random)
        rank = F.least(F.floor(-10 * F.log10(F.greatest(ordinary_chance(plain), F.lit(1e-300)))), F.lit(SMALLEST)).cast("int")
        return F.struct(found["start"].alias("start"), found["end"].alias("end"), F.when(random >= LEVEL, rank).otherwise(0).alias("rank"))

    return F.transform(matches(text, MIXED), judged)


def least_rank(docs: DataFrame, text: str = "text") -> int:
    """The rank from which on strings count as secrets, so that few of all documents' finds are false."""
    ranks = docs.select(F.explode(F.transform(strings(F.col(text)), lambda s: s["rank"])).alias("rank")).groupBy("rank").count().collect()
    total, above, least = sum(row["count"] for row in ranks), 0, SMALLEST + 1
    for row in sorted(ranks, reverse=True):
        above += row["count"]
        if row["rank"] > 0 and 10 ** (-row["rank"] / 10) <= FALSE_SHARE * above / total:
            least = row["rank"]
    return least


def mark_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: ``start, end, kind`` of every secret in the whole text, by start and then kind.

    Positions are code points from 0, ``end`` is exclusive. Spans of known forms may overlap one another;
    random strings are listed only where they overlap none. A null text has no secrets. An existing
    column ``secrets`` is replaced.
    """
    least = least_rank(docs, text)
    value = F.coalesce(F.col(text), F.lit(""))

    def as_kind(spans, kind):
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("order"), s["end"].alias("end")))

    assigned = F.filter(matches(value, ASSIGNMENT), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNMENT, 2)) >= 8)
    known = F.concat(as_kind(assigned, 0), as_kind(matches(value, ACCESS_KEY), 1), as_kind(matches(value, HEXADECIMAL), 2))
    free = F.filter(
        F.filter(strings(value), lambda s: s["rank"] >= least),
        lambda s: ~F.exists("known secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform(
        F.array_sort(F.concat("known secrets", as_kind(free, 3))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["order"]).alias("kind")),
    )
    return docs.withColumn("known secrets", known).withColumn("secrets", named).drop("known secrets")


def without_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other texts stay as they are."""
    marked = mark_secrets(docs.withColumn("secrets of the text", F.col(text)), "secrets of the text")
    ranges = merged_ranges(F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))

    def cut(state, found):
        kept = F.col(text).substr((state["at"] + 1).cast("int"), (found["start"] - state["at"]).cast("int"))
        return F.struct(found["end"].alias("at"), F.concat(state["out"], kept, F.lit(mark)).alias("out"))

    rest = lambda state: F.concat(state["out"], F.col(text).substr((state["at"] + 1).cast("int"), F.char_length(text)))
    clean = F.aggregate(ranges, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), cut, rest)
    return marked.withColumn(text, F.when(F.size("secrets") > 0, clean).otherwise(F.col(text))).select(docs.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number of secrets of each known kind, and all spans, for every document."""
    marked = mark_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return marked.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
