"""JSON records as rows of a declared schema, from files or from landed documents.

Records may sit in a top-level array, in an array under a key, or one per line (JSON Lines).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.functions import variant as V
from scanfold.functions.large_json import array_items


def records_from_documents(
    docs: DataFrame, schema: T.StructType, layout: str = "array", key: str | None = None
) -> DataFrame:
    """``(source_file, position, <schema fields>)`` from ``(source_file, content)`` documents.

    ``layout``: 'array' (the document is an array of records), 'key' (records under ``key``) or
    'lines' (one JSON record per line; blank lines are skipped). Records are cast to ``schema``
    field by field; a value that does not fit gives null.
    """
    if layout == "lines":
        lines = docs.select("source_file", F.posexplode(F.split(F.col("content"), "\n")).alias("position", "line"))
        recs = lines.where(F.trim("line") != "").select("source_file", "position", V.parse_json(F.col("line")).alias("r"))
    else:
        arr = array_items(F.col("content"), key if layout == "key" else None)
        recs = docs.select("source_file", F.posexplode(arr).alias("position", "r"))
    fields = [F.try_variant_get(F.col("r"), V.path(f.name), f.dataType.simpleString()).alias(f.name) for f in schema.fields]
    return recs.select("source_file", F.col("position").cast("bigint").alias("position"), *fields)


def scan_json_records(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType,
    lines: bool,
    root: str | None = None,
) -> DataFrame:
    """Records of JSON files as rows of ``schema``.

    JSON Lines files use the line-splittable JSON reader; other files are read whole (one task
    per file) and their array, or the array under ``root``, is exploded.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    if lines:
        return spark.read.schema(schema).json(paths).withColumn("source_file", F.input_file_name())
    docs = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("content")
    )
    return records_from_documents(docs, schema, "key" if root else "array", root).drop("position")


def scan_json_reports(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """One row per JSON report file: ``source_file``, ``content`` and the parsed ``doc``.

    Each file is read whole (one document per file); ``doc`` is null for malformed text or an
    object with a repeated key, which the upload quarantine reports.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    docs = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("content")
    )
    return docs.withColumn("doc", V.parse_json(F.col("content")))


def record_layout(content: Column, key: str = "records") -> Column:
    """'array', 'key' (an array under ``key``), 'lines' (an object on each line) or null for anything else."""
    doc = V.parse_json(content)
    objects = lambda items: F.forall(items, V.is_object)
    lines = F.filter(F.split(content, "\n"), lambda line: F.regexp_like(line, F.lit(r"\S")))
    return (
        F.when(objects(V.items(doc)), F.lit("array"))
        .when(objects(V.items(doc, key)), F.lit("key"))
        .when((F.size(lines) > 0) & F.forall(lines, lambda line: V.is_object(V.parse_json(line))), F.lit("lines"))
    )


def json_records(files: DataFrame, columns: Iterable[str], key: str = "records") -> DataFrame:
    """Every record of JSON files that have a ``layout``, each value as the text that the file has for it."""
    record = f"struct<{', '.join(f'`{c}`: string' for c in columns)}>"
    content = F.col("content")
    lines = F.filter(F.split(content, "\n"), lambda line: F.regexp_like(line, F.lit(r"\S")))
    records = (
        F.when(F.col("layout") == "array", F.from_json(content, f"array<{record}>"))
        .when(F.col("layout") == "key", F.from_json(content, f"struct<`{key}`: array<{record}>>")[key])
        .otherwise(F.transform(lines, lambda line: F.from_json(line, record)))
    )
    return files.select("source_file", F.explode(records).alias("record")).select("source_file", "record.*")
