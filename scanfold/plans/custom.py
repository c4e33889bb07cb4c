"""Jobs for tools without a dedicated adapter: declared-schema JSON records and user adapters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.operators import document_adapters as D
from scanfold.operators.conform import add_missing_columns, conform_findings
from scanfold.operators.registry import CustomAdapter
from scanfold.schemas import FINDINGS_COLUMNS
from scanfold.sources import uploads as U
from scanfold.sources.json_records import records_from_documents
from scanfold.sources.tables import Landing

_POS = T.StructType([T.StructField("line", T.LongType()), T.StructField("col", T.LongType())])
# Declared schema of a code-scan result record.
CODE_SCAN_RESULT = T.StructType(
    [
        T.StructField("check_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("start", _POS),
        T.StructField("end", _POS),
        T.StructField(
            "extra",
            T.StructType(
                [
                    T.StructField("message", T.StringType()),
                    T.StructField("fix", T.StringType()),
                    T.StructField("severity", T.StringType()),
                ]
            ),
        ),
    ]
)


def json_records_scan(spark: SparkSession, root: str) -> DataFrame:
    """Code-scan result records (an array under ``results``) of accepted uploads, as declared-schema rows."""
    docs = U.accepted_documents(Landing(spark, root).uploads, ["semgrep"]).select("source_file", "content")
    return records_from_documents(docs, CODE_SCAN_RESULT, "key", "results")


def custom_ingest(land: Landing, entry: CustomAdapter, accepted_types: tuple[str, ...]) -> DataFrame:
    """Run one user adapter on its tool's accepted documents, then the conforming step.

    The tool's file types are checked here, without changing the shared routing, so other jobs
    are not affected.
    """
    uploads = land.uploads
    ok = F.col("tool") == F.lit(entry.tool)
    ok = ok & F.coalesce(F.col("file_type").isin(list(accepted_types)), F.lit(False))
    docs = uploads.where(ok).groupBy("source_file").agg(F.max_by("content", "upload_id").alias("content"))
    out = add_missing_columns(docs.transform(entry.adapter), FINDINGS_COLUMNS).withColumn("tool", F.lit(entry.tool))
    return conform_findings(out, keep=("tool", "source_file"))


def container_scan_adapter(docs: DataFrame) -> DataFrame:
    """A user adapter for a scanner that writes container-scan JSON in either known layout."""
    return D.trivy(docs)


def custom_adapter_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Uploads of an otherwise unknown scanner ('unknown-scanner', JSON) through a user adapter."""
    entry = CustomAdapter("unknown-scanner", "findings", "json", container_scan_adapter)
    return custom_ingest(Landing(spark, root), entry, ("application/json", "json"))
