"""Normalising uploads as they arrive, with Structured Streaming.

The uploads table is read as a file stream. Each micro-batch runs the batch adapters and the conforming
step against the static row tables and writes its rows under ``batch_id=<n>``, and beside them the report
files that it took. Readers keep, for every file, the rows of the last batch that had it. So a file that
arrives again replaces its earlier rows, changed or not, and a batch that is replayed after a failure
rewrites its own folder. Stopping and restarting with the same checkpoint resumes where the stream stopped.

Running host and risk counts are kept for each file in the same way, and summed when they are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scanfold.plans.daily import findings_of_uploads, readable_uploads
from scanfold.plans.history import build_gate, gated_files
from scanfold.plans.load import compliance_table, findings_table
from scanfold.plans.reports import compliance_pass_rate_of
from scanfold.schemas import COMPLIANCE_TOOLS
from scanfold.session import run_dir
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import route, upload_quarantine

UPLOADS_FILE = "uploads.parquet"


def stream_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session for the ingest streams, sharing the cluster but with its own SQL settings.

    A micro-batch is small, so its shuffles have as many parts as the cluster has cores (or ``partitions``),
    without changing the caller's session.
    """
    session = spark.newSession()
    parts = partitions or max(1, spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.shuffle.partitions", str(parts))
    return session


def upload_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The uploads of ``root`` as a stream, whether the table is one file or a folder of files."""
    folder = root.rstrip("/")
    schema = spark.read.parquet(f"{folder}/{UPLOADS_FILE}").schema
    # A stream takes a plain path as a folder; a pattern also finds a single file.
    return upload_stream_from(spark, f"{folder}/{{{UPLOADS_FILE}}}", schema, max_files_per_trigger)


def upload_stream_from(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Uploads landing as Parquet files in ``folder`` (one or more per arrival)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _batch_writer(root: str, output: str, kind: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            land = Landing(spark, root).with_tables(uploads=batch)
            if kind == "findings":
                rows = findings_table(land)
            elif kind == "compliance":
                rows = compliance_table(land.with_tables(uploads=batch.where(F.col("tool").isin(COMPLIANCE_TOOLS))))
            elif kind == "gate":
                rows = build_gate(gated_files(land), findings_table(land))
            elif kind == "host_risk_counts":
                rows = findings_table(land).groupBy("tool", "source_file", "host", "risk").agg(F.count(F.lit(1)).alias("findings"))
            else:
                raise ValueError(f"unknown kind {kind!r}")
            rows.write.mode("overwrite").parquet(f"{output}/{kind}/batch_id={batch_id}")
            taken = gated_files(land) if kind == "gate" else route(batch).where("accepted").select("source_file", "tool").distinct()
            taken.write.mode("overwrite").parquet(f"{output}/files_{kind}/batch_id={batch_id}")
            if kind != "compliance":
                refused = upload_quarantine(batch, land.scan_rows, land.asset_vulns, land.policy_checks)
                refused.write.mode("overwrite").parquet(f"{output}/quarantine_{kind}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


#: What identifies a finding, whichever upload reports it.
FINDING = ["tool", "host", "cve", "name", "port"]
ALERTED = "tool string, host string, cve string, name string, port long"


def _alert_writer(root: str, output: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            land = Landing(spark, root).with_tables(uploads=batch)
            uploads = readable_uploads(land).persist()
            critical = findings_of_uploads(land, uploads).where("risk = 'CRITICAL'")
            alerts = critical.groupBy(*FINDING).agg(F.min("upload_id").alias("upload_id"))
            if batch_id:  # a batch that is replayed looks at the batches before it only
                earlier = spark.read.schema(f"{ALERTED}, batch_id long").parquet(f"{output}/alerts").where(F.col("batch_id") < batch_id)
                alerts = alerts.join(earlier, FINDING, "left_anti")
            alerts.join(uploads, "upload_id").write.mode("overwrite").parquet(f"{output}/alerts/batch_id={batch_id}")
            uploads.unpersist()
        finally:
            batch.unpersist()

    return write


def start_alerts(stream: DataFrame, root: str, output: str, checkpoint: str) -> StreamingQuery:
    """Start writing an alert for every critical finding to ``output/alerts``, when the first upload that reports it arrives.

    Processes what has arrived, in order of arrival, and stops. Started again with the same checkpoint, it goes on
    from there. A finding gives one alert, however often and late it is reported again.
    """
    writer = stream.writeStream.foreachBatch(_alert_writer(root, output)).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(f"{output}/alerts").select(*FINDING, "upload_id", "source_file", "uploaded_at")


def start_ingest(
    stream: DataFrame,
    root: str,
    output: str,
    checkpoint: str,
    kind: str = "findings",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start normalising the upload ``stream`` into ``output/<kind>``.

    ``kind`` is 'findings', 'compliance', 'gate' (build verdicts per file) or 'host_risk_counts'. With
    ``available_now`` the query processes what has arrived and stops; otherwise it runs with the
    given ``processing_time`` trigger until stopped.
    """
    writer = stream.writeStream.foreachBatch(_batch_writer(root, output, kind)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_output(spark: SparkSession, output: str, kind: str) -> DataFrame:
    """What an ingest stream has written so far: for every file, the rows of the last batch that had it."""
    key = ["source_file", "tool"]
    last = spark.read.parquet(f"{output}/files_{kind}").groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(f"{output}/{kind}")
    return rows.join(last, [*key, "batch_id"], "left_semi").drop("batch_id")


def read_host_risk_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current findings of each host and risk."""
    return read_output(spark, output, "host_risk_counts").groupBy("host", "risk").agg(F.sum("findings").alias("findings"))


def _run(spark: SparkSession, root: str, kind: str) -> str:
    base = run_dir(spark, f"{kind}-stream")
    session = stream_session(spark)
    q = start_ingest(upload_stream(session, root), root, f"{base}/out", f"{base}/checkpoint/{kind}", kind)
    q.awaitTermination()
    return f"{base}/out"


def findings_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The findings table as written by the ingest stream once every upload has arrived."""
    out = _run(spark, root, "findings")
    return read_output(spark, out, "findings").select(
        "cve", "risk", "host", "port", "name", "description", "remediation", "evidence", "vpr_score", "tool", "source_file"
    )


def compliance_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The compliance table as written by the ingest stream once every audit upload has arrived."""
    out = _run(spark, root, "compliance")
    return read_output(spark, out, "compliance").select(
        "risk", "host", "port", "name", "description", "remediation", "evidence", "status", "tool", "source_file"
    )


def stream_build_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate verdicts emitted per arriving vulnerability upload, one row per file."""
    out = _run(spark, root, "gate")
    return read_output(spark, out, "gate").select("source_file", "tool", "critical", "high", "medium", "low", "verdict")


def stream_host_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    """Findings per host and risk, kept current by a stream over the arriving uploads."""
    return read_host_risk_counts(spark, _run(spark, root, "host_risk_counts"))


def stream_compliance_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    """Pass rates per audited host and tool, kept current by a stream over the arriving audits."""
    return compliance_pass_rate_of(read_output(spark, _run(spark, root, "compliance"), "compliance"))


def stream_critical_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert for every critical finding, written when the first upload that reports it arrives."""
    base = run_dir(spark, "alerts-stream")
    start_alerts(upload_stream(stream_session(spark), root), root, base, f"{base}/checkpoint").awaitTermination()
    return read_alerts(spark, base)
