"""The ingest streams equal the batch jobs, also when stopped and restarted midway."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scanfold.plans import history, load, reports
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import upload_quarantine
from scanfold.streaming import ingest

from tests.conftest import assert_same_bag, data_root


def land_uploads(spark, root, folder, parts, which):
    """Write the uploads of ``root`` as ``parts`` arrival files by upload_id; copy those in ``which``."""
    uploads = spark.read.parquet(f"{root}/uploads.parquet")
    bucket = F.ntile(parts).over(Window.orderBy("upload_id"))
    split = uploads.withColumn("_part", bucket)
    for i in which:
        split.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")
    return uploads.schema


def run(spark, root, arrivals, schema, out, checkpoint, kind):
    stream = ingest.upload_stream_from(spark, arrivals, schema, max_files_per_trigger=1)
    ingest.start_ingest(stream, root, out, checkpoint, kind).awaitTermination()


def test_stream_equals_batch_after_restart(spark):
    root = data_root("sf0.01")
    base = tempfile.mkdtemp(prefix="stream-")
    arrivals, out = f"{base}/arrivals", f"{base}/out"
    schema = land_uploads(spark, root, arrivals, 4, [0, 1])
    for kind in ("findings", "compliance", "gate", "host_risk_counts"):
        run(spark, root, arrivals, schema, out, f"{base}/ck-{kind}", kind)
    land_uploads(spark, root, arrivals, 4, [2, 3])
    for kind in ("findings", "compliance", "gate", "host_risk_counts"):
        run(spark, root, arrivals, schema, out, f"{base}/ck-{kind}", kind)
    cols = load.findings_load(spark, root).columns
    assert_same_bag(ingest.read_output(spark, out, "findings").select(cols).collect(), load.findings_load(spark, root).collect())
    ccols = load.compliance_load(spark, root).columns
    assert_same_bag(ingest.read_output(spark, out, "compliance").select(ccols).collect(), load.compliance_load(spark, root).collect())
    gate = history.upload_build_gate(spark, root)
    assert_same_bag(ingest.read_output(spark, out, "gate").select(gate.columns).collect(), gate.collect())
    assert_same_bag(ingest.read_host_risk_counts(spark, out).collect(), reports.host_risk_counts(spark, root).collect())


def test_registered_stream_jobs(spark):
    root = data_root("sf0.001")
    assert_same_bag(ingest.findings_stream_load(spark, root).collect(), load.findings_load(spark, root).collect())
    assert_same_bag(ingest.stream_host_risk_counts(spark, root).collect(), reports.host_risk_counts(spark, root).collect())


@pytest.fixture(scope="module")
def landed_in_parts(spark):
    """A landing folder of reports made up for the test, whose uploads table is a folder of several files."""
    folder = tempfile.mkdtemp(prefix="landing-")
    report = '{"Results": [{"Target": "%s", "Vulnerabilities": [{"VulnerabilityID": "CVE-1", "Severity": "%s", "PkgName": "p"}]}]}'
    rows = {
        "uploads": [
            {"upload_id": 1, "source_file": "a.json", "tool": "trivy", "file_type": "json", "content": report % ("one", "HIGH")},
            {"upload_id": 2, "source_file": "b.json", "tool": "trivy", "file_type": "json", "content": report % ("two", "CRITICAL")},
            {"upload_id": 3, "source_file": "a.json", "tool": "trivy", "file_type": "json", "content": report % ("one", "LOW")},
            {"upload_id": 4, "source_file": "c.csv", "tool": "policyaudit", "file_type": "csv"},
        ],
        "policy_checks": [
            {"source_file": "c.csv", "CheckID": "1", "System": "host", "PolicyName": "p", "PolicyDescription": "d", "Status": status, "Severity": "Low"}
            for status in ("Pass", "Fail")
        ],
        "scan_rows": [],
        "asset_vulns": [],
    }
    for name, values in rows.items():
        schema = spark.read.parquet(f"{data_root('sf0.001')}/{name}.parquet").schema
        table = spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in values], schema)
        table.repartition(max(1, len(values))).write.parquet(f"{folder}/{name}.parquet")
    return folder


def critical_findings(spark, root):
    return load.findings_load(spark, root).where("risk = 'CRITICAL'").select(*ingest.FINDING).distinct()


@pytest.mark.parametrize(
    "streamed, batch",
    [
        (ingest.compliance_stream_load, load.compliance_load),
        (ingest.findings_stream_load, load.findings_load),
        (ingest.stream_build_gate, history.upload_build_gate),
        (ingest.stream_compliance_pass_rate, reports.compliance_pass_rate),
        (ingest.stream_critical_alerts, critical_findings),
        (ingest.stream_host_risk_counts, reports.host_risk_counts),
    ],
)
def test_uploads_may_be_a_folder_of_files(spark, landed_in_parts, streamed, batch):
    want = batch(spark, landed_in_parts)
    assert want.count()
    assert_same_bag(streamed(spark, landed_in_parts).select(want.columns).collect(), want.collect())


def test_changed_file_replaces_its_rows_and_a_replay_adds_nothing(spark):
    """Reports made up for the test: one is sent again with another result, then with none."""
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="stream-")
    schema = spark.read.parquet(f"{root}/uploads.parquet").schema
    report = '{"Results": [{"Target": "%s", "Vulnerabilities": [{"VulnerabilityID": "CVE-1", "Severity": "HIGH", "PkgName": "p"}]}]}'
    sent = [("a.json", report % "old"), ("b.json", report % "other"), ("a.json", report % "new"), ("b.json", '{"Results": []}')]
    for number, (name, content) in enumerate(sent):
        values = {"upload_id": number, "source_file": name, "tool": "trivy", "file_type": "json", "content": content}
        row = [tuple(values.get(field) for field in schema.names)]
        spark.createDataFrame(row, schema).coalesce(1).write.parquet(f"{base}/arrivals/part={number}")
        for kind in ("findings", "host_risk_counts"):
            run(spark, root, f"{base}/arrivals", schema, f"{base}/out", f"{base}/ck-{kind}", kind)
    batch = spark.read.schema(schema).parquet(f"{base}/arrivals")
    for kind in ("findings", "host_risk_counts"):  # the last batch once more, as after a failure
        ingest._batch_writer(root, f"{base}/out", kind)(batch.where("upload_id = 3"), 3)
    assert [(r.source_file, r.host) for r in ingest.read_output(spark, f"{base}/out", "findings").collect()] == [("a.json", "new")]
    assert [tuple(r) for r in ingest.read_host_risk_counts(spark, f"{base}/out").collect()] == [("new", "HIGH", 1)]


def expected_alerts(spark, root):
    """For every critical finding, the first readable upload of any file that has it; files sent again have not changed here."""
    tables = Landing(spark, root)
    refused = {r.upload_id for r in upload_quarantine(tables.uploads, tables.scan_rows, tables.asset_vulns, tables.policy_checks).collect()}
    uploads = {}
    for row in tables.uploads.drop("content").orderBy(F.desc("upload_id")).collect():
        if row.upload_id not in refused:
            uploads[row.source_file] = row
    found = {}
    for row in load.findings_load(spark, root).where("risk = 'CRITICAL'").collect():
        first = uploads[row.source_file]
        key = (row.tool, row.host, row.cve, row.name, row.port)
        found[key] = min(found.get(key, first), first, key=lambda upload: upload.upload_id)
    return [(*key, row.upload_id, row.source_file, row.uploaded_at) for key, row in found.items()]


def test_one_alert_for_each_critical_finding(spark):
    root = data_root("sf0.01")
    base = tempfile.mkdtemp(prefix="alerts-")
    want = expected_alerts(spark, root)
    for parts in ([0], [1, 2]):  # stopped after the first arrivals
        schema = land_uploads(spark, root, f"{base}/arrivals", 3, parts)
        stream = ingest.upload_stream_from(spark, f"{base}/arrivals", schema, max_files_per_trigger=1)
        ingest.start_alerts(stream, root, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    assert_same_bag(ingest.read_alerts(spark, f"{base}/out").collect(), want)
    last = spark.read.schema(schema).parquet(f"{base}/arrivals/part=2")
    ingest._alert_writer(root, f"{base}/out")(last, 2)  # the last batch once more, as after a failure
    assert_same_bag(ingest.read_alerts(spark, f"{base}/out").collect(), want)
    assert_same_bag(ingest.stream_critical_alerts(spark, root).collect(), want)


def test_an_alert_comes_when_a_finding_turns_critical(spark):
    """A report made up for the test, sent three times with a rising and falling level."""
    root = data_root("sf0.001")
    base = tempfile.mkdtemp(prefix="alerts-")
    schema = spark.read.parquet(f"{root}/uploads.parquet").schema
    report = '{"Results": [{"Target": "t", "Vulnerabilities": [{"VulnerabilityID": "CVE-1", "Severity": "%s", "PkgName": "p"}]}]}'
    values = [{"upload_id": n, "source_file": "a.json", "tool": "trivy", "file_type": "json", "content": report % level,
               "uploaded_at": dt.datetime(2026, 1, n + 1)} for n, level in enumerate(["HIGH", "CRITICAL", "LOW", "CRITICAL"])]
    uploads = spark.createDataFrame([tuple(row.get(field) for field in schema.names) for row in values], schema)
    ingest._alert_writer(root, base)(uploads, 0)
    assert [(row.cve, row.upload_id) for row in ingest.read_alerts(spark, base).collect()] == [("CVE-1", 1)]
