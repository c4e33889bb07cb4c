"""Table-level operators on small hand-built rows."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.operators import registry
from scanfold.operators.conform import conform_compliance, conform_findings, project_fields, union_reports
from scanfold.operators.mapped import mapped_compliance, mapped_findings
from scanfold.operators.validate import distinct_value_check, record_counts, validate_schema, value_distribution
from scanfold.plans import load, reports
from scanfold.sources.json_records import records_from_documents, scan_json_records
from scanfold.sources.tables import Landing
from scanfold.sources.xml_reports import scan_xml_records

from tests.conftest import data_root


def test_project_fields(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Host string, Solution string, Extra string")
    out = project_fields(
        df, rename={"Host": "host", "Solution": "remediation"}, constants={"port": 0, "cve": None},
        types={"port": "bigint", "cve": "string"}, drop=["Extra"], order=["cve", "host", "port", "remediation"],
    )
    assert out.columns == ["cve", "host", "port", "remediation"]
    assert dict(out.dtypes)["port"] == "bigint" and tuple(out.first()) == (None, "a", 0, "b")


def test_conform_fills_and_orders(spark):
    df = spark.createDataFrame([("High", None, "x\ny", "9"), ("info", "h", None, None), (None, "h", None, None)], "risk string, host string, description string, port string")
    out = conform_findings(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.risk, r.host, r.description, r.port, r.cve, r.evidence) == ("HIGH", "unknown", "x<br/>y", 9, "", "")
    medium = conform_findings(df, null_risk="medium").collect()
    assert sorted(x.risk for x in medium) == ["HIGH", "MEDIUM"]


def test_conform_compliance_blank_risk(spark):
    df = spark.createDataFrame([("passed", "  "), ("ERROR", "low"), ("Warning", None)], "status string, risk string")
    out = sorted((r.status, r.risk) for r in conform_compliance(df).collect())
    assert out == [("PASSED", None), ("WARNING", None)]


def test_generic_mappings(spark):
    # Made-up exports in two layouts a user might map.
    vuln = spark.createDataFrame([("CVE-1", "high", "10.0.0.1", "443", "Title", "Full", "Fix", "Ev", "7.1")],
                                 "CVE string, Severity string, IP string, SvcPort string, Title string, Desc string, HowTo string, Evidence string, Score string")
    out = mapped_findings(vuln, {"cve": "CVE", "risk": "Severity", "host": "IP", "port": "SvcPort", "name": "Title",
                                 "description": "Desc", "remediation": "HowTo", "evidence": "Evidence", "vpr_score": "Score"}, keep=())
    assert tuple(out.first()) == ("CVE-1", "HIGH", "10.0.0.1", 443, "Title", "Full", "Fix", "Ev", "7.1")
    audit = spark.createDataFrame([("CIS", "1.1", "Rule", "Pass", "High")], "Benchmark string, Rule string, Title string, Result string, Severity string")
    out = mapped_compliance(audit, {"host": "Benchmark", "name": "Title", "status": F.when(F.col("Result") == "Pass", "PASSED"), "risk": "Severity"}, keep=())
    assert tuple(out.first()) == ("HIGH", "CIS", 0, "Rule", "No description available", "No remediation available", "", "PASSED")


def test_counts_and_checks(spark):
    df = spark.createDataFrame([("a", "HIGH"), ("a", "High"), ("b", None)], "program string, risk string")
    counts = {r.program: r.rows for r in record_counts(df, "program").collect()}
    assert counts == {"a": 2, "b": 1, None: 3}
    assert {r.risk: r.rows for r in value_distribution(df, "risk").collect()} == {"HIGH": 1, "High": 1, None: 1}
    checks = {r.value: r.valid for r in distinct_value_check(df, "risk", ["HIGH"]).collect()}
    assert checks == {"HIGH": True, "High": False, None: False}


def test_validate_schema(spark):
    df = spark.createDataFrame([("x", 1)], "risk string, cve int")
    problems = {(r.column, r.problem) for r in validate_schema(df, "findings").collect()}
    assert ("cve", "misplaced") in problems and ("cve", "mistyped") in problems and ("host", "missing") in problems


def test_union_reports_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1)], "k string, v int")
    b = spark.createDataFrame([("x",)], "k string")
    assert union_reports(a, a, b).count() == 3


def test_registered_adapter_joins_the_load(spark):
    root = data_root("sf0.001")
    before = load.findings_load(spark, root).count()
    registry.register("unknown-scanner", "findings", ["json"], lambda docs: docs.select(
        "source_file", F.lit("HIGH").alias("risk"), F.lit("registered").alias("name")))
    try:
        land = Landing(spark, root)
        after = load.findings_table(land)
        added = after.where(F.col("tool") == "unknown-scanner").count()
        expected = land.uploads.where((F.col("tool") == "unknown-scanner") & (F.col("file_type") == "json")).select("source_file").distinct().count()
        assert added == expected and after.count() == before + added
    finally:
        registry.unregister("unknown-scanner")
    assert load.findings_load(spark, root).count() == before


def test_filter_predicate(spark):
    root = data_root("sf0.001")
    f = load.findings_load(spark, root)
    got = reports.findings_filter_of(f, ["10.250.0.10"], ["CRITICAL", "HIGH", "MEDIUM", "LOW"], predicate=F.col("port") == 443).count()
    assert got == f.where((F.col("host") == "10.250.0.10") & (F.col("port") == 443)).count()


def test_xml_records(spark):
    docs = spark.createDataFrame([("f", "<r><item><a>1</a></item><x><item><a>2</a></item></x><item><a>3</a></item></r>")], "source_file string, content string")
    rows = scan_xml_records(docs, "item", T.StructType([T.StructField("a", T.StringType())])).collect()
    assert [(r.position, r.a) for r in rows] == [(0, "1"), (1, "3")]


def test_json_records_layouts(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    docs = spark.createDataFrame(
        [("a", json.dumps([{"id": 1, "name": "x"}, {"id": 2}])), ("b", json.dumps({"data": [{"id": 3, "name": "z"}]})),
         ("c", '{"id": 4, "name": "w"}\n\n{"id": 5}')],
        "source_file string, content string",
    )
    arr = records_from_documents(docs.where("source_file = 'a'"), schema, "array").collect()
    key = records_from_documents(docs.where("source_file = 'b'"), schema, "key", "data").collect()
    lines = records_from_documents(docs.where("source_file = 'c'"), schema, "lines").collect()
    assert [(r.id, r.name) for r in arr] == [(1, "x"), (2, None)]
    assert [(r.id, r.name) for r in key] == [(3, "z")]
    assert [(r.id, r.name) for r in lines] == [(4, "w"), (5, None)]


def test_json_record_files(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write(json.dumps({"results": [{"id": 1, "name": "x"}, {"id": 2, "name": "y"}]}))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = scan_json_records(spark, folder, schema, lines=False, root="results").collect()
    assert sorted((r.id, r.name) for r in rows) == [(1, "x"), (2, "y")]
    lines_dir = tempfile.mkdtemp(prefix="jsonl-")
    with open(os.path.join(lines_dir, "b.jsonl"), "w") as f:
        f.write('{"id": 7, "name": "q"}\n{"id": 8}\n')
    rows = scan_json_records(spark, lines_dir, schema, lines=True).collect()
    assert sorted((r.id, r.name) for r in rows) == [(7, "q"), (8, None)]


def test_flatten_nested_defaults(spark):
    from scanfold.functions.variant import flatten_nested, parse_json

    docs = spark.createDataFrame([("f", '{"r": [{"a": {"b": 1}}, {"a": null, "c": "x"}]}'), ("g", '{"r": null}')], "source_file string, content string")
    parsed = docs.withColumn("doc", parse_json(F.col("content")))
    rows = flatten_nested(parsed, "doc", "r", {"b": ("a.b", "0"), "c": ("c", ""), "c_raw": "c"}).collect()
    assert [(r.source_file, r.b, r.c, r.c_raw) for r in rows] == [("f", "1", "", None), ("f", "0", "x", "x")]


def test_json_report_files(spark):
    from scanfold.sources.json_records import scan_json_reports

    folder = tempfile.mkdtemp(prefix="reports-")
    with open(os.path.join(folder, "ok.json"), "w") as f:
        f.write('{"results": []}')
    # Made-up broken report: the text stops in the middle of an object.
    with open(os.path.join(folder, "bad.json"), "w") as f:
        f.write('{"results": [')
    rows = {os.path.basename(r.source_file): r.doc for r in scan_json_reports(spark, folder).collect()}
    assert rows["bad.json"] is None and rows["ok.json"] is not None
