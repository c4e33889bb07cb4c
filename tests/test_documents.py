"""JSON and XML document adapters against a plain-Python reading of the same rules."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanfold.functions import large_json
from scanfold.operators import document_adapters as D
from scanfold.plans.load import docs_of, documents
from scanfold.sources.json_records import records_from_documents
from scanfold.sources.tables import Landing
from scanfold.sources.uploads import upload_quarantine
from scanfold.sources.xml_reports import xml_is_malformed

from tests import brute
from tests.conftest import assert_same_bag, data_root

ACCEPTED = {
    "trivy": "file_type IN ('application/json', 'json')",
    "semgrep": "file_type IN ('application/json', 'json')",
    "burp": "lower(file_type) IN ('xml', 'application/xml', 'text/xml', 'application/x-xml')",
}
CASES = [
    ("trivy", D.trivy, brute.trivy_rows),
    ("semgrep", D.semgrep, brute.semgrep_rows),
    ("burp", D.burp, brute.burp_rows),
    ("burp", D.web_issue_text_combined, brute.web_issue_text_rows),
]


def python_docs(root, tool):
    sql = (
        f"SELECT DISTINCT ON (source_file) source_file, content FROM read_parquet('{root}/uploads.parquet') "
        f"WHERE tool = '{tool}' AND {ACCEPTED[tool]}"
    )
    return duckdb.connect().execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("tool,adapter,oracle", CASES, ids=[c[1].__name__ for c in CASES])
def test_adapter_matches_python_reading(spark, folder, tool, adapter, oracle):
    root = data_root(folder)
    got = adapter(docs_of(documents(Landing(spark, root).uploads), tool)).collect()
    assert_same_bag(got, oracle(python_docs(root, tool)))


def docs(spark, *contents):
    return spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "source_file string, content string")


def test_trivy_edge_cases(spark):
    modern = {"Results": [{"Target": "img", "Vulnerabilities": [
        {"VulnerabilityID": "CVE-1", "Severity": "high", "PkgName": "p", "Description": "", "Title": "t"},
        {"VulnerabilityID": "CVE-2", "Severity": "UNKNOWN", "PkgName": "q"},
        {"VulnerabilityID": "CVE-3", "Severity": "LOW", "FixedVersion": "2.1", "Description": "a\nb"},
    ]}, {"Target": "none", "Vulnerabilities": None}]}
    legacy = {"vulnerabilities": [{"id": "X-1", "severity": "low"}, {"cve": "C", "Severity": "Critical", "FixedVersion": "2.1",
              "location": {"image": "i", "dependency": {"package": {"name": "pkg"}}}, "solution": "s"}],
              "Results": [{"Target": "ignored", "Vulnerabilities": [{"Severity": "HIGH"}]}]}
    rows = D.trivy(docs(spark, json.dumps(modern), json.dumps(legacy), json.dumps({"other": 1}))).collect()
    got = {(r.source_file, r.cve): r for r in rows}
    assert got[("f0", "CVE-1")].description == "t" and got[("f0", "CVE-1")].remediation == "No fix available"
    assert ("f0", "CVE-2") not in got
    assert got[("f0", "CVE-3")].remediation == "Upgrade to version 2.1"
    assert got[("f0", "CVE-3")].description == "a<br/>b"
    x1 = got[("f1", "X-1")]
    assert (x1.name, x1.risk, x1.host, x1.remediation) == ("X-1", "LOW", "", "No fix available")
    c = got[("f1", "C")]
    assert (c.name, c.host, c.remediation, c.risk) == ("pkg", "i", "2.1", "CRITICAL")
    assert len(rows) == 4


def test_semgrep_edge_cases(spark):
    rows = D.semgrep(docs(spark, '{"results":[{}]}', "{}", '{"results":[{"start":{"line":null},"path":null,"extra":{"message":null}}]}')).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.source_file == "f0"][0]
    assert (first.port, first.evidence, first.name, first.description) == (0, "Line 0 - 0 in file : ", "", "")
    nulls = [r for r in rows if r.source_file == "f2"][0]
    assert nulls.port is None and nulls.evidence == "Line None - 0 in file : None" and nulls.description is None


def test_burp_edge_cases(spark):
    xml = (
        '<issues><issue><severity>High</severity><host ip="10.0.0.9"/><name>n</name>'
        "<requestresponse><request>first</request></requestresponse>"
        "<requestresponse><request>second</request></requestresponse></issue>"
        "<issue><severity>Information</severity></issue>"
        "<group><issue><severity>High</severity></issue></group></issues>"
    )
    rows = D.burp(docs(spark, xml)).collect()
    assert len(rows) == 1
    assert (rows[0].host, rows[0].evidence, rows[0].risk) == ("10.0.0.9", "first", "HIGH")


def test_quarantine_reasons(spark):
    # Made-up uploads: a truncated document, a repeated key, an unknown layout and refused rows.
    uploads = spark.createDataFrame(
        [
            (1, "a.json", "trivy", "json", '{"Results": ['),
            (2, "b.json", "trivy", "json", '{"Results": [], "Results": []}'),
            (3, "c.json", "trivy", "json", '{"other": 1}'),
            (4, "d.json", "trivy", "text/csv", "{}"),
            (5, "e.json", "Trivy", "json", "{}"),
            (6, "f.json", "semgrep", "json", ""),
            (7, "g.xml", "burp", "XML", "<issues><issue>"),
            (8, "h.csv", "nessus", "text/csv", None),
            (9, "i.json", "semgrep", "json", '{"results": []}'),
            (10, "j.xml", "burp", "xml", "<issues/>"),
            (11, "k.json", "semgrep", "json", '{"results": []} more'),
            (12, "l.json", "semgrep", "json", '{"results": []}{"results": []}'),
            (13, "m.json", "semgrep", "json", '{"results": []}, {"results": []}'),
            (14, "n.json", "semgrep", "json", '{"results": []}] more'),
            (15, "o.json", "semgrep", "json", ' {"results": []}\n'),
            (16, "p.xml", "burp", "xml", "<issues/>more"),
            (17, "q.xml", "burp", "xml", "<issues></issues>\n"),
        ],
        "upload_id long, source_file string, tool string, file_type string, content string",
    )
    empty = spark.createDataFrame([], "source_file string")
    got = {r.upload_id: r.reason for r in upload_quarantine(uploads, empty, empty, empty).collect()}
    assert got == {
        1: "malformed", 2: "malformed", 3: "unknown layout", 4: "unsupported file type",
        5: "unknown tool", 6: "empty file", 7: "malformed", 8: "empty file",
        11: "malformed", 12: "malformed", 13: "malformed", 14: "malformed", 16: "malformed",
    }


def test_documents_with_text_after_their_end_give_no_rows(spark):
    result, issue = '{"results":[{"check_id":"x"}]}', "<issues><issue><severity>High</severity></issue></issues>"
    assert [r.source_file for r in D.semgrep(docs(spark, result, result + " more", result * 2)).collect()] == ["f0"]
    assert [r.source_file for r in D.burp(docs(spark, issue, issue + "more")).collect()] == ["f0"]


@pytest.mark.parametrize("adapter,marker", [(D.trivy, "parseJson("), (D.semgrep, "parseJson("), (D.burp, "from_xml(")])
def test_each_document_parsed_once(spark, adapter, marker):
    plan = adapter(docs(spark, "{}"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count(marker) == 1
    assert "Python" not in plan


def test_large_documents_give_the_rows_of_small_ones(spark, monkeypatch):
    vulnerability = {"VulnerabilityID": "CVE-1", "Severity": "HIGH", "PkgName": 'a "b"\n', "Title": "é", "FixedVersion": None}
    documents = [  # made-up reports, some damaged on purpose
        json.dumps({"Results": [{"Target": "x", "Vulnerabilities": [vulnerability] * 4}, {"Target": None, "Vulnerabilities": [vulnerability] * 3}, {"Vulnerabilities": None}, None]}),
        json.dumps({"Results": [{"Class": "os", "Vulnerabilities": [vulnerability, None, {}, 7]}]}), json.dumps({"Results": None, "filler": "." * 99}),
        json.dumps({"vulnerabilities": [{"id": "CVE-2", "severity": "low", "location": {"image": "i"}}] * 3, "Results": [{"Vulnerabilities": [vulnerability]}]}),
        json.dumps({"results": [{"check_id": "c", "path": None, "start": {"line": 3}, "extra": {"message": "m\nn"}}, {}, None] * 3}),
        json.dumps({"results": [{"check_id": "c" * 90}]}) + " {}", json.dumps({"results": [{"check_id": "c" * 90}]})[:-1], json.dumps([vulnerability, {"a": 1}]),
        '{"results": [{"check_id": "one"}, {"check_id": "two", "path": "a", "path": "b"}]}', '{"Results": [], "Results": [{"Target": "a", "Vulnerabilities": [{}]}]}',
        '{"Results": [{"Target": "a", "Target": "b", "Vulnerabilities": [{"Severity": "HIGH", "PkgName": "repeated key"}]}]}', "[" * 60, '{"other": "%s"}' % ("." * 90),
    ]
    docs = spark.createDataFrame([(str(i), text) for i, text in enumerate(documents)], "source_file string, content string")
    uploads = docs.selectExpr("cast(source_file AS long) AS upload_id", "source_file", "explode(array('trivy', 'semgrep')) AS tool", "'json' AS file_type", "content")
    no_rows = spark.createDataFrame([], "source_file string")
    schema = T.StructType([T.StructField("check_id", T.StringType()), T.StructField("a", T.LongType())])

    def everything():
        reads = [D.trivy(docs), D.semgrep(docs), upload_quarantine(uploads, no_rows, no_rows, no_rows)]
        reads += [records_from_documents(docs, schema, "key", "results"), records_from_documents(docs, schema)]
        return [sorted(map(repr, read.collect())) for read in reads]

    expected = everything()
    monkeypatch.setattr(large_json, "LARGE", 60)
    assert everything() == expected and min(map(len, expected)) > 1


def test_xml_is_read_as_written(spark):
    issue = lambda host, severity="High": f'<issue note="a>b"><severity>{severity}</severity>{host}<issueDetail><![CDATA[<Issue> <host ip="x"> </host>]]></issueDetail></issue>'
    texts = [
        f"<issues>{issue('<host ip=\"1\"> </host>')}</issues>", f"<issues>{issue('<host ip=\"1\"></host>')}<Issue><severity>High</severity></Issue></issues> <!-- end -->",
        f"<?xml version='1.0'?><issues><issues/>{issue('<Host>h</Host>')}</issues>\n", f"<issues>{issue('<host>h</host>', '<![CDATA[High]]>')}</issues>",
        *(f"<issues>{issue('')}</issues>{more}" for more in ("<issues></issues>", "<other/>", "<other></other><issues/>", "x")), "<issues/>", "<issues",
    ]
    found = D.burp(docs(spark, *texts)).select("source_file", "host", "description").collect()
    detail = '<Issue> <host ip="x"> </host>'
    assert sorted(map(tuple, found)) == [("f0", " ", detail), ("f1", "1", detail), ("f2", "", detail), ("f3", "h", detail)]
    malformed = docs(spark, *texts).where(xml_is_malformed(F.col("content")))
    assert sorted(r[0] for r in malformed.select("source_file").collect()) == ["f4", "f5", "f6", "f7", "f9"]
