"""Column expressions on small hand-built rows, including the documented edge cases."""

from pyspark.sql import functions as F

from scanfold.functions.levels import map_criticality, map_severity, map_severity_strict, map_status, max_risk, risk_rank
from scanfold.functions.text import (
    breaks,
    coerce_port,
    combine_fields,
    extract_line_number,
    first_non_empty,
    format_description,
    split_audit_text,
)
from scanfold.operators.csv_adapters import drop_informational


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_coerce_port(spark):
    got = one_col(spark, ["443", "70000", "80.5", "n/a", None, "", " 80", "+22", "-1"], coerce_port)
    assert got == [443, 70000, 0, 0, 0, 0, 0, 22, -1]


def test_extract_line_number(spark):
    got = one_col(spark, ["Line: 7\n---\nLine: 9", "line: 7", None, "File: a\nLine:12", "Line: x", "   "], extract_line_number)
    assert got == [7, 0, None, 12, 0, 0]


def test_breaks_keep_cr(spark):
    assert one_col(spark, ["a\r\nb", None, "x\n"], breaks) == ["a\r<br/>b", None, "x<br/>"]


def test_first_non_empty(spark):
    df = spark.createDataFrame([("", None, "c"), (None, "b", "c"), ("a", "b", "c"), ("", "", None)], "a string, b string, c string")
    assert [r[0] for r in df.select(first_non_empty("a", "b", "c")).collect()] == ["c", "b", "a", None]


def test_split_audit_text(spark):
    texts = [
        '"1.2 Umask" : [FAILED]\n\nSet it.\n\nActual Value:\n  022\n',
        "a: [x] b: [y]\nskipped\nbody",
        "no title",
        "t : [PASSED]\n\nbody\nActual Value: 5\nmore",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    parts = split_audit_text(F.col("d"))
    rows = df.select(parts["name"], parts["description"], parts["evidence"]).collect()
    assert tuple(rows[0]) == ('"1.2 Umask" ', "Set it.<br/><br/>", "022<br/>")
    assert tuple(rows[1]) == ("a: [x] b", "body", None)
    assert tuple(rows[2]) == (None, None, None)
    # A value on the marker's own line does not count as the block.
    assert tuple(rows[3]) == ("t ", "body<br/>Actual Value: 5<br/>more", None)


def test_format_description(spark):
    got = one_col(spark, ["x" * 6000, None, "a\nb"], format_description)
    assert got == ["x" * 6000, "", "a<br/>b"]


def test_format_description_cuts_on_request(spark):
    # The break token counts: 4,999 characters and one LF are 5,004 characters.
    got = one_col(spark, ["x" * 5000, "x" * 4999 + "\n"], lambda c: format_description(c, 5000))
    assert got == ["x" * 5000, "x" * 4999 + "<..."]


def test_map_criticality(spark):
    got = one_col(spark, [" H ", "med", "i", "Critical", "l", None, ""], map_criticality)
    assert got == ["HIGH", None, None, "CRITICAL", "LOW", None, None]


def test_severity_words(spark):
    words = ["Critical", "c", "med", "Info", "informational", "weird", "", None, " High"]
    assert one_col(spark, words, map_severity_strict) == ["CRITICAL", "CRITICAL", "MEDIUM", None, None, None, None, None, None]
    assert one_col(spark, words, map_severity) == ["CRITICAL", "CRITICAL", "MEDIUM", None, None, "weird", "", None, " high"]


def test_status_words(spark):
    got = one_col(spark, ["Pass", "Fail", "Manual", "PASSED", "fail", "Error", None, "warning"], map_status)
    assert got == ["PASSED", "FAILED", "WARNING", "PASSED", None, None, None, "WARNING"]


def test_risk_rank_and_max(spark):
    df = spark.createDataFrame([("a", "LOW"), ("a", "HIGH"), ("b", "MEDIUM"), ("b", "x")], "k string, r string")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(max_risk("r")).collect()}
    assert got == {"a": "HIGH", "b": "MEDIUM"}
    assert one_col(spark, ["CRITICAL", "LOW", "high"], risk_rank) == [1, 4, None]


def test_combine_fields(spark):
    df = spark.createDataFrame([("a", None), ("a", "b")], "x string, y string")
    filled = [r[0] for r in df.select(combine_fields(["x", "y"], "<br/><br/>", True)).collect()]
    strict = [r[0] for r in df.select(combine_fields(["x", "y"], "<br/><br/>", False)).collect()]
    assert filled == ["a<br/><br/>", "a<br/><br/>b"]
    assert strict == [None, "a<br/><br/>b"]


def test_drop_informational(spark):
    df = spark.createDataFrame([("None",), ("none",), ("Info",), (None,), ("High",)], "risk string")
    assert sorted(r[0] for r in drop_informational(df).collect()) == ["High", "Info", "none"]
