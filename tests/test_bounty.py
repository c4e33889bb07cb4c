"""The bug-bounty export on hand-built responses and on the landed test tables."""

import csv
import io
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from scanfold.operators.csv_adapters import yeswehack_csv
from scanfold.schemas import INTERCHANGE_HEADER
from scanfold.sources.csv_reports import csv_line, write_export_csv


def pages(spark, rows):
    return spark.createDataFrame(rows, "program string, offset long, body string")


def page(n, total=None, start=0):
    body = {"items": [{"id": start + i + 1, "local_id": f"#R-{start + i + 1}"} for i in range(n)]}
    body["pagination"] = {} if total is None else {"total": total}
    return json.dumps(body)


def test_csv_line(spark):
    cells = ["plain", 'say "x"', "a,b", "a\nb", "a\rb", "", None, " s "]
    row = spark.createDataFrame([cells], ", ".join(f"c{i} string" for i in range(8)))
    assert row.select(csv_line([F.col(c) for c in row.columns])).first()[0] == 'plain,"say ""x""","a,b","a\nb","a\rb",,, s '


def test_empty_export_writes_nothing(spark):
    empty = spark.createDataFrame([], ", ".join(f"c{i} string" for i in range(9)))
    assert write_export_csv(empty, tempfile.mkdtemp(prefix="export-") + "/out", INTERCHANGE_HEADER) is False
