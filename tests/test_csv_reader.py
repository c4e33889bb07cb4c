"""Reading headed CSV report files with quoted multi-line fields."""

import os
import tempfile

from scanfold.sources.csv_reports import read_csv_reports
from scanfold.operators.csv_adapters import nessus_va
from scanfold.operators.validate import require_columns
from scanfold.schemas import INTERCHANGE_HEADER

import pytest


def write(folder, name, text, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


HEADER = ",".join(INTERCHANGE_HEADER)


def test_multiline_quotes_and_empty_cells(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "a.csv", HEADER + '\nCVE-1,High,h1,80,n,"line 1\nline ""2""",fix,,\nCVE-2,None,h2,,n2,d,"",out,5.0\n')
    rows = read_csv_reports(spark, folder).orderBy("row_no").collect()
    assert [r.row_no for r in rows] == [1, 2]
    assert rows[0].description == 'line 1\nline "2"'
    assert rows[0].plugin_output is None and rows[0].vpr_score is None
    assert rows[1].solution == "" and rows[1].port is None
    assert rows[0].source_file.endswith("a.csv")


def test_crlf_file_keeps_embedded_cr(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "b.csv", HEADER + '\nCVE-1,High,h,80,n,"a\nb",s,o,1\n', newline="\r\n")
    row = read_csv_reports(spark, folder, line_sep="\r\n").first()
    assert row.description == "a\r\nb" and row.vpr_score == "1"


def test_network_scan_adapter_on_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "c.csv", HEADER + ",Protocol\nCVE-1,None,h,1,n,d,s,o,,tcp\nCVE-2,High,h,2,n,\"x\ny\",s,o,,udp\n")
    out = nessus_va(read_csv_reports(spark, folder)).collect()
    assert len(out) == 1 and out[0].description == "x <br/> y" and out[0].risk == "High"


def test_missing_header_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write(folder, "d.csv", "CVE,Risk\nx,High\n")
    df = read_csv_reports(spark, folder)
    with pytest.raises(ValueError):
        require_columns(df, [c.lower().replace(" ", "_") for c in INTERCHANGE_HEADER])
