"""CSV files read by many tasks, against Python's csv module."""

import csv
import random

import pytest

from scanfold.sources.large_csv import large_csv_rows

from tests.conftest import assert_same_bag

COLUMNS = ["a", "b b", "c"]
#: Pieces of made-up cells: everything that may stand in quotes, and quotes where none are needed.
PIECES = ["x", "é", " ", ",", '"', "\n", "\r\n", "\r", "\\", "\\n", '",', '"\n', "word, word\n"]


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that records reach over several of them."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield spark
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, rows, end):
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(COLUMNS)
        writer.writerows(rows)


def read(path):
    with open(path, encoding="utf-8", newline="") as file:
        return [tuple(cell or None for cell in row) for row in csv.reader(file) if row][1:]


def test_records_across_blocks(small_blocks, tmp_path):
    draw = random.Random(5)
    cell = lambda: "".join(draw.choice(PIECES) for _ in range(draw.choice([0, 1, 3, 12])))
    want = []
    for number, end in enumerate(["\n", "\r\n", "\n"]):
        rows = [[cell(), cell(), cell()] for _ in range(400)]
        rows[50][1] = "\n".join(["a line, in a very long cell"] * 100)  # fills whole blocks
        path = tmp_path / f"{number}.csv"
        write(path, rows, end)
        want += [(number, *row) for row in read(path)]
    got = large_csv_rows(small_blocks, str(tmp_path), COLUMNS).collect()
    assert_same_bag([(int(row[0][-5]), *row[2:]) for row in got], want)
    in_order = sorted(got, key=lambda row: (row.source_file, row.row_no))
    assert [(int(row[0][-5]), *row[2:]) for row in in_order] == want
    assert len({(row.source_file, row.row_no) for row in got}) == len(want)


def test_quotes_inside_plain_cells(small_blocks, tmp_path):
    lines = ['5" pipe,b,c', 'a,"two\nlines",c', '', 'a,6"",c" ', '"x"y,"",', 'only one'] * 40
    path = tmp_path / "plain.csv"
    path.write_text("\n".join(["a,b b,c", *lines]))
    want = [(row + (None, None))[:3] for row in read(path)]
    assert_same_bag([row[2:] for row in large_csv_rows(small_blocks, str(path), COLUMNS).collect()], want)


def test_a_cell_without_end_is_refused(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b b,c\n1,"2,3\n4,5,6\n')  # broken on purpose
    with pytest.raises(ValueError, match="open.csv: a quoted cell has no end"):
        large_csv_rows(spark, str(tmp_path), COLUMNS)


def test_empty_files(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("a,b b,c\n")
    assert large_csv_rows(spark, str(tmp_path), COLUMNS).collect() == []
