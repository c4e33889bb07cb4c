"""CSV report files read with Spark's CSV reader.

Reports are headed CSV with quoted fields that may span lines, so each file is read whole by one
task (multi-line CSV cannot be split); parallelism comes from the number of files. Every cell is
read as text. The escape character is the double quote, so a doubled quote inside a quoted field
reads as one quote; a quoted empty field reads as '' and an empty cell as null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.functions.text import normalize_header

# A null marker no report contains, so that only truly empty cells read as null.
NULL_MARKER = "\u0001"


def read_csv_reports(
    spark: SparkSession,
    paths: str | Iterable[str],
    line_sep: str | None = None,
    normalize: bool = True,
    strip: bool = False,
) -> DataFrame:
    """Rows of headed CSV report files, all cells as text, with ``source_file`` and 1-based ``row_no``.

    Files sharing one header layout should be read together; files with another column order
    are refused by the reader rather than misaligned. ``line_sep='\\r\\n'`` keeps a CR embedded
    in a field of a CRLF file. Header names are lower-cased with spaces as '_' unless
    ``normalize`` is false.
    """
    reader = spark.read.options(
        header=True,
        multiLine=True,
        escape='"',
        quote='"',
        nullValue=NULL_MARKER,
        emptyValue="",
        enforceSchema=False,
        inferSchema=False,
        mode="FAILFAST",
    )
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    df = reader.csv(paths if isinstance(paths, str) else list(paths))
    if normalize:
        df = df.toDF(*[normalize_header(c, strip=strip) for c in df.columns])
    df = df.withColumn("source_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    # A multi-line file is read by one task in file order, so the id grows with the line.
    w = Window.partitionBy("source_file").orderBy("_seq")
    return df.withColumn("row_no", F.row_number().over(w).cast("bigint")).drop("_seq")


def write_export_csv(df: DataFrame, path: str, header: Iterable[str], mode: str = "overwrite") -> bool:
    """Write interchange rows as UTF-8 CSV with a header; with no rows nothing is written (False).

    Empty strings are written unquoted, so they read back as null, as the import expects.
    """
    if df.isEmpty():
        return False
    names = list(header)
    out = df.toDF(*names) if len(df.columns) == len(names) else df.select(*names)
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\r\n")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return True


def csv_line(cells: Iterable[Column]) -> Column:
    """The text of one record. Cells are quoted only where they must be; null gives an empty cell."""

    def written(cell: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(F.regexp_like(cell, F.lit('[",\\r\\n]')), quoted).otherwise(cell), F.lit(""))

    return F.concat_ws(",", *[written(cell) for cell in cells])


def write_files_by(records: DataFrame, key: str, order: str, path: str) -> None:
    """Write the ``record`` texts as one UTF-8 file for each ``key``, in ``order``, each ended by CRLF.

    ``path`` is a new folder. A file is written by one task, which sorts its records on disk where they need it.
    """
    placed = records.repartition(key).sortWithinPartitions(key, order).select(key, "record")
    placed.write.partitionBy(key).options(lineSep="\r\n", maxRecordsPerFile=0).text(path)
