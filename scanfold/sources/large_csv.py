"""CSV files of any size, each read by many tasks.

Quoted cells may hold line breaks, so a line may begin inside a cell of the line before. Whether it does depends on
all quotes before it. Each line is therefore described by what it makes of both states, inside and outside of
quotes: it keeps the state, turns it round, or ends in one state in any case. These effects are combined over the
lines of each block of a file and then over its blocks, which tells where the records begin. Lines that go on with
a record of an earlier block move there, and the lines of each block are put together to records.

The lines are first written to the cluster's shared folder, as both steps need the same blocks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanfold.session import run_dir
from scanfold.sources.report_files import INSIDE, RECORD, csv_header, named_cells

#: Text from outside of quotes that ends in a quoted cell still open.
ENDS_INSIDE = rf'\A(?:(?:"{INSIDE}"[^,\r]*+|(?!")[^,\r]*+)[,\r])*+"{INSIDE}\z'


def stored_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """``source_file, block, line, text, from_outside, from_inside`` of every line; the last two say whether it ends inside quotes."""
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
    )
    quoted = F.contains("text", F.lit('"'))
    folder = run_dir(spark, "csv-lines")
    lines.withColumns({
        "from_outside": quoted & F.regexp_like("text", F.lit(ENDS_INSIDE)),
        "from_inside": ~quoted | F.regexp_like(F.concat(F.lit('"'), "text"), F.lit(ENDS_INSIDE)),
    }).write.parquet(folder)
    return spark.read.parquet(folder)


def with_effects(parts: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """``parts`` with ``after_outside`` and ``after_inside``: whether all parts up to this one end inside quotes, by the state before the first."""
    so_far = Window.partitionBy(*within).orderBy(*order)
    same = F.col("from_outside") == F.col("from_inside")
    turns = F.sum((F.col("from_outside") & ~F.col("from_inside")).cast("int")).over(so_far)
    counted = parts.withColumn("_turns", turns)
    # After the last part that ends in one state in any case, only the turns count.
    fixed = F.last(F.when(same, F.struct(F.col("from_outside").cast("int").alias("state"), F.col("_turns").alias("turns"))), ignorenulls=True)
    known = counted.withColumn("_fixed", fixed.over(so_far))

    def state(before: int) -> Column:
        return F.coalesce(F.col("_fixed.state") + F.col("_turns") - F.col("_fixed.turns"), F.col("_turns") + before) % 2 == 1

    return known.withColumns({"after_outside": state(0), "after_inside": state(1)}).drop("_turns", "_fixed")


def block_starts(lines: DataFrame) -> DataFrame:
    """``source_file, block, first_line, owner, open_end`` of every block.

    ``first_line`` is the first line that begins a record, ``owner`` the last earlier block with such a line, and
    ``open_end`` says whether the block ends inside quotes.
    """
    in_block = Window.partitionBy("source_file", "block").orderBy("line")
    effects = with_effects(lines.select("source_file", "block", "line", "from_outside", "from_inside"), ["source_file", "block"], ["line"])
    begins = lambda after, state: ~F.coalesce(F.lag(after).over(in_block), F.lit(state))
    marked = effects.withColumns({"_outside": begins("after_outside", False), "_inside": begins("after_inside", True)})
    blocks = marked.groupBy("source_file", "block").agg(
        F.max_by("after_outside", "line").alias("from_outside"), F.max_by("after_inside", "line").alias("from_inside"),
        F.min(F.when(F.col("_outside"), F.col("line"))).alias("if_outside"), F.min(F.when(F.col("_inside"), F.col("line"))).alias("if_inside"),
    )
    in_file = Window.partitionBy("source_file").orderBy("block")
    states = with_effects(blocks, ["source_file"], ["block"]).withColumnRenamed("after_outside", "open_end")
    open_start = F.coalesce(F.lag("open_end").over(in_file), F.lit(False))
    found = states.withColumn("first_line", F.when(open_start, F.col("if_inside")).otherwise(F.col("if_outside")))
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    owner = F.last(F.when(F.col("first_line").isNotNull(), F.col("block")), ignorenulls=True).over(before)
    return found.select("source_file", "block", "first_line", owner.alias("owner"), "open_end")


def csv_records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """``source_file, row_no, record`` of every record; ``row_no`` grows through a file, with gaps."""
    goes_on = ~F.coalesce(F.col("line") >= F.col("first_line"), F.lit(False))
    placed = lines.join(blocks, ["source_file", "block"]).withColumn("home", F.when(goes_on, F.col("owner")).otherwise(F.col("block")))
    so_far = Window.partitionBy("source_file", "home").orderBy("block", "line")
    effects = with_effects(placed, ["source_file", "home"], ["block", "line"])
    begins = ~F.coalesce(F.lag("after_outside").over(so_far), F.lit(False))
    # Counted in characters, places of one block stay below the next block's, which are counted from its first byte.
    place = F.col("home") + F.sum(F.length("text") + 1).over(so_far) - F.length("text")
    begun = effects.withColumns({"_begins": begins, "_place": place})
    record = F.last(F.when(F.col("_begins"), F.col("_place")), ignorenulls=True).over(so_far)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    texts = begun.withColumn("record", record).groupBy("source_file", "home", "record").agg(F.array_join(parts["text"], "\n").alias("text"))
    # Blank lines go here, and lines that end with CR alone come apart.
    found = texts.select("source_file", F.col("record").alias("place"), F.posexplode(F.regexp_extract_all("text", F.lit(RECORD), F.lit(0))).alias("n", "record"))
    return found.select("source_file", (F.col("place") + F.col("n")).alias("row_no"), "record")


def large_csv_rows(spark: SparkSession, paths: str | Iterable[str], columns: Iterable[str], any_case: bool = False) -> DataFrame:
    """``source_file``, ``row_no`` and the named columns of every record of CSV files on disk; empty cells are null.

    The same as ``report_files.csv_rows`` gives for files held in a table, but ``row_no`` has gaps. A file's header is
    its first line, so it has no line breaks. A file that ends inside quotes raises an error.
    """
    lines = stored_lines(spark, paths)
    folder = run_dir(spark, "csv-blocks")
    block_starts(lines).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    last = blocks.groupBy("source_file").agg(F.max_by("open_end", "block").alias("open_end"))
    if broken := last.where("open_end").first():
        raise ValueError(f"{broken['source_file']}: a quoted cell has no end")
    first = lines.where("block = 0").groupBy("source_file").agg(F.min_by("text", "line").alias("text"))
    headers = first.select("source_file", csv_header("text", any_case).alias("header"))
    records = csv_records(lines, blocks).where("row_no > 1")
    return named_cells(records.join(headers, "source_file"), columns)
