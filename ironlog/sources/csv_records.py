"""Records of large CSV files, read in splits although fields may hold line breaks.

A line begins a record if an even number of quotes stands before it in its file.  Each
block of a file counts its own quotes and how many records begin in it, once for either
case; running sums over the blocks then tell which case holds and how many records came
before.  Only lines of records with line breaks are gathered to be put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = ["file", "block"]


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``block`` (where a split begins), ``place`` (rising within a block) and ``line``."""
    return (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))


def _quotes() -> Column:
    return F.length("line") - F.length(F.replace("line", F.lit('"')))


def _blank() -> Column:
    return F.trim(F.regexp_replace("line", r"\r\z", "")) == ""


def first_records(lines: DataFrame) -> DataFrame:
    """The first record of each file of ``text_lines``, with the columns of ``csv_records``.

    It is the first line that isn't blank, unless a quote is left open there.  Only files where
    one is have their first block put together."""
    start = lines.where("block = 0")
    first = start.where(~_blank()).groupBy("file").agg(F.min(F.struct("place", "line")).alias("first")).select(
        "file", "first.line", F.lit(1).cast("long").alias("line_no"))
    whole = first.where(_quotes() % 2 == 0).select(
        F.col("file").alias("archive_name"), F.col("file").alias("member_name"), "line_no", "line")
    broken = first.where(_quotes() % 2 == 1).select("file")
    return whole.union(csv_records(start.join(F.broadcast(broken), "file", "left_semi")).where("line_no = 1"))


def csv_records(lines: DataFrame) -> DataFrame:
    """The records of ``text_lines`` as (archive_name, member_name, line_no, line), the file's path
    standing for both names and ``line_no`` counting records from 1.

    A quote inside a quoted field is doubled, which leaves the count even.  Blank lines
    between records are dropped.  After a quote that is never closed, the rest of a file is
    one record."""
    before = Window.partitionBy(*BLOCK).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    through = Window.partitionBy(*BLOCK).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.withColumns({"quotes": _quotes(), "blank": _blank()})
    counted = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    # Records that begin in a block if it begins between records (0), or inside quotes (1).
    begins = [(F.col("inside") == case) & ~(F.col("blank")) for case in (0, 1)]
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counted.groupBy(*BLOCK).agg(F.sum("quotes").alias("quotes"), *[
        F.count_if(b).alias(f"begun{i}") for i, b in enumerate(begins)])
        .withColumn("case", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
        .withColumn("records", F.coalesce(F.sum(F.when(F.col("case") == 0, F.col("begun0")).otherwise(
            F.col("begun1"))).over(earlier), F.lit(0)))
        .select(*BLOCK, "case", "records"))
    begin = F.col("inside") == F.col("case")
    placed = (counted.join(blocks, BLOCK).withColumn("begin", begin).where(~(begin & F.col("blank")))
              .withColumn("line_no", F.col("records") + F.sum(F.col("begin").cast("long")).over(through)))
    whole = F.col("begin") & (F.col("quotes") % 2 == 0)
    parts = placed.where(~whole).groupBy("file", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("block", "place", "line"))).alias("parts"))
    every = placed.where(whole).select("file", "line_no", "line").union(
        parts.select("file", "line_no", F.array_join("parts.line", "\n")))
    return every.select(F.col("file").alias("archive_name"), F.col("file").alias("member_name"), "line_no", "line")
