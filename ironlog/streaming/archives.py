"""Incremental archive ingest with Structured Streaming.

Archive lines arrive as Parquet files in a landing folder, in any order: a
member's header may arrive after some of its records, and a better marker member
after another one.  Each micro-batch therefore only splits its own CSV lines into
fields and appends them, under its batch id; a batch that runs again after a
failure replaces its own folder.  Which member an archive's rows come from, and
which column a field belongs to, is decided when the table is read.

So every line is parsed once, nothing stored is rewritten, and the table always
equals the batch ingest of the lines that have arrived, however often the query
stops and restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ironlog.schema import RAW_NAMES
from ironlog.sources import archives as Ar

LINES_SCHEMA = "archive_name string, member_name string, line_no bigint, line string"
FIELDS_SCHEMA = "archive_name string, member_name string, line_no bigint, fields array<string>"


def append_batch(batch: DataFrame, batch_id: int, target_dir: str) -> None:
    """Store the fields of one micro-batch's CSV lines under its batch id."""
    lines = batch.where(F.col("member_name").endswith(".csv"))
    (Ar.split_fields(lines, Ar.csv_width(lines)).write.mode("overwrite")
     .parquet(os.path.join(target_dir, f"batch_id={batch_id}")))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file, asked where Spark would read it."""
    found = spark.read.format("binaryFile").load(path).select("path").limit(1).first()
    return found is not None and found["path"].rstrip("/").endswith("/" + os.path.basename(path.rstrip("/")))


def start_archive_stream(spark: SparkSession, landing_dir: str, target_dir: str,
                         work_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream from ``landing_dir`` into ``target_dir``.

    ``landing_dir`` is a folder of Parquet files, or one such file.
    ``work_dir`` holds the stream's checkpoint; keep it on shared storage and reuse
    it to resume.  With ``available_now`` the query processes what has landed and
    stops; otherwise it keeps running."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = os.path.split(landing_dir.rstrip("/"))
    if is_file(spark, landing_dir):  # a stream reads folders only
        reader, landing_dir = reader.option("pathGlobFilter", name), folder
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, target_dir))
              .option("checkpointLocation", os.path.join(work_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, target_dir: str, marker: str = Ar.DEFAULT_MARKER) -> DataFrame:
    """The typed raw table of all lines that have arrived; repeated lines count once.

    ``row_id`` comes from a hash of the archive's name and the line number, so it
    stays the same as archives arrive."""
    split = (spark.read.schema(FIELDS_SCHEMA).parquet(target_dir)
             .select("archive_name", "member_name", "line_no", "fields")
             .dropDuplicates(["archive_name", "member_name", "line_no"]))
    rows = Ar.bind_fields(split, Ar.marker_members(split, marker))
    high = F.pmod(F.xxhash64("archive_name"), F.lit(1 << 31))
    return rows.select((F.shiftleft(high, Ar.LINE_BITS) + F.col("line_no")).alias("row_id"),
                       "archive_name", "line_no", *RAW_NAMES)
