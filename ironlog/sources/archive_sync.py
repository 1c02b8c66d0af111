"""A typed raw results table that follows a folder of ZIP exports.

Each run compares the folder with the manifest of the run before: an archive's size and
time of change tell whether it has to be read again.  Only new and altered archives are
unpacked, into a batch of their own; the new manifest says which batch holds each archive.
Stored batches are never changed, so rows of altered and withdrawn archives drop out just
because no manifest names their batch any more, and a run that fails leaves the last
manifest, and with it the table, as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironlog.schema import RAW_NAMES
from ironlog.session import fresh_output_dir
from ironlog.sources import archives as Ar
from ironlog.sources.sinks import write_table

MANIFEST = "archive_name string, length bigint, modified timestamp, batch string, has_marker boolean"


def listed_archives(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """``archive_name``, ``path``, ``length`` and time of change (``modified``); contents are not read."""
    name = F.udf(lambda path: Ar.archive_name(path, folder))
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
            .load(folder).select(name("path").alias("archive_name"), "path", "length",
                                 F.col("modificationTime").alias("modified")))


def last_manifest(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame]:
    """The number of the last finished run (0 before the first) and its manifest."""
    path = os.path.join(state_dir, "manifest")
    if not Ar.table_exists(spark, path):
        return 0, spark.createDataFrame([], MANIFEST)
    every = spark.read.schema(MANIFEST + ", run int").parquet(path)
    last = every.agg(F.max("run")).first()[0] or 0
    return last, every.where(F.col("run") == last).drop("run")


def sync_raw_results(spark: SparkSession, folder: str, state_dir: str, marker: str = Ar.DEFAULT_MARKER,
                     glob: str = "*.zip") -> DataFrame:
    """Bring the raw table under ``state_dir`` up to date; a report of every archive.

    The report has ``archive_name``, ``status`` (new, altered, unchanged or gone) and
    ``has_marker``, false for an archive without a CSV member of results."""
    run, known = last_manifest(spark, state_dir)
    old = known.toDF("archive_name", "old_length", "old_modified", "old_batch", "old_marker")
    same = (F.col("length") == F.col("old_length")) & (F.col("modified") == F.col("old_modified"))
    status = (F.when(F.col("old_batch").isNull(), "new").when(F.col("path").isNull(), "gone")
              .when(same, "unchanged").otherwise("altered"))
    compared = write_table(listed_archives(spark, folder, glob).join(old, "archive_name", "full").withColumn(
        "status", status), fresh_output_dir(spark, "archive-status"))
    # Names of changed archives only; Spark plans a read from a list of files in any case.
    paths = [r["path"] for r in compared.where("status in ('new', 'altered')").select("path").collect()]
    batch = uuid.uuid4().hex
    marked = spark.createDataFrame([], "archive_name string")
    if paths:
        lines = write_table(Ar.read_archive_lines(spark, folder, glob, paths), fresh_output_dir(spark, "archive-lines"))
        chosen = Ar.marker_members(lines, marker)
        rows = Ar.parse_member_lines(lines, chosen).select("archive_name", "line_no", *RAW_NAMES)
        rows.write.parquet(os.path.join(state_dir, "raw", f"batch={batch}"))
        marked = chosen.select("archive_name")
    read_now = F.col("status").isin("new", "altered")
    report = write_table(compared.join(marked.withColumn("found", F.lit(True)), "archive_name", "left").select(
        "archive_name", "length", "modified", F.when(read_now, F.lit(batch)).otherwise(F.col("old_batch")).alias("batch"),
        F.when(read_now, F.coalesce("found", F.lit(False))).otherwise(F.col("old_marker")).alias("has_marker"), "status"),
        fresh_output_dir(spark, "archive-report"))
    if not report.where("status <> 'unchanged'").isEmpty():
        (report.where("status <> 'gone'").drop("status").coalesce(1)
         .write.parquet(os.path.join(state_dir, "manifest", f"run={run + 1}")))
    return report.select("archive_name", "status", "has_marker")


def synced_results(spark: SparkSession, state_dir: str) -> DataFrame:
    """The raw table as of the last run: ``row_id``, ``archive_name``, ``line_no`` and the raw columns."""
    current = last_manifest(spark, state_dir)[1].where("has_marker").select("archive_name", "batch")
    rows = spark.read.option("basePath", os.path.join(state_dir, "raw")).parquet(os.path.join(state_dir, "raw"))
    kept = rows.withColumn("batch", F.col("batch").cast("string")).join(current, ["archive_name", "batch"])
    return Ar.with_source_row_id(kept, current).select("row_id", "archive_name", "line_no", *RAW_NAMES)
