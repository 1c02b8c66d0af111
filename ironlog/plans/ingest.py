"""Archive ingest and publishing jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ironlog.schema import RAW_NAMES
from ironlog.session import fresh_output_dir
from ironlog.sources import archives as Ar
from ironlog.sources.archive_sync import sync_raw_results, synced_results
from ironlog.sources.sinks import publish_table, write_table
from ironlog.operators.cleaning import clean_results
from ironlog.sources.tables import (ARCHIVE_LINES, CLEAN_RESULTS, CONTINENTS, read_results_csv, read_table,
                                    table_path)
from ironlog.streaming.archives import read_ingested, start_archive_stream

log = logging.getLogger(__name__)


def ingest_archives_to(spark: SparkSession, lines: DataFrame, target: str,
                       marker: str = Ar.DEFAULT_MARKER) -> DataFrame:
    """Ingest archive lines into the typed raw table at ``target`` (written once;
    an existing table is kept and the work skipped) and return the table.

    Archives without a marker member are written, as a report table, to
    ``<target>_without_marker`` before it, unless that report is there already."""
    report = target.rstrip("/") + "_without_marker"
    if not Ar.table_exists(spark, report):
        Ar.archives_without_marker(lines, marker).write.mode("ignore").parquet(report)
        log.info("archives without a '%s' CSV member are listed in %s", marker, report)
    if not Ar.table_exists(spark, target):
        Ar.write_once(Ar.ingest_archive_lines(lines, marker), target)
    return spark.read.parquet(target)


def ingest_result_archives(spark: SparkSession, data_dir: str, target: str | None = None,
                           marker: str = Ar.DEFAULT_MARKER) -> DataFrame:
    """Every export archive's marker CSV as rows of one typed raw table."""
    lines = read_table(spark, data_dir, ARCHIVE_LINES)
    out = ingest_archives_to(spark, lines, target or fresh_output_dir(spark, "raw"), marker)
    return out.select("archive_name", "line_no", *RAW_NAMES)


def import_csv_results(spark: SparkSession, csv_path: str, target: str | None = None) -> DataFrame:
    """Unpacked CSV exports as one typed raw table, written to a new ``target`` and read back.

    Each file is bound by its own header; ``row_id`` keeps the order of files and records."""
    rows = read_results_csv(spark, csv_path).select("row_id", *RAW_NAMES)
    return write_table(rows, target or fresh_output_dir(spark, "raw"))


def stream_result_archives(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The raw table after streaming all archive lines that are there.

    Calling it again with the same ``run_dir`` ingests only lines that arrived since."""
    run_dir = run_dir or fresh_output_dir(spark, "archive-stream")
    target = f"{run_dir}/raw"
    start_archive_stream(spark, table_path(data_dir, ARCHIVE_LINES), target, run_dir).awaitTermination()
    return read_ingested(spark, target).select("archive_name", "line_no", *RAW_NAMES)


def publish_results_by_year(spark: SparkSession, data_dir: str, target: str | None = None
                            ) -> DataFrame:
    """Publish the clean results partitioned by Year, replacing the whole target,
    and return what the target holds afterwards."""
    target = target or fresh_output_dir(spark, "published")
    publish_table(read_table(spark, data_dir, CLEAN_RESULTS), target)
    return spark.read.parquet(target)


# After publishing, the target holds exactly the clean rows; the partition column comes last.
PUBLISH_RESULTS_BY_YEAR_SQL = "SELECT * EXCLUDE (Year), Year FROM published_results"


def refresh_published_results(spark: SparkSession, data_dir: str, raw_target: str | None = None,
                              target: str | None = None) -> DataFrame:
    """From export archives to the published table in one run: ingest, clean, deduplicate,
    publish by year; returns what the published table holds afterwards."""
    raw_target = raw_target or fresh_output_dir(spark, "raw")
    target = target or fresh_output_dir(spark, "published")
    lines = read_table(spark, data_dir, ARCHIVE_LINES)
    raw = ingest_archives_to(spark, lines, raw_target)
    publish_table(clean_results(raw, read_table(spark, data_dir, CONTINENTS)), target)
    return spark.read.parquet(target).drop("row_id")


def sync_published_results(spark: SparkSession, zip_dir: str, continents: DataFrame, state_dir: str,
                           target: str, glob: str = "*.zip") -> DataFrame:
    """Keep the published table at ``target`` up to date with a folder of ZIP exports.

    Only new and altered archives are unpacked.  Cleaning runs over the whole raw table, since
    a changed archive can alter which of several equal results comes first and which countries
    are rare.  Without any change nothing is written.  Returns the report of every archive."""
    report = sync_raw_results(spark, zip_dir, state_dir, glob=glob)
    if not report.where("status <> 'unchanged'").isEmpty() or not Ar.table_exists(spark, target):
        publish_table(clean_results(synced_results(spark, state_dir), continents), target)
    return report
