"""Reading the results tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Reads are lazy, so the scans only fetch the columns and row groups a job uses
(column pruning and filter pushdown happen in the Parquet reader).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ironlog.schema import RAW_NAMES
from ironlog.session import fresh_output_dir
from ironlog.sources.archives import bind_fields, csv_width, split_fields, with_source_row_id
from ironlog.sources.csv_records import csv_records, first_records, text_lines
from ironlog.sources.sinks import write_table

RAW_RESULTS = "meet_entries"
CLEAN_RESULTS = "published_results"
ARCHIVE_LINES = "entry_archive_lines"
CONTINENTS = "continent_lookup"
COHORT_PROBES = "cohort_probes"
CATEGORY_PROBES = "category_probes"
ATHLETE_REQUESTS = "athlete_requests"
FILTER_SPECS = "filter_specs"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data folder (lazily)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_results_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw results table written earlier; fails when it is absent."""
    return spark.read.parquet(path)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered result CSV files into the typed raw columns and a ``row_id``.

    Each file is bound by its own header, so column orders may differ.  Every
    field is read as text; missing-value tokens become null, numeric columns are
    cast with ``try_cast`` (bad text becomes null), and listed columns the files
    lack are null.  Other columns pass through as text.  ``row_id`` is unique and
    rises by file name, then by place in the file.  Large files are read in splits
    (see ``csv_records``); a folder without files gives an empty table."""
    lines = csv_records(text_lines(spark, path))
    headers = write_table(first_records(text_lines(spark, path)), fresh_output_dir(spark, "csv-headers"))
    width = csv_width(headers)
    split_headers = split_fields(headers, width, line_breaks=True)
    names = split_headers.select(F.explode("fields").alias("name"))
    found = {r["name"] for r in names.where("name is not null").distinct().collect()}
    others = sorted(found - {"row_id", *RAW_NAMES})
    files = headers.select("archive_name", "member_name")
    bound = bind_fields(split_fields(lines, width, line_breaks=True), files, others, split_headers)
    rows = with_source_row_id(bound, files)
    return rows.select("row_id", *RAW_NAMES, *[F.col(f"`{c}`") for c in others])
