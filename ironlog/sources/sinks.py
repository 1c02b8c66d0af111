"""Writers for the tables the jobs publish."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_table(df: DataFrame, target: str, partition_col: str = "Year",
                  fmt: str = "parquet") -> None:
    """Replace the whole published table, partitioned by ``partition_col``.

    A static overwrite drops every old partition, so years missing from the new
    data disappear; the schema is taken from the data.  The overwrite is forced
    to static mode even if the session defaults to dynamic partition overwrite.
    Rows are gathered by partition first, so a small year is one file and a large
    one several of about equal size.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).format(fmt).save(target))


def publish_as_table(df: DataFrame, table: str, partition_col: str = "Year") -> None:
    """The same replacement into a catalog table."""
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).saveAsTable(table))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back,
    which also cuts the lineage.  An existing path is an error, never replaced."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
