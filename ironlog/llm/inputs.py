"""Tables, intermediate results and bounded training samples for the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironlog.session import fresh_output_dir
from ironlog.sources.sinks import write_table


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the cluster's shared storage and read back.

    Later steps then reread the files instead of repeating the work, and a lost
    executor costs only the tasks it was running."""
    return write_table(df, fresh_output_dir(df.sparkSession, name))


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, from its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    max_rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``max_rows`` labelled documents.

    ``usable`` selects rows of ``labels`` that may be learned from.  Rows are taken in
    the order of a hash of their id, so the sample repeats and does not depend on how
    the table is stored.  Its ids (bounded by ``max_rows``) are broadcast, so document
    texts are never shuffled.
    """
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
