"""Approximate jobs against exact answers, and the ingest, stream and publish
writers against brute-force parsing and round trips."""

import csv
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ironlog.functions.lookups import MISSING_TOKENS
from ironlog.plans import ingest, population, profiling
from ironlog.schema import RAW_COLUMNS, RAW_NAMES
from ironlog.sources import archives as Ar
from ironlog.streaming.archives import read_ingested, start_archive_stream


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_cardinality_within_five_percent(spark, data_dir):
    got = {r.column_name: r for r in profiling.approx_categorical_cardinality(spark, data_dir)
           .collect()}
    exact = {r.column_name: r for r in profiling.describe_categorical(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for c, r in got.items():
        assert r.n == exact[c].n
        d = exact[c].distinct_values
        assert abs(r.approx_distinct - d) <= max(0.05 * d, 1), c


def test_approx_participation_within_five_percent(spark, data_dir):
    got = {r.Year: r for r in population.approx_participation_by_year(spark, data_dir).collect()}
    exact = {r.Year: r for r in population.participation_by_year(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for y, r in got.items():
        d = exact[y].athletes
        assert abs(r.approx_athletes - d) <= max(0.05 * d, 1)
        assert r.mean_total == pytest.approx(exact[y].mean_total, rel=1e-12, abs=1e-12) or (
            r.mean_total is None and exact[y].mean_total is None)


def test_approx_quartiles_rank_error(spark, data_dir):
    got = profiling.approx_total_quartiles(spark, data_dir).collect()
    con = duckdb.connect()
    for r in got:
        vals = [v for (v,) in con.execute(
            f"SELECT TotalKg FROM '{data_dir}/published_results.parquet' "
            f"WHERE Year = {r.Year} AND TotalKg IS NOT NULL").fetchall()]
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in vals
            below = sum(v < q for v in vals)
            at_or_below = sum(v <= q for v in vals)
            assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_sample_rows_exact_and_repeatable(spark, data_dir):
    a = profiling.sample_rows(spark, data_dir).collect()
    b = profiling.sample_rows(spark, data_dir).collect()
    assert len(a) == 20 and len({r.row_id for r in a}) == 20
    assert sorted(a) == sorted(b)
    other = {r.row_id for r in profiling.sample_rows(spark, data_dir, seed=7).collect()}
    assert other != {r.row_id for r in a}
    src = spark.read.parquet(f"{data_dir}/published_results.parquet")
    joined = src.join(spark.createDataFrame(a), "row_id", "left_semi").count()
    assert joined == 20


def _brute_force_ingest(lines_path: str, marker: str = "entries"):
    """Parse the archive lines with Python's csv module, one archive at a time."""
    rows = duckdb.connect().execute(
        f"SELECT archive_name, member_name, line_no, line FROM '{lines_path}'").fetchall()
    members = {}
    for a, m, n, line in rows:
        members.setdefault(a, {}).setdefault(m, {})[n] = line
    out = {}
    types = dict(RAW_COLUMNS)
    for a, ms in members.items():
        cands = sorted(m for m in ms if m.endswith(".csv") and marker in m.rsplit("/", 1)[-1])
        if not cands:
            continue
        lines = ms[cands[0]]
        strip = [lines[k][:-1] if lines[k].endswith("\r") else lines[k] for k in sorted(lines)]
        header = next(csv.reader([strip[0]]))
        for k, rec in zip(sorted(lines)[1:], strip[1:]):
            fields = next(csv.reader([rec]), [])
            vals = dict(zip(header, fields))
            row = []
            for name in RAW_NAMES:
                v = vals.get(name)
                if v is None or v in MISSING_TOKENS:
                    row.append(None)
                elif types[name] == "double":
                    try:
                        row.append(float(v))
                    except ValueError:
                        row.append(None)
                else:
                    row.append(v)
            out[(a, k)] = tuple(row)
    return out


def test_ingest_matches_brute_force_and_writes_once(spark, data_dir):
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "raw")
    got = ingest.ingest_result_archives(spark, data_dir, target=target)
    rows = {(r.archive_name, r.line_no): tuple(r[n] for n in RAW_NAMES) for r in got.collect()}
    want = _brute_force_ingest(f"{data_dir}/entry_archive_lines.parquet")
    assert rows.keys() == want.keys()
    for k in want:
        assert rows[k] == want[k], k
    stored = spark.read.parquet(target)
    assert stored.select("row_id").distinct().count() == stored.count()
    first = {(r.archive_name, r.line_no): r.row_id for r in stored.collect()}
    ordered = sorted(first, key=lambda k: first[k])
    assert ordered == sorted(first)  # row_id follows (archive, line) order
    report = {r.archive_name for r in spark.read.parquet(target + "_without_marker").collect()}
    every = {a for (a,) in duckdb.connect().execute(
        f"SELECT DISTINCT archive_name FROM '{data_dir}/entry_archive_lines.parquet'").fetchall()}
    with_rows = {a for (a, _) in want}
    assert with_rows <= every - report and not (report & with_rows)
    before = sorted(os.listdir(target))
    again = ingest.ingest_result_archives(spark, data_dir, target=target)
    assert sorted(os.listdir(target)) == before and again.count() == len(rows)


def test_archives_without_marker_are_reported(spark):
    # Made-up archive lines for the test.
    lines = spark.createDataFrame([
        ("a.zip", "x/entries-1.csv", 1, "Name,TotalKg"), ("a.zip", "x/entries-1.csv", 2, "Ana,300"),
        ("b.zip", "x/results-1.csv", 1, "Name,TotalKg"), ("b.zip", "x/README.txt", 1, "hello"),
        ("c.zip", "entries/meets.csv", 1, "MeetName"), ("c.zip", "x/entries-0-sample.csv", 1,
                                                           "TotalKg,Name"),
        ("c.zip", "x/entries-0-sample.csv", 2, "\"1,5\",\"Li \"\"Jr\"\"\"\r"),
        ("c.zip", "x/entries-9.csv", 1, "Name"), ("c.zip", "x/entries-9.csv", 2, "Zed")],
        "archive_name string, member_name string, line_no long, line string")
    assert [r.archive_name for r in Ar.archives_without_marker(lines).collect()] == ["b.zip"]
    got = {(r.archive_name, r.line_no): (r.Name, r.TotalKg)
           for r in Ar.ingest_archive_lines(lines).collect()}
    assert got == {("a.zip", 2): ("Ana", 300.0), ("c.zip", 2): ('Li "Jr"', None)}


def test_stream_restart_equals_batch_ingest(spark, sf_test):
    lines = spark.read.parquet(f"{sf_test}/entry_archive_lines.parquet")
    run = tempfile.mkdtemp(prefix="stream-")
    landing, target, work = (os.path.join(run, p) for p in ("landing", "raw", "work"))
    # Records first, headers last, in two runs of the stream with a stop between.
    records, headers = lines.where("line_no > 1"), lines.where("line_no = 1")
    bucket = F.pmod(F.xxhash64("archive_name", "line_no"), F.lit(2))
    for part in (records.where(bucket == 0), records.where(bucket == 1).unionByName(headers)):
        part.coalesce(1).write.mode("append").parquet(landing)
        start_archive_stream(spark, landing, target, work).awaitTermination()
    # A stop and restart with nothing new must not change the table.
    start_archive_stream(spark, landing, target, work).awaitTermination()
    streamed = read_ingested(spark, target).select("archive_name", "line_no", *RAW_NAMES)
    batch = Ar.ingest_archive_lines(lines).select("archive_name", "line_no", *RAW_NAMES)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_publish_replaces_stale_years(spark, sf_test):
    target = os.path.join(tempfile.mkdtemp(prefix="publish-"), "published")
    clean = spark.read.parquet(f"{sf_test}/published_results.parquet")
    clean.withColumn("Year", F.lit(1900)).write.partitionBy("Year").parquet(target)
    out = ingest.publish_results_by_year(spark, sf_test, target)
    assert sorted(d for d in os.listdir(target) if d.startswith("Year=")) == sorted(
        f"Year={r.Year}" for r in clean.select("Year").distinct().collect())
    cols = clean.columns
    assert out.select(*cols).exceptAll(clean).count() == 0
    assert clean.exceptAll(out.select(*cols)).count() == 0


def test_clean_results_matches_funnel_and_published_schema(spark, data_dir):
    from ironlog.plans import cleaning
    clean = cleaning.clean_results(spark, data_dir)
    funnel = {r.stage: r.rows for r in cleaning.cleaning_funnel(spark, data_dir).collect()}
    assert clean.count() == funnel["deduplicated"]
    published = spark.read.parquet(f"{data_dir}/published_results.parquet")
    assert sorted(clean.dtypes) == sorted(published.dtypes)
    bad = clean.where(
        ~F.col("TotalKg").between(50, 1500) | F.col("AgeClass").isNull()
        | (F.col("AgeClass") == "5-12") | ~F.col("Tested").isin("YES", "NONE")
        | F.col("Country").isNull() | F.col("Continent").isNull() | F.col("Year").isNull())
    assert bad.count() == 0
    keys = clean.groupBy("NameNormalized", "Date", "Federation").count()
    assert keys.where("count > 1").count() == 0


def test_fold_name_accents_matches_python_on_every_name(spark, data_dir):
    import unicodedata
    from ironlog.plans import cleaning
    got = {r.row_id: (r.NameNormalized, r.NameFolded)
           for r in cleaning.fold_name_accents(spark, data_dir).collect()}
    for row_id, (norm, folded) in got.items():
        if norm is None:
            assert folded is None
        else:
            want = "".join(c for c in unicodedata.normalize("NFD", norm)
                           if unicodedata.category(c) != "Mn")
            assert folded == want, row_id
    assert len(got) == spark.read.parquet(f"{data_dir}/meet_entries.parquet").count()


def _python_name_rule(name: str) -> str:
    import re
    text = re.sub(r"\s+", " ", name.strip().title())
    return re.sub(r"[^\w\s'-]", "", text)


def test_normalised_names_match_python_rule(spark, data_dir):
    from ironlog.plans import cleaning
    rows = cleaning.normalize_athlete_names(spark, data_dir).collect()
    differ = [(r.Name, r.NameNormalized) for r in rows
              if r.Name is not None and r.NameNormalized != _python_name_rule(r.Name)]
    assert differ == []


def test_stream_reads_a_table_that_is_one_file(spark, sf_small):
    """The table lies among others in its folder; a second call finds nothing new."""
    run = tempfile.mkdtemp(prefix="stream-")
    once = ingest.stream_result_archives(spark, sf_small, run)
    batch = ingest.ingest_result_archives(spark, sf_small)
    for streamed in (once, ingest.stream_result_archives(spark, sf_small, run)):
        assert streamed.count() == batch.count() > 0
        assert streamed.exceptAll(batch).count() == 0
