"""Readers for result files on disk: headered CSV and ZIP export archives.

The files are written here, with made-up names and numbers, for the tests."""

import os
import tempfile
import zipfile

from ironlog.schema import RAW_NAMES
from ironlog.sources.archives import ingest_archive_lines, read_archive_lines
from ironlog.sources.tables import read_results_csv


def test_csv_binds_by_header_and_nulls_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "entries.csv"), "w") as fh:
        fh.write('TotalKg,Name,Division,MeetName,Age\n')
        fh.write('512.5,Ana Lee,Open,"Spring, Open",NA\n')
        fh.write('abc,"Li ""Jr""",,None,23.5\n')
    df = read_results_csv(spark, folder)
    assert df.columns[:len(RAW_NAMES) + 1] == ["row_id", *RAW_NAMES] and "Division" in df.columns
    rows = sorted(df.collect(), key=lambda r: r.Name)
    assert (rows[0].Name, rows[0].TotalKg, rows[0].MeetName, rows[0].Age) == (
        "Ana Lee", 512.5, "Spring, Open", None)
    assert (rows[1].Name, rows[1].TotalKg, rows[1].MeetName, rows[1].Age) == (
        'Li "Jr"', None, None, 23.5)
    assert rows[0].Sex is None


def test_zip_archives_to_lines_and_rows(spark):
    folder = tempfile.mkdtemp(prefix="zip-")
    with zipfile.ZipFile(os.path.join(folder, "export-1.zip"), "w") as zf:
        zf.writestr("export/README.txt", "Made up for the test.\n")
        zf.writestr("export/entries-1.csv", "Name,TotalKg\r\nAna,300\r\nBo,NA\r\n")
    with zipfile.ZipFile(os.path.join(folder, "export-2.zip"), "w") as zf:
        zf.writestr("export/results-2.csv", "Name,TotalKg\nCy,400\n")
    lines = read_archive_lines(spark, folder)
    got = sorted((r.archive_name, r.member_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("export-1.zip", "export/README.txt", 0, ""),
        ("export-1.zip", "export/entries-1.csv", 1, "Name,TotalKg\r"),
        ("export-1.zip", "export/entries-1.csv", 2, "Ana,300\r"),
        ("export-1.zip", "export/entries-1.csv", 3, "Bo,NA\r"),
        ("export-2.zip", "export/results-2.csv", 1, "Name,TotalKg"),
        ("export-2.zip", "export/results-2.csv", 2, "Cy,400"),
    ]
    rows = {(r.archive_name, r.line_no): (r.Name, r.TotalKg)
            for r in ingest_archive_lines(lines).collect()}
    assert rows == {("export-1.zip", 2): ("Ana", 300.0), ("export-1.zip", 3): ("Bo", None)}


def test_csv_round_trip_of_the_raw_table(spark, sf_test):
    from pyspark.sql import functions as F

    from ironlog.functions.lookups import MISSING_TOKENS
    from ironlog.schema import RAW_COLUMNS
    raw = spark.read.parquet(f"{sf_test}/meet_entries.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-trip-"), "raw")
    (raw.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    back = read_results_csv(spark, folder)
    # Text equal to a missing-value token reads back as null, by design.
    want = raw.select(*[
        (F.when(~F.col(n).isin(*MISSING_TOKENS), F.col(n)) if t == "string" else F.col(n)).alias(n)
        for n, t in RAW_COLUMNS])
    got = back.select(*RAW_NAMES)
    assert got.count() == raw.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_describe_numeric_approx_path(spark, sf_test):
    from ironlog.operators.profiling import describe_numeric
    raw = spark.read.parquet(f"{sf_test}/meet_entries.parquet")
    exact = {r.column_name: r for r in describe_numeric(raw, ["TotalKg", "Age"]).collect()}
    approx = {r.column_name: r for r in describe_numeric(raw, ["TotalKg", "Age"], approx=True)
              .collect()}
    for c in exact:
        e, a = exact[c], approx[c]
        assert (a.n, a.mean, a.std, a.min, a.max) == (e.n, e.mean, e.std, e.min, e.max)
        vals = sorted(v for (v,) in raw.select(c).where(f"{c} IS NOT NULL").collect())
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            below = sum(v < q for v in vals)
            assert below <= p * len(vals) + 0.01 * len(vals)
