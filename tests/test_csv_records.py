"""CSV files read in small splits against Python's csv module."""

import csv
import os
import random
import tempfile

import pytest

from ironlog.sources.tables import read_results_csv


@pytest.mark.parametrize("block", ["97b", "1k", "128m"])
def test_line_breaks_inside_quotes_at_block_edges(spark, block):
    """Made-up rows: line breaks, doubled quotes, commas and blank lines, in files of several blocks."""
    rng, folder, expected = random.Random(9), tempfile.mkdtemp(prefix="csv-splits-"), []
    for number, order in enumerate((["Name", "MeetName", "TotalKg"], ["TotalKg", "Note", "Name", "MeetName"])):
        path = os.path.join(folder, f"part-{number}.csv")
        with open(path, "w", newline="", encoding="utf-8") as fh:
            writer = csv.writer(fh, lineterminator=("\n", "\r\n")[number])
            writer.writerow(order)
            for i in range(200):
                name = "".join(rng.choices(["é", "a", "\n", '"', ",", "b c", "\n\n", '""'], k=rng.randrange(1, 9)))
                writer.writerow([{"Name": f"x{name}x", "MeetName": f"{i}", "TotalKg": i / 2, "Note": "n\n"}[c] for c in order])
                if i % 50 == 0:
                    fh.write("\n")
        with open(path, newline="", encoding="utf-8") as fh:
            expected += [(r["Name"], r["MeetName"], float(r["TotalKg"]), r.get("Note")) for r in csv.DictReader(fh)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        rows = read_results_csv(spark, folder).orderBy("row_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["Name"], r["MeetName"], r["TotalKg"], r["Note"]) for r in rows] == expected
    assert len({r["row_id"] for r in rows}) == len(rows) == 400


def test_header_with_a_line_break(spark, tmp_path):
    """A made-up file that begins with a blank line and has a line break in a column name."""
    (tmp_path / "a.csv").write_text('\n"No\nte",Name\nn,x\n')
    (tmp_path / "b.csv").write_text("Name\ny\n")
    rows = read_results_csv(spark, str(tmp_path)).orderBy("row_id").collect()
    assert [(r["Name"], r["No\nte"]) for r in rows] == [("x", "n"), ("y", None)]


def test_folder_without_files(spark):
    assert read_results_csv(spark, tempfile.mkdtemp(prefix="csv-empty-")).count() == 0
