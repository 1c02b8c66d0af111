"""The raw table follows a folder of ZIP exports, made up for the test."""

import os
import tempfile
import zipfile

from ironlog.sources import archives
from ironlog.sources.archive_sync import sync_raw_results, synced_results


def write(folder, name, *records, member="x/entries.csv"):
    with zipfile.ZipFile(os.path.join(folder, name), "w") as zf:
        zf.writestr(member, "\n".join(["Name,TotalKg", *records]) + "\n")


def test_only_changed_archives_are_read(spark, monkeypatch):
    folder, state = tempfile.mkdtemp(prefix="zips-"), tempfile.mkdtemp(prefix="sync-")
    read, original = [], archives.read_archive_lines
    monkeypatch.setattr(archives, "read_archive_lines", lambda s, p, g, only: read.append(
        sorted(map(os.path.basename, only))) or original(s, p, g, only))

    def sync():
        report = {r["archive_name"]: (r["status"], r["has_marker"]) for r in sync_raw_results(spark, folder, state).collect()}
        return report, {(r["archive_name"], r["Name"], r["TotalKg"]) for r in synced_results(spark, state).collect()}

    write(folder, "a.zip", "Ana,300")
    write(folder, "b.zip", "Bo,400", "Cy,410")
    write(folder, "c.zip", "Di,500", member="results.csv")
    report, rows = sync()
    assert report == {"a.zip": ("new", True), "b.zip": ("new", True), "c.zip": ("new", False)}
    assert rows == {("a.zip", "Ana", 300.0), ("b.zip", "Bo", 400.0), ("b.zip", "Cy", 410.0)}
    write(folder, "b.zip", "Bo,405")
    write(folder, "d.zip", "Ed,200")
    os.remove(os.path.join(folder, "a.zip"))
    report, rows = sync()
    assert report == {"a.zip": ("gone", True), "b.zip": ("altered", True), "c.zip": ("unchanged", False), "d.zip": ("new", True)}
    assert rows == {("b.zip", "Bo", 405.0), ("d.zip", "Ed", 200.0)}
    report, again = sync()
    assert {s for s, _ in report.values()} == {"unchanged"} and again == rows
    assert read == [["a.zip", "b.zip", "c.zip"], ["b.zip", "d.zip"]]
