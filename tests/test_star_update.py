"""Loads into a stored star schema keep known numbers and add only what is new."""

import os

from ironlog.operators import star
from ironlog.plans.star import update_star, write_star
from ironlog.schema import ATHLETE_KEYS, FEDERATION_KEYS, MEET_KEYS

DIMENSIONS = {"meet": (MEET_KEYS, "MeetID"), "federation": (FEDERATION_KEYS, "FederationID"),
              "athlete": (ATHLETE_KEYS, "AthleteID")}


def numbers(loads, keys):
    """Numbers of key combinations: load by load, each in the order of row_id."""
    found = {}
    for rows in loads:
        for row in sorted(rows, key=lambda r: r["row_id"]):
            found.setdefault(tuple(row[k] for k in keys), len(found) + 1)
    return found


def test_later_loads_keep_known_numbers(spark, sf_small, tmp_path):
    results = spark.read.parquet(os.path.join(sf_small, "published_results.parquet"))
    loads = [results.where("row_id % 3 = 2"), results.where("row_id % 3 > 0"), results]
    rows = [load.collect() for load in loads]
    write_star(loads[0], str(tmp_path / "star"))
    for load in loads[1:] + [results]:  # the last load is repeated
        tables = update_star(load, str(tmp_path / "star"))
    facts = {r["row_id"]: r for r in tables["fact"].collect()}
    assert tables["fact"].count() == len(facts) == len(rows[-1])
    for name, (keys, id_col) in DIMENSIONS.items():
        want = numbers(rows, keys)
        assert sorted(r[id_col] for r in tables[name].collect()) == sorted(want.values())
        assert all(facts[r["row_id"]][id_col] == want[tuple(r[k] for k in keys)] for r in rows[-1])


def test_first_load_without_rows(spark, sf_small, tmp_path):
    results = spark.read.parquet(os.path.join(sf_small, "published_results.parquet"))
    write_star(results.limit(0), str(tmp_path / "star"))
    fact = update_star(results, str(tmp_path / "star"))["fact"]
    want = write_star(results, str(tmp_path / "other"))["fact"]
    assert fact.count() == want.count() and fact.exceptAll(want).count() == 0


def test_only_new_results_are_searched_for_members(spark, sf_small, tmp_path, monkeypatch):
    results = spark.read.parquet(os.path.join(sf_small, "published_results.parquet"))
    write_star(results.where("row_id % 10 > 0"), str(tmp_path / "star"))
    searched, search = [], star.new_members
    monkeypatch.setattr(star, "new_members", lambda known, df, *keys: searched.append(df.count()) or search(known, df, *keys))
    update_star(results, str(tmp_path / "star"))
    assert searched == [results.where("row_id % 10 = 0").count()] * 3
