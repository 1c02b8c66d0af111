"""Row-by-row operators against plain Python."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ironlog.llm import language_id, licences, quality_rules, toxicity


def expected_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
    lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), len(lines))


def test_measures_match_python(frame, odd):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é#\n\t|") for _ in range(rng.randrange(200))) for _ in range(60)]
    for docs in (frame(texts), odd):
        got = quality_rules.measure(docs).join(docs.dropDuplicates(), "doc_id").collect()
        assert got
        for row in got:
            assert tuple(row[m] for m in quality_rules.MEASURES) == expected_measures(row["text"])


def test_policies_and_ablations_read_the_bits(frame):
    good = " ".join(f"word{i}" for i in range(60))
    entries = quality_rules.ledger(frame([good, "short", good + " ###" * 30, None]))
    kept = {r["doc_id"]: (r["base"], r["now"]) for r in entries.select(
        "doc_id", quality_rules.passes("base").alias("base"), quality_rules.passes().alias("now")).collect()}
    assert kept == {1: (True, True), 2: (False, False), 3: (True, False), 4: (False, False)}
    cost = {r["rule"]: (r["failing"], r["alone"]) for r in quality_rules.ablations(entries).collect()}
    assert cost["too_few_words"] == (2, 2)
    assert cost["symbols"] == (1, 1)
    assert quality_rules.ablations(entries.limit(0)).count() == 0


@pytest.mark.parametrize("expression,labels,freedom", [
    ("MIT", {"mit"}, 0.95),
    ("GPL-2.0-only OR MIT", {"gpl", "mit"}, 0.95),
    ("MIT AND GPL-3.0-or-later", {"gpl", "mit"}, 0.4),
    ("MIT OR Apache-2.0 AND CC-BY-NC-4.0", {"mit", "apache-2", "cc-by-nc"}, 0.95),
    ("(MIT OR Apache-2.0) AND CC-BY-NC-4.0", {"mit", "apache-2", "cc-by-nc"}, 0.1),
    ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl"}, 0.5),
    ("MIT */ and more text", {"mit"}, 0.95),
    ("MIT OR", {"mit"}, 0.95),
    ("((", set(), None),
    ("", set(), None),
])
def test_licence_expressions(expression, labels, freedom):
    found, value = licences.evaluate(expression)
    assert found == labels and value == freedom


def test_licence_places(frame, odd):
    text = "Released Under the MIT-License. SPDX-License-Identifier: Apache-2.0\ncc, BY nc under the mit license"
    row = frame([text]).select(licences.licences(F.col("text")).alias("f")).select("f.*").first()
    assert (row.n_base, row.first_word, row.last_word) == (3, 1, 14)
    assert row.base_labels == "cc-by-nc,mit" and row.labels == "apache-2,cc-by-nc,mit"
    assert row.score == 0.1
    rows = odd.select(licences.licences(F.col("text")).alias("f")).select("f.*").collect()
    assert len(rows) == odd.count() and all(r.n_base == 0 and r.first_word is None for r in rows)
    assert odd.limit(0).select(licences.licences(F.col("text"))).count() == 0


def test_a_line_may_hold_several_tags(frame):
    text = "/* SPDX-License-Identifier: MIT */ /* SPDX-License-Identifier: GPL-2.0-only */"
    row = frame([text]).select(licences.licences(F.col("text")).alias("f")).select("f.labels").first()
    assert row["labels"] == "gpl,mit"


def test_shouting_is_found_in_linear_time():
    shouting = toxicity.PATTERNS["shouting"]
    assert shouting.search("well\nnow LISTEN and STOP it!") and not shouting.search("LISTEN\nnow! ABC def!")
    start = time.perf_counter()
    assert not shouting.search("WORDS " * 200_000)  # made-up line of capitals without an exclamation mark
    assert time.perf_counter() - start < 5


def test_numerals_are_no_letters(frame):
    model = language_id.fit_languages(frame(["the old harbour"] * 3 + ["le vieux port"] * 3).withColumn(
        "lang", F.when(F.col("doc_id") < 4, "en").otherwise("fr")))
    rows = frame(["½ ² Ⅷ", None, "12!", "the old"]).select(model.column(F.col("text")).alias("f")).select("f.lang").collect()
    assert [r["lang"] for r in rows] == ["und", "und", "und", "en"]
