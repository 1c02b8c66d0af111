"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

import pytest

from ironlog.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and len(b) - len(a) < 2 and any(
        a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def by_hand(texts):
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = Counter(r.translate(small) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in runs.items() if len(w) >= 6 and k >= 5}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 5 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("shard_words", [7, 20_000])  # halves of many words dealt to squares, or one shard
def test_variants_equal_comparing_all_words(frame, shard_words):
    rng = random.Random(8)
    words = ["harbour", "Éclairé", "aaaaaaa", "running", "abcabc"]
    for _ in range(120):
        word = list(rng.choice(words))
        at = rng.randrange(len(word) + 1)
        word[at:at + rng.randrange(2)] = rng.choice(["", "a", "é", "z", "Q"])
        words.append("".join(word))
    words += ["running", "runnings", "runningsz"]
    times = {w: rng.choice([5, 26, 140, 800]) for w in words} | {"runnings": 100, "runningsz": 10, "running": 900}
    texts = [rng.choice(["; ", "9"]).join([w] * n) for w, n in times.items()]
    expected = by_hand(texts)
    assert len(expected) > 60 and any(r[1] != r[2] and r[1] for r in expected)
    assert {tuple(r) for r in spelling.variants(frame(texts), shard_words=shard_words).collect()} == expected


def test_odd_texts(frame, odd):
    assert {tuple(r) for r in spelling.variants(odd).collect()} == by_hand([r["text"] for r in odd.collect()])
    assert spelling.variants(odd.limit(0)).count() == 0
    long = "ab" * 3000
    assert {r["word"]: r["form"] for r in spelling.variants(frame([f"{long} " * 30, f"{long}c " * 5])).collect()} == {
        long: None, long + "c": long}
