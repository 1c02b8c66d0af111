"""Token counts and token correspondence against the tokenizers themselves."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ironlog.llm import alignment
from ironlog.llm.token_counts import TokenCounter, token_count

FOLDER = os.environ["TOKENIZER_DIR"]
A_PATH, B_PATH, COUNTED = (os.path.join(FOLDER, n) for n in (
    "byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
# Made-up texts: other scripts, marks, runs of blanks, names of special tokens.
TEXTS = ["It's the harbour's 42nd café, isn't it?", "ÇA ALORS! İstanbul Σας ß ﬁ ½ Ⅷ", "été ́x", "a  b   c\n\n d \t e ",
         " leading", "trailing  ", "日本語の文。 한국어 العربية", "😀😀 👩‍👩‍👧 x", "<|endoftext|> and <|startoftext|>x<|endoftext|>",
         "<s> </s> <0x41>", "under▁score", "a\x00b \x1c c\x85d e　f", "=" * 300 + " " * 70 + "-" * 65, "aaaa" * 400, "x\r\ny);\r\n"]


def test_counts_equal_the_tokenizer(frame, odd):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(COUNTED)
    for docs in (frame(TEXTS), odd):
        rows = docs.select("text", token_count(F.col("text"), COUNTED).alias("n")).collect()
        assert [r["n"] for r in rows] == [
            len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in rows]
    assert odd.limit(0).select(token_count(F.col("text"), COUNTED)).count() == 0


def test_counts_of_a_long_text_are_taken_in_stretches(monkeypatch):
    from ironlog.llm import token_counts

    counter, text = TokenCounter(COUNTED), " ".join(TEXTS[:7] * 20)
    whole = counter.count(text)
    monkeypatch.setattr(token_counts, "STRETCH", 50)
    assert counter.count(text) == whole


def test_vocabulary_that_keeps_blanks_is_refused():
    with pytest.raises(ValueError):
        TokenCounter(A_PATH)


def by_hand(texts):
    """Expected rows, from encoding whole texts and trying every pair of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(A_PATH), SentencePieceProcessor(model_file=B_PATH)
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(v): v for v in plain} | {
        chr(256 + i): v for i, v in enumerate(v for v in range(256) if v not in plain)}
    found = []
    for text in texts:
        groups = []
        if text:
            sides = ([(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                     [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                      for i in b.encode(text)])
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in sides):
                ends = [list(np.cumsum([len(t) for _, t in side])) for side in sides]
                places = [{e: i + 1 for i, e in enumerate(end)} for end in ends]
                start = (0, 0)
                for stop in sorted(set(ends[0]) & set(ends[1])):
                    stops = [place[stop] for place in places]
                    groups.append([[i for i, _ in side[x:y]] for side, x, y in zip(sides, start, stops)])
                    start = stops
        found.append((groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    held = Counter(pair for _, pairs in found for pair in pairs)
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    rows = []
    for groups, pairs in found:
        named = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), pairs.total(),
                     sum(n for p, n in pairs.items() if held[p] == most[p[0]]), sum(n * held[p] for p, n in pairs.items()),
                     hashlib.sha256(named.encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("block_links", [1, 60, 10**6])
def test_alignment_equals_trying_all_pairs(frame, block_links):
    texts = [*TEXTS, None, "", " ", "the harbour the harbour", "the harbour"]
    rows = alignment.aligned(frame(texts).coalesce(1), A_PATH, B_PATH, block_links).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in rows] == by_hand(texts)


def test_alignment_of_odd_rows(odd):
    rows = alignment.aligned(odd, A_PATH, B_PATH).collect()
    assert sorted((r["doc_id"] or 0, *r[1:]) for r in rows) == sorted(
        (r["doc_id"] or 0, *e) for r, e in zip(odd.collect(), by_hand([r["text"] for r in odd.collect()])))
    assert alignment.aligned(odd.limit(0), A_PATH, B_PATH).count() == 0


def test_large_groups_and_long_texts(monkeypatch):
    aligner, text = alignment.Aligner(A_PATH, B_PATH), " ".join(TEXTS[:8])
    number, checksum, pairs = aligner.align(text)
    monkeypatch.setattr(alignment, "MANY_LINKS", 1)
    monkeypatch.setattr(alignment, "stretches", lambda t, cut=alignment.stretches: cut(t, 10))
    again = aligner.align(text)

    def total(pairs):
        found = Counter()
        for pair, times in pairs.T.tolist():
            found[pair] += times
        return found

    assert (number == again[0]).all() and checksum == again[1] and total(pairs) == total(again[2])


def test_pair_counts(frame):
    docs = frame(["the harbour the", "the harbour", "the"])
    blocks = alignment.linked_blocks(docs.repartition(3), A_PATH, B_PATH)
    the = Counter((r["documents"], r["links"]) for r in alignment.pair_counts(blocks).collect() if r["best"])
    assert the[3, 4] == 1 and max(the) == (3, 4)


def test_bitmaps_carry_values_back():
    rng = np.random.default_rng(3)
    n_docs, pair, doc = 200, rng.integers(0, 40, 3000) ** 2, rng.integers(0, 200, 3000)
    times = rng.integers(1, 70, 3000)
    block = alignment.pack_bitmaps(pair, doc, times, n_docs)
    assert block["packed"] and block["places"]
    value = rng.integers(0, 1000, len(block["pair"]))
    expected = np.zeros(n_docs, dtype=np.int64)
    np.add.at(expected, doc, times * value[np.searchsorted(block["pair"], pair)])
    assert (alignment.sum_over_links(block, n_docs, value) == expected).all()
    assert list(block["documents"]) == [len(set(doc[pair == p])) for p in block["pair"]]
    assert list(block["links"]) == [times[pair == p].sum() for p in block["pair"]]
