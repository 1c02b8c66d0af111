"""Token ids against the tokenizer itself; packing and the token store by round trip."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ironlog.llm import packing, token_store
from ironlog.llm.inputs import tokenizer_path, written
from ironlog.llm.tokens import WordTokenizer

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain(name, names_are_text=False):
    found = Tokenizer.from_file(tokenizer_path(name))
    found.encode_special_tokens = names_are_text
    return lambda text: np.array(found.encode(text or "", add_special_tokens=False).ids, dtype="<u4")


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_whole_texts(name):
    rng = random.Random(7)
    pieces = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "'s", "'", "don't", "é", "é", "Ünïcode", "д", "汉字",
              "I'M", "12", "3", "...", "!?", "a", "Word", "<|endoftext|>", "🙂", "x​", "ǅ", "İ", "_", "`", "§", "²"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(3000)]
    for as_text in (False, True):
        encode = plain(name, as_text)
        for text, code in zip(texts, WordTokenizer(tokenizer_path(name), as_text).encode(texts)):
            assert code == encode(text).tobytes(), repr(text)


def test_best_fit_keeps_all_limits():
    length = np.random.default_rng(8).integers(1, 101, size=500)
    for limits in ((100, 100, 10_000), (100, 3, 10_000), (100, 100, 10_000 // 2 + 5_000)):
        sequence, offset = packing.best_fit(length, *limits)
        for s in np.unique(sequence):
            rows = np.flatnonzero(sequence == s)
            rows = rows[np.argsort(offset[rows])]
            assert (offset[rows] == np.r_[0, np.cumsum(length[rows])[:-1]]).all()
            assert length[rows].sum() <= limits[0] and len(rows) <= limits[1]
            assert (length[rows] ** 2).sum() <= limits[2]
    room = []  # plain best fit by tokens, one piece at a time
    for size in sorted(length.tolist(), reverse=True):
        fits = [i for i, left in enumerate(room) if left >= size]
        if fits:
            room[min(fits, key=room.__getitem__)] -= size
        else:
            room.append(100 - size)
    assert len(np.unique(packing.best_fit(length, 100, 100, 10_000)[0])) == len(room)


def test_packed_pieces_give_the_documents_back(odd):
    encode = plain(FILES[0])
    pieces = written(packing.pieces(odd, tokenizer_path(FILES[0]), capacity=64), "pieces")
    rows = packing.pack(pieces, capacity=64).toPandas()
    for doc_id, text in {r["doc_id"]: r["text"] for r in odd.where("doc_id <> 4").collect()}.items():
        own = rows[rows["doc_id"] == doc_id].sort_values("piece")
        assert b"".join(own["ids"]) == encode(text).tobytes() + b"\0\0\0\0"
        assert (own["length"].iloc[1:] == 64).all() and own["start"].iloc[0] == 0
    assert rows.groupby("sequence_id")["length"].sum().max() <= 64
    assert packing.pack(written(pieces.limit(0), "none")).count() == 0


def test_grammar_round_trip():
    rng = np.random.default_rng(9)
    phrases = [rng.integers(3, 50, size=8) for _ in range(5)]
    ids = np.concatenate([np.r_[phrases[i], 2] for i in rng.integers(0, 5, size=400)] + [np.full(99, 7)])
    first, rules, symbols = token_store.compress(ids.astype("<u4"), 2)
    assert len(symbols) < len(ids) / 4
    assert (token_store.expand(symbols, first, rules) == ids).all()
    row = {"symbols": symbols, "spans": token_store.spans(first, rules), "left": rules[:, 0],
           "right": rules[:, 1], "first_rule": first, "n_tokens": len(ids)}
    for a, b in ((0, 1), (5, 700), (3500, len(ids)), (9, 9)):
        assert (token_store.token_ids(row, a, b) == ids[a:b]).all()


def test_store_gives_the_documents_back(odd):
    encode = plain(FILES[1])
    for block in (50, 1_000_000):
        store = written(token_store.encode(odd, tokenizer_path(FILES[1]), block_tokens=block), "store")
        found = {r["doc_id"]: r for r in token_store.documents(store).where("doc_id <> 4").collect()}
        start = len(encode("word")) + 1  # the row without an id comes first
        for row in odd.where("doc_id is not null").orderBy("doc_id").collect():
            ids = np.r_[encode(row["text"]), np.array([2], dtype="<u4")].astype("<u4")
            if row["doc_id"] != 4:
                got = found[row["doc_id"]]
                assert (got["start"], got["n_tokens"], got["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)
    none = written(token_store.encode(odd.limit(0), tokenizer_path(FILES[1])), "none")
    assert token_store.documents(none).count() == 0
