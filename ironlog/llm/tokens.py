"""Token ids of whole texts, encoded once per distinct word and worker process.

A byte-pair tokenizer cuts a text into words before it merges anything, so the ids of
a text are the ids of its words in a row.  Encoding each distinct word once and joining
the results costs a fraction of encoding running text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import cache

# Letters of Latin scripts (İ is left out: its small letter ends in a mark), and ASCII symbols
# without the apostrophe, which may begin a contraction.  Between the two, and beside digits
# and white space, a word always ends.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
SYMBOLS = r"!-&(-/:-@\[-`{-~"
# White space as Unicode defines it; Python's own class has four control characters more.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Tokenizers that keep white space attach one blank to the word after it.
KEEPS_SPACE = re.compile(
    rf" ?[{LATIN}]+(?=[ \t-\r0-9{SYMBOLS}]|\Z)| ?[{SYMBOLS}]+(?=[ \t-\r0-9{LATIN}]|\Z)"
    rf"| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
# Tokenizers that drop white space and case.
DROPS_SPACE = re.compile(
    rf"[{LATIN}]+(?=[ \t-\r0-9{SYMBOLS}]|\Z)|[{SYMBOLS}]+(?=[ \t-\r0-9{LATIN}]|\Z)|[^ \t-\r]+")
WHOLE = re.compile(r"(?s).+")
# Distinct words remembered per worker process (about 250 MB); beyond it, memory is emptied
# and words are encoded anew.
REMEMBERED = 700_000


# Words of letters alone need no cutting and go straight to the merges.
LETTERS = re.compile(f" ?[{LATIN}]+")


def byte_letters() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters
    from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + i for i, b in enumerate(others)}


def special_names(settings: dict) -> re.Pattern | None:
    """Finds the names of a vocabulary's special tokens, the longest first."""
    names = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
    return re.compile("|".join(map(re.escape, names))) if names else None


class Codes(dict):
    """Ids of words as bytes, encoded when first asked for."""

    def __init__(self, tokenizer, merges_letters: bool):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.merges_letters, self.letters = merges_letters, byte_letters()

    def __missing__(self, word: str) -> bytes:
        if self.merges_letters and LETTERS.fullmatch(word) and (word.isascii() or word.islower()):
            spelled = word.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        code = self[word] = array("I", ids).tobytes()
        return code


class Chunks(dict):
    """Ids of what stands between blanks, put together from its words when first asked for."""

    def __init__(self, words: re.Pattern, codes: Codes):
        super().__init__()
        self.words, self.codes = words, codes

    def __missing__(self, chunk: bytes) -> bytes:
        code = self[chunk] = b"".join(map(self.codes.__getitem__, self.words.findall(chunk.decode())))
        return code


class WordTokenizer:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library.

    The ids equal those of encoding each text whole, without adding special tokens.  Their
    names in a text stand for them, unless ``names_are_text``."""

    def __init__(self, path: str, names_are_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        settings = json.loads(self.tokenizer.to_str())
        self.names = None if names_are_text else special_names(settings)
        before = settings["pre_tokenizer"] or {}
        kind = (before.get("type"), settings["normalizer"] is None)
        self.folds_case = "Lowercase" in json.dumps(settings["normalizer"])
        if kind == ("ByteLevel", True) and before["use_regex"] and not before["add_prefix_space"]:
            self.words = KEEPS_SPACE
        elif "Removed" in json.dumps(before) and self.folds_case:
            self.words = DROPS_SPACE
        else:
            self.words, self.folds_case = WHOLE, False
        self.known = Codes(self.tokenizer, self.words is not WHOLE)
        self.chunks = Chunks(self.words, self.known)

    def _plain(self, text: str) -> bytes:
        if self.folds_case:  # capitals outside ASCII are left to the tokenizer
            return b"".join(map(self.chunks.__getitem__, text.encode("utf-8", "replace").lower().split()))
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def _with_names(self, text: str) -> bytes:
        """Ids of a text that names special tokens."""
        code, start = [], 0
        for name in self.names.finditer(text):
            own = array("I", [self.tokenizer.token_to_id(name[0])]).tobytes()
            code += self._plain(text[start:name.start()]), own
            start = name.end()
        return b"".join([*code, self._plain(text[start:])])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        for memory in (self.known, self.chunks):
            if len(memory) > REMEMBERED:
                memory.clear()
        named = self.names.search if self.names else lambda _: None
        return [self._with_names(t) if named(t) else self._plain(t) for t in texts]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, kept with its words from task to task."""
    return WordTokenizer(path)


def batches_of(values: list, size: int = 200) -> Iterable[list]:
    """``values`` in short runs, so that few texts are held as words at once."""
    return (values[i:i + size] for i in range(0, len(values), size))
