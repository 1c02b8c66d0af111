"""Text expressions: Unicode stripping, title-casing and athlete-name normalisation.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; only accent folding needs Python (Spark has no Unicode
normalisation function) and it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space follows Python's str.isspace, built from Python's own Unicode
# tables on first use (see _space_class).
# Runs of cased characters (Unicode "Cased": lowercase, uppercase or titlecase,
# which also covers letters such as 'ª' and circled letters) and runs of anything else.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
_CASED_RUNS = rf"([{_CASED}]+|[^{_CASED}]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@functools.lru_cache(maxsize=1)
def _space_chars() -> str:
    """Every character Python treats as white space: tabs, the Unicode spaces,
    and the ASCII separator controls that Java's white-space class omits."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def _space_class() -> str:
    """The same characters as a regex class."""
    return "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in _space_chars()) + "]"


def strip_unicode(c) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip`` does
    (``trim`` leaves tabs); ``btrim`` does it without a regex."""
    return F.btrim(_col(c), F.lit(_space_chars()))


def title_case(c) -> Column:
    """Title-case text: a cased letter is upper-cased when it starts the text or
    follows a character that is not a cased letter, and lower-cased otherwise.

    So ``o'neil`` becomes ``O'Neil`` and ``single-ply`` becomes ``Single-Ply``,
    which ``initcap`` (words split on spaces only) does not do.  A letter whose
    titlecase differs from its uppercase takes the titlecase (``ß`` -> ``Ss``).
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_CASED_RUNS), 1)
    # The special letters as one string and their titlecases as one array, so
    # the lookup is two literals rather than a large map expression.
    specials = _special_titlecase()
    letters = F.lit("".join(specials))
    titles = F.split(F.lit("\u0000".join(specials.values())), "\u0000")

    def capitalise(r):
        first = F.substring(r, 1, 1)
        pos = F.instr(letters, first)
        # Only non-ASCII letters can have a titlecase of their own.
        special = F.when((F.ascii(first) >= 128) & (pos > 0), F.element_at(titles, pos))
        return F.concat(F.coalesce(special, F.upper(first)),
                        F.lower(F.substring(r, 2, 1 << 30)))

    return F.when(_col(c).isNotNull(), F.array_join(F.transform(runs, capitalise), ""))


@functools.lru_cache(maxsize=1)
def _special_titlecase() -> dict[str, str]:
    """Characters whose titlecase differs from their uppercase ('ß' -> 'Ss',
    'ǆ' -> 'ǅ', ligatures, Greek letters with iota, Georgian), derived once from
    Python's own Unicode tables."""
    out = {}
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if ch.title() != ch.upper():
            out[ch] = ch.title()
    return out


def collapse_spaces(c) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(_col(c), f"{_space_class()}+", " ")


def normalize_name(c) -> Column:
    """The athlete key: strip, title-case, collapse white space, then delete
    symbols.  Deleting last means ``a & b`` keeps two spaces.  Null stays null."""
    junk = r"[^\p{L}\p{N}_'\-" + _space_class()[1:]
    return F.regexp_replace(collapse_spaces(title_case(strip_unicode(c))), junk, "")


@F.pandas_udf(StringType())
def _nfd(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFD", v) if isinstance(v, str) else v)


def fold_accents(c) -> Column:
    """Canonically decompose (NFD) and drop non-spacing marks: ``José`` gives
    ``Jose`` while ``Øyvind`` (no decomposition) is unchanged.  The result stays
    decomposed.  Only the decomposition runs in Python."""
    return F.regexp_replace(_nfd(_col(c)), r"\p{Mn}", "")
