"""Words of a text for matching: runs of letters and digits, ASCII capitals made small."""

from __future__ import annotations

# ASCII capitals become small letters; other ASCII characters than letters and digits, blanks.
_WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128
                    else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8.  Characters outside ASCII count as letters."""
    return (text or "").encode("utf-8", "replace").translate(_WORDS_ONLY).split()
