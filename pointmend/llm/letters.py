"""The letters and digits of texts by Unicode rules, each with its place in the text.

Case is folded, and composed and decomposed characters become the same bytes.
Punctuation, spaces, symbols and invisible characters are left out. Every
character that occurs is folded once, then all texts are put together from the
results in a few vector steps.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

LAST_CODE = 0x10FFFF


@dataclass
class Letters:
    """Folded UTF-8 bytes of texts in a row, each text's bounds in them, and where in its text each byte's character begins and ends."""

    data: np.ndarray
    bounds: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def folded(text: str) -> bytes:
    """The letters, digits and accents of a text without case, composed where Unicode can."""
    same = unicodedata.normalize("NFC", unicodedata.normalize("NFD", text).casefold().replace("ς", "σ"))
    return "".join(c for c in same if c.isalnum() or _is_accent(c)).encode()


def _is_accent(c: str) -> bool:
    return unicodedata.category(c)[0] == "M" and "VARIATION SELECTOR" not in unicodedata.name(c, "")


def _joins(c: str) -> bool:
    """Whether a character can become one with the character before it."""
    return unicodedata.category(c)[0] == "M" or "ᅠ" <= c <= "ᇿ"


def _codes(raw: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters that start at ``first``; broken ones give some code point."""
    codes = raw[first].astype(np.int32)
    wide = np.flatnonzero(codes >= 0xC0)
    lead = codes[wide]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x7F >> size)
    for k in (1, 2, 3):
        more = size > k
        value[more] = value[more] << 6 | raw[np.minimum(first[wide[more]] + k, len(raw) - 1)] & 0x3F
    codes[wide] = np.minimum(value, LAST_CODE)
    return codes


def letters(raw: np.ndarray, bounds: np.ndarray) -> Letters:
    """The letters and digits of the texts whose UTF-8 bytes stand in a row in ``raw``, cut at ``bounds``."""
    first = np.flatnonzero((raw & 0xC0) != 0x80)
    codes = _codes(raw, first)
    text_start = np.searchsorted(first, bounds)
    end = np.append(first[1:], len(raw))[: len(first)]

    seen = np.zeros(LAST_CODE + 1, bool)
    seen[codes] = True
    symbols = np.flatnonzero(seen)
    forms = [folded(chr(c)) for c in symbols.tolist()]
    slot = np.zeros(LAST_CODE + 1, np.int32)
    slot[symbols] = np.arange(len(symbols))
    form = slot[codes]

    joins = np.array([_joins(chr(c)) for c in symbols.tolist()], bool)[form]
    if joins.any():
        joins[text_start[text_start < len(first)]] = False
        edge = np.diff(joins.astype(np.int8), prepend=0, append=0)
        empty, known = len(forms), {}
        forms.append(b"")
        for a, b in zip((np.flatnonzero(edge == 1) - 1).tolist(), np.flatnonzero(edge == -1).tolist()):
            key = codes[a:b].tobytes()
            if key not in known:
                known[key] = len(forms)
                forms.append(folded("".join(map(chr, codes[a:b].tolist()))))
            form[a], end[a] = known[key], end[b - 1]
        form[joins] = empty

    sizes = np.array([len(f) for f in forms], np.int64)
    pool = np.frombuffer(b"".join(forms), np.uint8)
    count = sizes[form]
    total = np.concatenate([[0], np.cumsum(count)])
    of_char = np.repeat(np.arange(len(form)), count)
    source = (np.cumsum(sizes) - sizes)[form] - total[:-1]
    data = pool[source[of_char] + np.arange(len(of_char))]
    new = total[text_start]
    shift = np.repeat(bounds[:-1], np.diff(new))
    return Letters(data, new, first[of_char] - shift, end[of_char] - shift)
