"""Case- and accent-insensitive text comparison, kept inside the JVM.

The practice database compares names and enumerated values ignoring case and
accents (``É`` equals ``e``) but not blanks. ``fold`` maps a string column to
a comparison key with two built-in expressions, ``lower`` and ``translate``,
so the work stays in whole-stage code generation; no Python UDF is involved.
The translation table is derived from Unicode canonical decomposition: every
Latin or Greek letter whose decomposition is a plain letter followed by combining
marks maps to that letter, and the Greek final sigma to the usual one.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges scanned for accented letters: Latin-1 Supplement, Latin
# Extended-A and -B, Greek, Latin Extended Additional, and Greek Extended.
_ACCENTED_RANGES = ((0x00C0, 0x024F), (0x0370, 0x03FF), (0x1E00, 0x1EFF), (0x1F00, 0x1FFF))


#: Accents that are characters of their own, written behind a letter.
COMBINING = "".join(map(chr, range(0x300, 0x370)))


def _base_letter(ch: str) -> str | None:
    if ch == "ς":
        return "σ"
    decomposed = unicodedata.normalize("NFD", ch)
    if len(decomposed) < 2:
        return None
    base, marks = decomposed[0], decomposed[1:]
    plain = base.isascii() or "Α" <= base <= "ω"
    if plain and base.isalpha() and all(unicodedata.combining(m) for m in marks):
        return base.lower()
    return None


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str]:
    """Accented letters and their base letters for ``translate``.

    Combining accents follow the letters; they have no counterpart, so
    ``translate`` removes them.
    """
    src, dst = [], []
    for lo, hi in _ACCENTED_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            base = _base_letter(ch)
            if base is not None:
                src.append(ch)
                dst.append(base)
    return "".join(src) + COMBINING, "".join(dst)


def fold(c: Column | str) -> Column:
    """Comparison key of a string column: lower case, accents removed, blanks kept."""
    col = F.col(c) if isinstance(c, str) else c
    src, dst = accent_table()
    return F.translate(F.lower(col), src, dst)


def fold_text(s: str) -> str:
    """The same key for a Python string (a parameter, never table data)."""
    out = []
    for ch in s.lower():
        if ch in COMBINING:
            continue
        base = _base_letter(ch)
        out.append(base if base is not None else ch)
    return "".join(out)


def folded_equals(c: Column | str, value: str) -> Column:
    return fold(c) == F.lit(fold_text(value))


def folded_in(c: Column | str, values: tuple[str, ...] | list[str]) -> Column:
    return fold(c).isin([fold_text(v) for v in values])


def contains_pattern(term: str) -> str | None:
    """LIKE pattern (escape ``\\``) for 'contains term' on folded text.

    The term is trimmed; a blank term matches nothing (``None``). Inside the
    term ``%`` and ``_`` are wildcards and a backslash makes the next character
    literal; a trailing backslash stands for itself.
    """
    t = fold_text(term.strip())
    if not t:
        return None
    out = []
    i = 0
    while i < len(t):
        ch = t[i]
        if ch == "\\":
            if i + 1 < len(t):
                nxt = t[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def folded_contains(c: Column | str, term: str) -> Column:
    """True where the folded column contains the folded term (wildcards honoured)."""
    pattern = contains_pattern(term)
    if pattern is None:
        return F.lit(False)
    return fold(c).like(pattern)


def min_spelling(c: Column | str) -> Column:
    """Smallest spelling in a group by binary order (for folded groupings)."""
    return F.min(F.col(c) if isinstance(c, str) else c)
