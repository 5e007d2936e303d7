"""String splitting, text normalization and surrogate key hashing."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"

_COMBINING_ACCENTS = range(0x0300, 0x0370)


def split_first_part(text: Column, separator: str) -> Column:
    """Return the text before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def split_second_part(text: Column, separator: str) -> Column:
    """Return the second delimited part of the text, or null if there is no separator.

    Uses a direct byte search, which is faster than the regex-based `split`.
    """
    remainder = F.substr(text, F.instr(text, separator) + len(separator))
    return F.when(text.contains(separator), split_first_part(remainder, separator))


def normalize_text(text: Column) -> Column:
    """Lowercase text, strip accents and collapse whitespace for comparison."""
    unaccented = F.translate(F.lower(text), *_build_accent_table())
    return F.trim(F.regexp_replace(unaccented, r"(?U)\s+", " "))


@cache
def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the pipe-delimited values, or null if any value is null.

    Dates are hashed as yyyy-MM-dd. Pipes inside values are not escaped, so the keys of different
    dimension members can collide.
    """
    parts = []
    for column in columns:
        parts += [F.lit(KEY_SEPARATOR), F.col(column).cast("string")]
    return F.md5(F.concat(*parts[1:]))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build the matching and replacement strings that `translate` uses to strip accents.

    Each decomposable letter maps to its base character. Combining marks come last in the matching
    string and have no replacement, so `translate` deletes them.
    """
    base_by_char = {}
    combining_marks = set(map(chr, _COMBINING_ACCENTS))
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        base, *marks = unicodedata.normalize("NFD", char)
        if char.isalpha() and base != char:
            base_by_char[char] = base
            combining_marks.update(marks)
    return "".join([*base_by_char, *sorted(combining_marks)]), "".join(
        base_by_char.values()
    )
