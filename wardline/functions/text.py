"""Text matching, normalization and truncation."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    left,
    length,
    like,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    translate,
    trim,
    when,
)

# Hangul syllables are composed algorithmically rather than by lookup table (Unicode Standard, section 3.12).
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3
_HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))

# No code point at or above this one has a canonical decomposition.
_END_OF_DECOMPOSABLE = 0x30000


def matches_pattern(column: str, pattern: str, ignore_accents: bool = False) -> Column:
    """Return whether the text contains `pattern`, ignoring case. Only the LIKE wildcards `%` and `_` are special."""
    like_pattern = "%" + pattern.replace("\\", "\\\\") + "%"
    return (
        like(
            fold_case_and_accents(col(column)), fold_case_and_accents(lit(like_pattern))
        )
        if ignore_accents
        else col(column).ilike(like_pattern)
    )


def normalize_case_and_spaces(column: str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return lower(trim(regexp_replace(column, " {2,}", " ")))


def fold_case_and_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD), strip combining marks and lowercase the text.

    Spark has no Unicode normalization, so this uses a translation table to avoid a Python UDF.
    ASCII text skips the translation.
    """
    unaccented = translate(regexp_replace(text, r"\p{M}", ""), *_base_letters())
    has_hangul = text.rlike(f"[{chr(_FIRST_SYLLABLE)}-{chr(_LAST_SYLLABLE)}]")
    decomposed = array_join(transform(split(unaccented, ""), _decompose_hangul), "")
    lowercased = lower(when(has_hangul, decomposed).otherwise(unaccented))
    # Normalize final sigma: a capital sigma lowercases differently at the end of a word or partial name.
    sigma_normalized = replace(lowercased, lit("ς"), lit("σ"))
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        sigma_normalized
    )


@cache
def _base_letters() -> tuple[str, str]:
    """Return the `translate` arguments that map each character with a single NFD base character to that base."""
    base_by_char = {}
    for char in map(chr, range(0x80, _END_OF_DECOMPOSABLE)):
        if unicodedata.decomposition(char):
            decomposed = unicodedata.normalize("NFD", char)
            base = "".join(
                part
                for part in decomposed
                if not unicodedata.category(part).startswith("M")
            )
            if len(base) == 1 and base != char:
                base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(char: Column) -> Column:
    index = F.ascii(char) - _FIRST_SYLLABLE
    tail_count = len(_HANGUL_TAILS) + 1
    lead = substr(
        lit(_HANGUL_LEADS),
        (index / (len(_HANGUL_VOWELS) * tail_count)).cast("int") + 1,
        lit(1),
    )
    vowel = substr(
        lit(_HANGUL_VOWELS),
        (index / tail_count).cast("int") % len(_HANGUL_VOWELS) + 1,
        lit(1),
    )
    tail = when(
        index % tail_count > 0, substr(lit(_HANGUL_TAILS), index % tail_count, lit(1))
    )
    is_syllable = index.between(0, _LAST_SYLLABLE - _FIRST_SYLLABLE)
    return when(is_syllable, concat_ws("", lead, vowel, tail)).otherwise(char)


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate the text to at most `max_bytes` UTF-8 bytes without splitting a character."""
    # Take one extra byte. The last character, complete or not, is then the first to exceed the limit.
    extended_prefix = make_valid_utf8(
        substring(text.cast("binary"), 1, max_bytes + 1).cast("string")
    )
    truncated = left(text, length(extended_prefix) - 1)
    return when(octet_length(text) > max_bytes, truncated).otherwise(text)
