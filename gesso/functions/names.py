"""Case- and accent-insensitive name matching and sorting.

Names are matched on a folded string key rather than a collation because Spark can hash plain strings,
whereas joins and aggregations on collated columns fall back to sort-based execution.
"""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat_ws,
    isnotnull,
    regexp_replace,
    translate,
    trim,
    when,
)

from gesso.functions.literals import sql_string

NAME_COLLATION = "UNICODE_CI_AI"

# The Unicode blocks of combining diacritical marks, as inclusive ranges of code points.
_ACCENT_BLOCKS = (
    (0x0300, 0x036F),
    (0x1AB0, 0x1ACE),
    (0x1DC0, 0x1DFF),
    (0x20D0, 0x20F0),
    (0xFE20, 0xFE2F),
)
_ACCENTS = "".join(
    chr(code_point)
    for first, last in _ACCENT_BLOCKS
    for code_point in range(first, last + 1)
)
_DROP_ACCENTS = str.maketrans("", "", _ACCENTS)
_MAX_CASED_CODE_POINT = 0x1E943


def _fold_letter(letter: str) -> str:
    return (
        unicodedata.normalize("NFD", letter.lower())
        .translate(_DROP_ACCENTS)
        .replace("ς", "σ")
    )


@cache
def _build_folding_table() -> tuple[str, str]:
    """Build the source and target strings that map cased letters to their unaccented lowercase forms."""
    cased_letters = (
        c
        for c in map(chr, range(_MAX_CASED_CODE_POINT + 1))
        if c.islower() or c.istitle()
    )
    mapping = {
        letter: folded
        for letter in cased_letters
        if (folded := _fold_letter(letter)) not in (letter, "")
    }
    return "".join(mapping), "".join(mapping.values())


def fold_name(name: str) -> str:
    """Compute the `name_key` of a Python string."""
    return name.translate(str.maketrans(*_build_folding_table(), _ACCENTS))


def fold_column(col: Column | str) -> Column:
    """Lowercase the column and strip precomposed and combining accents, preserving spaces and punctuation."""
    source_chars, target_chars = _build_folding_table()
    # `translate` deletes characters that have no replacement, which removes the combining accents.
    return translate(col, source_chars + _ACCENTS, target_chars)


def fold_sql(expr: str) -> str:
    """Build the SQL equivalent of `fold_column` for use in views."""
    source_chars, target_chars = _build_folding_table()
    return f"translate({expr}, {sql_string(source_chars + _ACCENTS)}, {sql_string(target_chars)})"


def name_key(name: Column | str) -> Column:
    """Return the case- and accent-folded name for use as a join or grouping key.

    Nulls are handled separately so that a join's null check does not fold every name a second time.
    """
    return when(isnotnull(name), fold_column(concat_ws("", name)))


def name_sort_key(name: Column | str) -> Column:
    """Return a sort key for Unicode dictionary order, ignoring case and accents."""
    return collate(name, NAME_COLLATION)


def clean_name(key: Column | str) -> Column:
    """Normalize a person's name key by reordering 'last, first' to 'first last' and removing extra spaces."""
    reordered = regexp_replace(key, r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    return trim(regexp_replace(reordered, " {2,}", " "))
