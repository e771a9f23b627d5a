"""Text normalization for loading spreadsheet values into the warehouse.

==========  ===========================================================================
tidy        collapse and trim whitespace; blank text becomes null
clean       tidy and strip an integer's trailing ``.0``; placeholders become null
fold        strip accents from Latin letters; other scripts are unchanged
label       clean, fold and title-case; used to store names
match_form  tidy, fold and lowercase; used to compare names
spelling    ``match_form`` of the cleaned cell; used as the lookup key
==========  ===========================================================================
"""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    rlike,
    translate,
    trim,
    when,
)

# Unicode horizontal and vertical whitespace, as a regex and as literal characters.
WHITE_SPACE = r"[\h\v]"
WHITE_SPACE_CHARACTERS = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)
_NON_WHITE_SPACE = r"[^\h\v]"

# Missing-value placeholders found in spreadsheets; matched case-insensitively.
PLACEHOLDERS = (
    "#N/A",
    "N/A",
    "NA",
    "-",
    "$-",
    "#DIV/0!",
    "FALSE",
    "NULL",
    "None",
    "NaN",
)

_ACCENTED_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))
# Characters that have an ASCII equivalent but no canonical decomposition.
_ASCII_REPLACEMENTS = {
    "Đ": "D",
    "đ": "d",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
}

# Sentinel (a Unicode noncharacter plus a space) that never occurs in text and makes ``initcap`` start a new word.
_WORD_BREAK = "\ufdd0 "
# Matches words of one uppercase Latin letter followed by lowercase letters, delimited by non-letter ASCII characters.
_CAPITAL = r"[\p{Lu}&&[\x00-\u01BF\u1E00-\u1EFF]]"
_IN_TITLE_CASE = (
    rf"^(?:[\x00-\x40\x5B-\x60\x7B-\x7F]|{_CAPITAL}\p{{Ll}}*+(?!\p{{L}}))*+\z"
)


def _build_folding_table() -> dict[str, str]:
    bases = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for block in _ACCENTED_BLOCKS
        for code in block
    }
    return {
        letter: base for letter, base in bases.items() if base.isascii()
    } | _ASCII_REPLACEMENTS


_FOLDING_TABLE = _build_folding_table()


def _collapse_white_space(text: Column | str) -> Column:
    """Collapse and trim whitespace. The regex skips single plain spaces, so normalized text is only scanned."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}(?:{WHITE_SPACE}+|(?<! ))", " "))


def tidy(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim. Blank text becomes null."""
    return when(rlike(text, lit(_NON_WHITE_SPACE)), _collapse_white_space(text))


def _build_placeholder_pattern(keep_zero: bool) -> str:
    placeholders = "|".join(
        [*map(re.escape, PLACEHOLDERS), *([] if keep_zero else [r"0(?:\.0)?"])]
    )
    return f"(?i:{placeholders})"


def has_value(cell: Column | str, keep_zero: bool = False) -> Column:
    """Return whether the cell is neither blank nor a placeholder, or null if the cell is null.

    Surveyors enter 0 for "unknown", so zero is also a placeholder unless ``keep_zero`` is set.
    """
    return rlike(
        cell,
        lit(
            rf"^{WHITE_SPACE}*(?={_NON_WHITE_SPACE})(?!{_build_placeholder_pattern(keep_zero)}{WHITE_SPACE}*\z)"
        ),
    )


def clean(cell: Column | str, keep_zero: bool = False) -> Column:
    """Normalize whitespace and strip the ``.0`` spreadsheets add to integers. Blanks and placeholders become null."""
    cell = col(cell) if isinstance(cell, str) else cell
    # Fast path: most cells are already clean. Words of six or more letters cannot be placeholders, so skip that check.
    value_guard = rf"(?>(?=\p{{L}}.{{5}})|(?!(?:{_build_placeholder_pattern(keep_zero)}|[+-]?[0-9]++\.0)\z))"
    is_clean = rlike(
        cell, lit(rf"^{value_guard}{_NON_WHITE_SPACE}++(?: {_NON_WHITE_SPACE}++)*+\z")
    )
    normalized = regexp_replace(
        _collapse_white_space(cell), r"^([+-]?[0-9]+)\.0\z", "$1"
    )
    return when(is_clean, cell).when(has_value(cell, keep_zero), normalized)


def fold(text: Column | str) -> Column:
    """Strip composed and decomposed accents and normalize quotes and dashes: ``Đà Nẵng`` gives ``Da Nang``."""
    return translate(
        text,
        "".join(_FOLDING_TABLE) + _COMBINING_MARKS,
        "".join(_FOLDING_TABLE.values()),
    )


def is_ascii(text: Column | str) -> Column:
    """Return whether the text contains only single-byte (ASCII) characters."""
    return octet_length(text) == length(text)


def _fold_unless_ascii(normalized: Column, text: Column | str) -> Column:
    """Apply ``fold`` to ``normalized``, skipping the per-character lookup if the original ``text`` is ASCII."""
    return when(is_ascii(text), normalized).otherwise(fold(normalized))


def title_case(text: Column | str) -> Column:
    """Capitalize every letter that does not follow a cased letter: ``o'neil 2b`` gives ``O'Neil 2B``."""
    with_word_breaks = regexp_replace(text, r"[^\p{LC} ](?=\p{LC})", f"$0{_WORD_BREAK}")
    return replace(initcap(with_word_breaks), lit(_WORD_BREAK))


def _title_case_if_needed(normalized: Column, text: Column | str) -> Column:
    """Apply ``title_case`` to the cleaned or folded value, unless the original ``text`` is already in title case."""
    return when(rlike(text, lit(_IN_TITLE_CASE)), normalized).otherwise(
        title_case(normalized)
    )


def label(cell: Column | str, keep_zero: bool = False) -> Column:
    """Normalize a name for storage by cleaning, accent-folding and title-casing it."""
    return _title_case_if_needed(_fold_unless_ascii(clean(cell, keep_zero), cell), cell)


def accented_label(cell: Column | str) -> Column:
    """Clean and title-case the cell, preserving accents."""
    return _title_case_if_needed(clean(cell), cell)


def address(cell: Column | str) -> Column:
    """Clean and accent-fold a URL, image path or email address, preserving case so that it stays valid."""
    return fold(clean(cell))


def match_form(text: Column | str) -> Column:
    """Normalize case, accents and whitespace for comparison."""
    return lower(_fold_unless_ascii(tidy(text), text))


def spelling(cell: Column | str, keep_zero: bool = False) -> Column:
    """Build a lookup key by cleaning, accent-folding and lowercasing the cell."""
    return lower(_fold_unless_ascii(clean(cell, keep_zero), cell))
