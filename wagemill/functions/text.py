"""Whitespace trimming, case normalization and missing-value handling."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    find_in_set,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# All 29 whitespace characters, as a string and as a regex character class. `F.trim` removes only ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Sentinel strings that represent a missing value in raw data when they match the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps lowercase accented Latin letters to their unaccented equivalents.
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]) != letter
}
_ASCII_TITLE_CASE = r"^(?:[A-Z][a-z]*+(?![A-Z])|[ -@]++)*+\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_missing(text: Column) -> Column:
    """Return whether a raw field is null or exactly matches a missing-value marker."""
    return text.isNull() | (find_in_set(text, lit(",".join(MISSING_MARKERS))) > 0)


def null_if_missing(text: Column) -> Column:
    return when(~is_missing(text), text)


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters: `O'BRIEN,MARY-ANN` gives `O'Brien,Mary-Ann`.

    `initcap` starts a word only after a space, so each run borrows a space for the call. Most text
    is already in title case and skips that work.
    """
    spaced = regexp_replace(text, r"\p{LC}++", " $0")
    title_cased = regexp_replace(initcap(spaced), r" (?=\p{LC})", "")
    return when(text.rlike(_ASCII_TITLE_CASE), text).otherwise(title_cased)


def normalize_for_matching(text: Column) -> Column:
    """Normalize text for person matching: lowercase it, strip accents and collapse repeated spaces."""
    normalized = regexp_replace(lower(text), r"\p{M}+|(?<= ) +", "")
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii & ~text.contains("  "), lower(text)).otherwise(
        translate(
            normalized,
            "".join(_ACCENT_FOLDING_MAP),
            "".join(_ACCENT_FOLDING_MAP.values()),
        )
    )
