"""Title, genre and number parsing as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions.  (?d) limits line terminators to "\n", so "$" also
# matches just before one final line feed and nowhere else; \p{IsWhite_Space}
# is the Unicode White_Space property.
YEAR_SUFFIX = r"(?d)\(([0-9]{4})\)$"
YEAR_SUFFIX_WITH_SPACE = r"(?d)\p{IsWhite_Space}*\([0-9]{4}\)$"
EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
PIPE = r"\|"
SIGNED_INTEGER = r"^\p{IsWhite_Space}*([+-]?[0-9]+)\p{IsWhite_Space}*$"
NUMERIC_PREFIX = r"^[ \t\n\x0B\f\r]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

# The genre token that means "no genre at all".
NO_GENRES = "(no genres listed)"


def strip_edges(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def release_year(title: Column) -> Column:
    """Four digits in parentheses that end the raw title, else NULL.

    Nothing is trimmed first, so a title ending in a space, tab or carriage
    return has no year; one final line feed may follow the parentheses.
    """
    digits = F.regexp_extract(title, YEAR_SUFFIX, 1)
    return F.when(digits != "", digits.cast("int"))


def clean_title(title: Column) -> Column:
    """Title without its ``(YYYY)`` suffix and the white space before it, stripped."""
    return strip_edges(F.regexp_replace(title, YEAR_SUFFIX_WITH_SPACE, ""))


def decade(year: Column) -> Column:
    """Year floored to a multiple of ten; NULL stays NULL."""
    return year - F.pmod(year, F.lit(10))


def genre_token_array(genres: Column) -> Column:
    """Pipe-separated genres as an array of stripped tokens.

    Empty pieces and the "no genres" marker are dropped; order, case and
    repeats are kept.  NULL or empty text gives an empty array.
    """
    pieces = F.split(F.coalesce(genres, F.lit("")), PIPE, -1)
    stripped = F.transform(pieces, strip_edges)
    return F.filter(stripped, lambda g: (g != "") & (g != NO_GENRES))


def box_office_amount(text: Column) -> Column:
    """Money text such as ``$1,234,567`` as a 64-bit integer.

    The text must start with ``$``; every ``$`` and ``,`` is removed and the rest
    must be an integer with an optional sign and edge white space.  Anything
    else, including decimals and values beyond 64 bits, gives NULL.
    """
    digits = F.regexp_extract(F.translate(text, "$,", ""), SIGNED_INTEGER, 1)
    return F.when(text.startswith("$") & (digits != ""), digits.try_cast("long"))


def numeric_prefix(text: Column) -> Column:
    """Value of the longest decimal number at the start of the text.

    Leading white space is skipped; non-null text without a number gives 0.0,
    so ``7.5/10`` reads as 7.5 and ``N/A`` as 0.0.
    """
    number = F.regexp_extract(text, NUMERIC_PREFIX, 1)
    return F.when(text.isNull(), F.lit(None).cast("double")).otherwise(
        F.when(number == "", F.lit(0.0)).otherwise(number.try_cast("double"))
    )


def runtime_minutes(text: Column) -> Column:
    """Minutes from a runtime of the exact form ``<ASCII digits> min``."""
    digits = F.regexp_extract(text, r"\A([0-9]+) min\z", 1)
    return F.when(digits != "", digits.try_cast("int"))
