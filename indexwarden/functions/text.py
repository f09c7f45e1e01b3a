"""String normalization, comparison and conversion."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexwarden.functions.logic import any_of, is_true

# Unicode whitespace (highest code point U+3000), plus the separators U+001C to U+001F.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

# Upper bound on the decimal places needed to format a double.
_MAX_DECIMALS = 330


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; Spark's `trim` removes spaces only."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def is_blank(text: Column) -> Column:
    """Return whether a string is empty or contains only spaces, or null for null input."""
    return F.trim(text) == ""


def plain_form(text: Column) -> Column:
    """Lowercase a string, collapse consecutive whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "))


TEXT_NORMALIZERS: dict[str, Callable[[Column], Column]] = {
    "exact": lambda text: text,
    "ignore_case": F.lower,
    # Matches case-insensitive PAD SPACE collations in SQL.
    "ignore_case_and_padding": lambda text: F.rtrim(F.lower(text)),
    "ignore_case_and_spacing": plain_form,
}


def texts_match(left: Column, right: Column, comparison: str = "exact") -> Column:
    """Test equality after applying `TEXT_NORMALIZERS[comparison]`; false if either side is null."""
    normalize = TEXT_NORMALIZERS[comparison]
    return is_true(normalize(left) == normalize(right))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether a string contains any of the substrings (case-sensitive); never null."""
    return is_true(any_of(text.contains(substring) for substring in substrings))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, allowing a sign, an exponent and surrounding spaces.

    Stricter than a cast, which also accepts 'NaN', 'Infinity', '1d' and hexadecimal notation.
    Returns null if the input is invalid or overflows a double.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation, e.g. 0.00025 instead of 2.5E-4."""
    return F.call_function("format_number", number, F.lit("0.0" + "#" * _MAX_DECIMALS))
