"""Format and check digit validation for ISINs (ISO 6166) and SEDOLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"
SEDOL_PATTERN = r"\A[0-9A-Z&&[^AEIOU]]{6}[0-9]\z"

# Checksum weights for the seven characters of a SEDOL.
SEDOL_WEIGHTS = (1, 3, 1, 7, 3, 9, 1)

_ISIN_LENGTH = 12


def isin_problem(isin: Column) -> Column:
    """Return 'format' or 'check_digit' for an invalid ISIN, or null if it is valid or null."""
    values = [
        _character_value(isin, pos).cast("string") for pos in range(1, _ISIN_LENGTH + 1)
    ]
    return _validation_error(isin, ISIN_PATTERN, _luhn_sum(F.concat(*values)))


def sedol_problem(sedol: Column) -> Column:
    """Return 'format' or 'check_digit' for an invalid SEDOL, or null if it is valid or null."""
    checksum = sum(
        _character_value(sedol, pos) * weight
        for pos, weight in enumerate(SEDOL_WEIGHTS, 1)
    )
    return _validation_error(sedol, SEDOL_PATTERN, checksum)


def shape(identifier: Column) -> Column:
    """Return a format mask: 'X' per run of uppercase letters and digits, 'x' per lowercase run."""
    return F.regexp_replace(
        F.regexp_replace(identifier, r"[\p{Lu}\d]+", "X"), r"\p{Ll}+", "x"
    )


def _validation_error(identifier: Column, pattern: str, checksum: Column) -> Column:
    return F.when(~identifier.rlike(pattern), "format").when(
        checksum % 10 != 0, "check_digit"
    )


def _character_value(identifier: Column, position: int) -> Column:
    code = F.ascii(identifier.substr(position, 1))
    return F.when(code >= ord("A"), code - ord("A") + 10).otherwise(code - ord("0"))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index_from_right % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
