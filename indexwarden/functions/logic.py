"""Column expressions for boolean logic, labels and check verdicts."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status keywords that determine the colour of a report row.
CLEAR = "clear"
CHECK = "CHECK"
ERROR = "ERROR"


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~left.eqNullSafe(right)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return F.transform(F.array(value), func)[0]


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def verdict(n_findings: Column, clear_label: str = CLEAR) -> Column:
    """Return `clear_label` if `n_findings` is zero, or 'CHECK' if it is non-zero or null."""
    return F.when(n_findings == 0, clear_label).otherwise(CHECK)


def colour(status: Column) -> Column:
    """Map a status to a report colour: orange for 'ERROR', red if it has 'CHECK', else green."""
    return (
        F.when(status == ERROR, "orange")
        .when(status.contains(CHECK), "red")
        .otherwise("green")
    )
