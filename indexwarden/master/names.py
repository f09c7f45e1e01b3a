"""Compare security names between the master source and the house source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.text import plain_form
from indexwarden.master.catalog import HOUSE_NAME, NAME
from indexwarden.operators.joins import join_spread
from indexwarden.operators.validity import valid_on
from indexwarden.settings import DEFAULTS, IdentifierRules


def get_security_and_house_names(
    master: DataFrame, as_of: date, rules: IdentifierRules = DEFAULTS.identifiers
) -> tuple[DataFrame, DataFrame]:
    """Return each security's distinct `security_name` and `house_name` values valid on `as_of`."""
    snapshot = master.where(valid_on(as_of))
    return (
        NAME.from_source(rules.master_source).values(snapshot),
        HOUSE_NAME.from_source(rules.house_source).values(snapshot),
    )


def grade_name_pairs(
    master: DataFrame, as_of: date, rules: IdentifierRules = DEFAULTS.identifiers
) -> DataFrame:
    """Return a match grade and edit distance for each pair of a security's master and house names.

    The grade is 'same', 'case', 'spacing' or 'different'. Names are normalized before the join
    to avoid repeating the work for every pair.
    """
    names, house_names = get_security_and_house_names(master, as_of, rules)
    pairs = join_spread(
        names.dropna().withColumn("ours", _normalized_forms(F.col(NAME.column))),
        house_names.dropna().withColumn(
            "theirs", _normalized_forms(F.col(HOUSE_NAME.column))
        ),
        ["security_id"],
    )
    is_normalized_match = F.col("ours.plain") == F.col("theirs.plain")
    grade = (
        F.when(F.col(NAME.column) == F.col(HOUSE_NAME.column), "same")
        .when(F.col("ours.lower") == F.col("theirs.lower"), "case")
        .when(is_normalized_match, "spacing")
        .otherwise("different")
    )
    distance = F.when(is_normalized_match, 0).otherwise(
        F.levenshtein("ours.plain", "theirs.plain")
    )
    return pairs.withColumns({"grade": grade, "distance": distance}).drop(
        "ours", "theirs"
    )


def _normalized_forms(name: Column) -> Column:
    return F.struct(F.lower(name).alias("lower"), plain_form(name).alias("plain"))
