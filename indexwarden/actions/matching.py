"""Match action file lines to securities and bookings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.master.catalog import ISIN, NAME
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.joins import join_spread, lookup
from indexwarden.operators.reconcile import find_nearest_by_day
from indexwarden.operators.similar_texts import match_within_two_edits
from indexwarden.sources.action_files import CONFIRMED
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize


def match_bookings(lines: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Match each confirmed ISIN and effective date in `lines` to the nearest booking by date.

    `state` is 'unknown_isin', 'not_booked', 'booked' (same date) or 'other_date'.
    """
    confirmed_lines = lines.where(
        (F.col("status") == CONFIRMED) & F.col("isin").isNotNull()
    )
    isins = ISIN.values(get_master_snapshot(tables, as_of)).dropna()
    bookings = (
        tables.booked_actions.groupBy("security_id", "effective_date")
        .agg(F.min("action_id").alias("action_id"))
        .transform(join_spread, isins, ["security_id"])
    )
    matched = find_nearest_by_day(
        confirmed_lines, bookings, "isin", "effective_date", "action_id"
    )
    known_isins = isins.select("isin", F.lit(True).alias("is_known")).distinct()
    state = (
        F.when(F.col("is_known").isNull(), "unknown_isin")
        .when(F.col("nearest").isNull(), "not_booked")
        .when(F.col("nearest.effective_date") == F.col("effective_date"), "booked")
        .otherwise("other_date")
    )
    return lookup(matched, known_isins, ["isin"]).select(
        "isin",
        "effective_date",
        "nearest.action_id",
        F.col("nearest.effective_date").alias("booked_date"),
        state.alias("state"),
    )


def fuzzy_match_securities(lines: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Match names on lines without an ISIN to all security names within an edit distance of 2.

    Matching is case-insensitive. Each distinct name is compared once, regardless of how many lines
    or securities share it.
    """
    names = (
        lines.where(F.col("isin").isNull())
        .select("constituent_name")
        .dropna()
        .distinct()
    )
    query_names = materialize(
        names.withColumn("wanted", F.lower("constituent_name")), "names"
    )
    master_names = NAME.rows(get_master_snapshot(tables, as_of)).withColumn(
        "known", F.lower(NAME.column)
    )
    return (
        materialize(
            match_within_two_edits(query_names, "wanted", master_names, "known"),
            "similar-names",
        )
        .join(query_names, "wanted")
        .transform(join_spread, master_names, ["known"])
        .groupBy("constituent_name", "security_id")
        .agg(F.min("distance").alias("distance"))
    )
