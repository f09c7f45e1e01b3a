"""Sector history: ageing of reconciliation breaks and SCD Type 2 merge of provider codes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.dates import day_literal
from indexwarden.functions.logic import is_true
from indexwarden.master.catalog import ECONOMY_ID, ISIN
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import anti_join, join_spread, lookup
from indexwarden.operators.periods import merge_periods
from indexwarden.operators.validity import valid_on
from indexwarden.sectors.reconciliation import is_fresh, filter_valid_facts
from indexwarden.settings import DEFAULTS, SectorRules
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize
from indexwarden.storage.versioned import VersionedTable


def find_break_periods(tables: Tables) -> DataFrame:
    """Return each run of consecutive fact dates with a sector mismatch, per security and ISIN.

    `resolved_on` is the next fact date, on which the master and provider matched. Each window
    partition has one row per date.
    """
    keys = ["security_id", "isin"]
    date_window = Window.partitionBy(*keys).orderBy("fact_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    break_day = F.when(~F.col("agrees"), F.col("fact_date"))
    return (
        _compare_facts_to_master(tables)
        .withColumn("n_agreed_before", F.count_if("agrees").over(preceding_window))
        .groupBy(*keys, "n_agreed_before")
        .agg(
            F.min(break_day).alias("first_date"),
            F.max(break_day).alias("last_date"),
            F.count(break_day).alias("n_observations"),
            F.max(F.when(F.col("agrees"), F.col("fact_date"))).alias("resolved_on"),
        )
        .where(F.col("n_observations") > 0)
        .drop("n_agreed_before")
    )


def merge_provider_sectors(
    target: VersionedTable,
    tables: Tables,
    as_of: date,
    rules: SectorRules = DEFAULTS.sectors,
) -> None:
    """Merge the provider's latest sector codes into `target` as SCD Type 2, effective `as_of`.

    Securities that already have the code are unchanged. For the rest, current periods are closed
    the day before `as_of`, or deleted if they start on `as_of`. The new period lasts until the next
    future-dated one, if any. The merge is a single commit and is idempotent. A new target is first
    initialized from the master's sector history.
    """
    columns = [
        "security_id",
        "provider_query_id",
        "economy_id",
        "valid_from",
        "valid_to",
    ]
    if not target.exists():
        periods = ECONOMY_ID.rows(
            tables.master_attributes, "provider_query_id", "valid_from", "valid_to"
        )
        target.replace(periods.select(*columns))
    history = target.read()
    new_periods = materialize(
        _build_new_periods(history, tables, as_of, rules), "sector-changes"
    )

    changed_ids = new_periods.select("security_id", F.lit(True).alias("changes"))
    is_superseded = is_true(F.col("changes") & valid_on(as_of))
    previous_day = day_literal(as_of - timedelta(days=1))
    retained_periods = (
        history.join(changed_ids, "security_id", "left")
        .where(~(is_superseded & (F.col("valid_from") == day_literal(as_of))))
        .withColumn(
            "valid_to", F.when(is_superseded, previous_day).otherwise(F.col("valid_to"))
        )
    )
    target.replace(retained_periods.select(*columns).unionByName(new_periods))


def _compare_facts_to_master(tables: Tables) -> DataFrame:
    """Compare provider codes with the master as of each fact date.

    Returns one row per security, ISIN and fact date, with the match flag in `agrees`.
    """
    master = tables.master_attributes
    isins = ISIN.values(master, "valid_from", "valid_to")
    join_keys = ["security_id", "economy_id"]
    code_periods = merge_periods(
        ECONOMY_ID.rows(master, "valid_from", "valid_to"), join_keys
    )
    facts = (
        filter_valid_facts(tables.sector_facts)
        .where(F.col("econ_num").isNotNull())
        .groupBy("isin", "fact_date")
        .agg(F.max("econ_num").alias("economy_id"))
    )
    is_valid_on_fact_date = valid_on(F.col("fact_date"))
    return (
        join_spread(facts, isins, ["isin"])
        .where(is_valid_on_fact_date)
        .drop("valid_from", "valid_to")
        .transform(lookup, code_periods, join_keys)
        .groupBy("security_id", "isin", "fact_date")
        .agg(F.bool_or(is_true(is_valid_on_fact_date)).alias("agrees"))
    )


def _build_new_periods(
    history: DataFrame, tables: Tables, as_of: date, rules: SectorRules
) -> DataFrame:
    effective_date = day_literal(as_of)
    order_cols = ["fact_date", "econ_num"]
    fresh_facts = tables.sector_facts.where(
        is_fresh(as_of, rules) & F.col("econ_num").isNotNull()
    )
    latest_per_isin = get_latest_per_key(fresh_facts, ["isin"], order_cols)
    candidate_codes = lookup(
        ISIN.rows(get_master_snapshot(tables, as_of)),
        latest_per_isin,
        ["isin"],
        "inner",
    )
    latest_codes = get_latest_per_key(candidate_codes, ["security_id"], order_cols)
    end_dates = (
        history.where(F.col("valid_from") > effective_date)
        .groupBy("security_id")
        .agg(F.date_sub(F.min("valid_from"), 1).alias("free_until"))
    )
    return (
        latest_codes.withColumnRenamed("econ_num", "economy_id")
        .transform(
            anti_join, history.where(valid_on(as_of)), "security_id", "economy_id"
        )
        .join(end_dates, "security_id", "left")
        .select(
            "security_id",
            F.lit(rules.master_source).cast("bigint").alias("provider_query_id"),
            "economy_id",
            effective_date.alias("valid_from"),
            F.coalesce("free_until", day_literal(date.max)).alias("valid_to"),
        )
    )
