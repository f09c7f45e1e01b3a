"""Tests for the error bounds of approximate queries and the held-out accuracy of models."""

import statistics
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from indexwarden import Tables
from indexwarden.definitions import load_sql_definition
from indexwarden.functions.dates import time_literal
from indexwarden.imports.queries import approx_duration_quantiles
from indexwarden.indexes.queries import approx_client_coverage, similar_index_configs
from indexwarden.master import catalog
from indexwarden.models.unusual_listings import rank_unusual_listings
from indexwarden.models.volume_forecast import forecast_volumes
from tests.builders import T, attribute, collect_sorted_rows, make_tables
from tests.comparison import connect_duckdb

CUTOFF = date(2026, 7, 1)


@pytest.fixture
def log(spark, sample_dir):
    return Tables.from_folder(spark, sample_dir).import_runs


def overwrite_after_cutoff(runs_df, column: str, value):
    is_held_out = F.col("end_time") >= time_literal(CUTOFF)
    return runs_df.withColumn(
        column, F.when(is_held_out, value).otherwise(F.col(column))
    )


def test_duration_percentiles_are_within_rank_error_bound(spark, sample_dir):
    monthly_durations_sql = """
        SELECT date_trunc('month', end_time)::DATE,
               list_sort(list(date_diff('microsecond', start_time, end_time) / 1e6))
        FROM import_runs WHERE end_time >= start_time GROUP BY 1
    """
    durations = dict(connect_duckdb(sample_dir).sql(monthly_durations_sql).fetchall())
    rows = approx_duration_quantiles(spark, sample_dir).collect()
    assert {row.month_start: row.n_runs for row in rows} == {
        m: len(d) for m, d in durations.items()
    }
    for month, n_runs, *percentiles in rows:
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(durations[month], value),
                bisect_right(durations[month], value),
            )
            assert any(
                abs(rank + 1 - quantile * n_runs) <= 0.001 * n_runs + 1
                for rank in ranks
            )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_coverage_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_rows = (
        connect_duckdb(data_dir)
        .sql(load_sql_definition("exact_client_coverage"))
        .fetchall()
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_client_coverage(spark, data_dir))
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=1) for row in exact_rows
    }


def test_similar_configs_match_brute_force_results(spark, sample_dir):
    members_sql = f"""
        SELECT timespan_config, list(listing_id) FROM ({load_sql_definition("described_members")})
        WHERE type = 'Open' AND snapshot_day = DATE '{T}' AND timespan_config NOT NULL GROUP BY 1
    """
    sets = {
        config_id: set(ids)
        for config_id, ids in connect_duckdb(sample_dir).sql(members_sql).fetchall()
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), similarity)
        for a, b in combinations(sorted(sets), 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
    ]
    assert (
        expected
        and collect_sorted_rows(similar_index_configs(spark, sample_dir)) == expected
    )


def test_forecast_beats_mean_baseline_without_data_leakage(log):
    training_df = forecast_volumes(log, date.min).where(F.col("run_date") < str(CUTOFF))
    mean_volume = statistics.mean(
        volume for (volume,) in collect_sorted_rows(training_df, "volume")
    )
    forecasts = forecast_volumes(log, CUTOFF).collect()
    median_abs_error = statistics.median(
        abs(row.volume - row.expected) for row in forecasts
    )
    assert median_abs_error < statistics.median(
        abs(row.volume - mean_volume) for row in forecasts
    )
    assert statistics.mean(not row.unusual for row in forecasts) >= 0.75
    assert all(row.low <= row.expected <= row.high for row in forecasts)

    perturbed_df = forecast_volumes(
        overwrite_after_cutoff(log, "no_of_cas", F.expr("no_of_cas * 9")), CUTOFF
    )
    assert collect_sorted_rows(perturbed_df, "run_date", "high") == sorted(
        (row.run_date, row.high) for row in forecasts
    )


def test_injected_anomalies_rank_first_with_explanations(spark):
    anomalies = {
        7: (catalog.CURRENCY, "JPY"),
        8: (catalog.RIC, "AB.ZZ"),
        9: (catalog.EXCHANGE_TICKER, "N/A"),
    }
    master_rows = []
    for entity_id in range(120):
        attribute_values = {
            catalog.STOCK_EXCHANGE_ID: entity_id % 2,
            catalog.CURRENCY: ["JPY", "EUR"][entity_id % 2],
            catalog.RIC: f"AB{entity_id}.X{entity_id % 2}",
            catalog.EXCHANGE_TICKER: f"AB{entity_id}",
            catalog.SEDOL: "0263494" if entity_id else "0263495",
            catalog.ISIN: "US0378331005",
            catalog.COUNTRY: f"C{entity_id % 30}",
        }
        attribute_values.update(
            [anomalies[entity_id]] if entity_id in anomalies else []
        )
        master_rows += [
            attribute(attr, entity_id, value)
            for attr, value in attribute_values.items()
        ]
    listings = [
        {"listing_id": entity_id, "security_id": entity_id} for entity_id in range(120)
    ]
    ranked = rank_unusual_listings(
        make_tables(spark, listings=listings, master_attributes=master_rows), T
    )
    ranked = ranked.collect()
    assert [row.suspicious for row in ranked] == [True] * 3 + [False] * 116
    assert {
        (row.listing_id, row.trait, row.found, row.usual) for row in ranked[:3]
    } == {
        (7, "currency", "JPY", "EUR"),
        (8, "ric_suffix", "ZZ", "X0"),
        (9, "ticker_shape", "X/X", "X"),
    }
