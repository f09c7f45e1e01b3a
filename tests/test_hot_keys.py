"""Join keys that are skewed on both sides must not cause an unnecessary row explosion.

With `N_ROWS` rows on each side, the cross product would have billions of rows and time out.
When the cross product is the expected result, it must be distributed across many tasks.
"""

from threading import Timer

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from indexwarden import Tables
from indexwarden.actions.late import late_actions
from indexwarden.day_checks import completeness, consistency, pricing
from indexwarden.day_checks.impact import findings_by_client
from indexwarden.indexes.point_in_time import (
    constituent_history,
    find_master_mismatches,
)
from indexwarden.master import catalog
from indexwarden.master.identifiers import find_collisions, build_identity_clusters
from indexwarden.master.snapshots import SECURITY_ATTRIBUTES, pivot_security_attributes
from indexwarden.operators.attributes import Attribute
from indexwarden.operators.frames import union_all
from indexwarden.sources.schemas import SCHEMAS
from indexwarden.streaming.actions import compute_booking_delays
from tests.builders import (
    OPEN_END,
    T,
    attribute,
    collect_sorted_rows,
    make_tables,
    timespan,
)
from tests.comparison import assert_rows_distributed

N_ROWS = 100_000
TIMEOUT_SECONDS = 180


@pytest.fixture(autouse=True)
def time_limit(spark):
    timer = Timer(TIMEOUT_SECONDS, spark.sparkContext.cancelAllJobs)
    timer.start()
    yield
    timer.cancel()


@pytest.fixture
def many(spark):
    """Return a factory for `n` table rows; `varying` columns count from 0, others are constant."""

    def make_rows(table: str, *varying: str, n: int = N_ROWS, **constants) -> DataFrame:
        values = {name: F.col("id") for name in varying} | constants
        fields = StructType.fromDDL(SCHEMAS[table])
        columns = [
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in fields
        ]
        return spark.range(n).select(*columns)

    return make_rows


@pytest.fixture
def many_values(many):
    """Return a factory for current master attribute rows, by default `N_ROWS` for entity 1."""

    def make_rows(attr, *varying: str, **constants) -> DataFrame:
        metadata = dict(
            entity_type=attr.entity_type, name=attr.name, provider_query_id=56
        )
        entity = {} if "entity_id" in varying else {"entity_id": 1}
        period = dict(valid_from=str(T), valid_to=str(OPEN_END))
        return many(
            "master_attributes", *varying, **metadata | entity | period | constants
        )

    return make_rows


@pytest.fixture
def one_index(spark) -> Tables:
    return make_tables(
        spark,
        index_variations=[{"variation_id": 1, "client_id": 3}],
        index_timespans=[timespan(1, 1)],
        timespan_members=[
            {
                "timespan_id": 1,
                "config_id": 1,
                "security_id": 1,
                "listing_id": 1,
                "fraction": 1.0,
            }
        ],
        listings=[{"listing_id": 1, "security_id": 1, "security_type": "Common Stock"}],
        static_data=[{"kind": "rate", "currency_from": "GBX"}],
    )


CONFIRMATION = dict(provider_id=7, status_id=2, last_updated_at=str(T))


def test_late_actions_handles_security_with_many_isins_and_bookings(
    one_index, many, many_values
):
    master = [
        many_values(attr, "string_value") for attr in (catalog.ISIN, catalog.NAME)
    ]
    booking = dict(security_id=1, effective_date=str(T))
    tables = one_index.replacing(
        master_attributes=union_all(master),
        provider_actions=many(
            "provider_actions", "provider_event_id", "isin", **CONFIRMATION
        ),
        booked_actions=many(
            "booked_actions", "action_id", "provider_action_id", **booking
        ),
    )
    assert late_actions(tables, T).count() == N_ROWS


def test_late_actions_handles_event_with_many_isins_and_bookings(
    one_index, many, many_values
):
    master = [
        many_values(a, "entity_id", "string_value")
        for a in (catalog.ISIN, catalog.NAME)
    ]
    booking = dict(provider_action_id=1, effective_date=str(T))
    tables = one_index.replacing(
        master_attributes=union_all(master),
        provider_actions=many(
            "provider_actions", "isin", provider_event_id=1, **CONFIRMATION
        ),
        booked_actions=many("booked_actions", "action_id", "security_id", **booking),
    )
    assert collect_sorted_rows(late_actions(tables, T), "isin") == [("1",)]


def test_listing_with_many_findings_is_counted_once(one_index, many, many_values):
    symbols = (catalog.ISIN, catalog.RIC, catalog.PROVIDER_SYMBOL)
    master = [many_values(attr, "string_value") for attr in symbols]
    tables = one_index.replacing(
        master_attributes=union_all(
            [*master, many_values(catalog.CURRENCY, currency="GBX")]
        ),
        config_listings=many(
            "config_listings", "config_id", listing_id=1, price_type="CLOSE"
        ),
    )
    assert collect_sorted_rows(
        findings_by_client(tables, T), "check_name", "n_listings"
    ) == [
        ("missing_currency_override", 1),
        ("ric_symbol_mismatch", 1),
    ]


def test_point_in_time_joins_handle_skewed_listing(one_index, many, many_values):
    tables = one_index.replacing(
        timespan_members=many(
            "timespan_members", "security_id", timespan_id=1, listing_id=1
        ),
        master_attributes=many_values(catalog.RIC, "string_value"),
    )
    assert find_master_mismatches(tables).count() == N_ROWS - 1
    assert collect_sorted_rows(constituent_history(tables).groupBy("ric").count()) == [
        (str(N_ROWS - 1), N_ROWS)
    ]


def test_identifier_shared_by_all_securities_avoids_row_explosion(
    one_index, many, many_values
):
    tables = one_index.replacing(
        listings=many("listings", "listing_id", "security_id"),
        master_attributes=many_values(catalog.ISIN, "entity_id", string_value="X"),
    )
    assert collect_sorted_rows(find_collisions(tables.master_attributes)) == [
        ("ISIN", "X", T, OPEN_END, N_ROWS)
    ]
    assert collect_sorted_rows(
        build_identity_clusters(tables).drop("security_id").distinct()
    ) == [(0, N_ROWS)]


def test_attribute_combinations_for_one_security_are_distributed(spark, one_index):
    master = [
        attribute(a, 1, value)
        for a in SECURITY_ATTRIBUTES
        for value in make_attribute_values(a)
    ]
    tables = one_index.taking(
        "master_attributes", make_tables(spark, master_attributes=master)
    )
    assert_rows_distributed(pivot_security_attributes(tables, T), 10**7)


def test_complete_member_with_multivalued_attributes_avoids_row_explosion(
    spark, one_index
):
    attrs = [attr for attr in vars(catalog).values() if isinstance(attr, Attribute)]
    master = [
        attribute(a, 1, v, source=s)
        for a in attrs
        for v in make_attribute_values(a)
        for s in (1, 22)
    ]
    period = {"valid_from": T, "valid_to": OPEN_END}
    codes = [
        {"kind": "mic", "stock_exchange_id": n, "mic": "X", **period} for n in range(10)
    ]
    overrides = make_tables(spark, master_attributes=master, static_data=codes)
    tables = one_index.taking(["master_attributes", "static_data"], overrides)
    assert completeness.incomplete_member_identifiers(tables, T).count() == 0


def make_attribute_values(attr: Attribute) -> list:
    return [
        str(n) if attr.stored_in in ("string_value", "currency") else n
        for n in range(10)
    ]


def test_findings_for_duplicate_currency_rows_are_distributed(
    one_index, many, many_values
):
    tables = one_index.replacing(
        master_attributes=many_values(catalog.CURRENCY, n=1500, currency="GBX"),
        config_listings=many(
            "config_listings", n=1500, listing_id=1, price_type="CLOSE"
        ),
    )
    assert_rows_distributed(pricing.missing_currency_override(tables, T), 1500**2)


def test_ric_and_trading_status_pairs_for_one_listing_are_distributed(
    one_index, many, many_values
):
    master = [
        many_values(a, a.stored_in, n=1500)
        for a in (catalog.RIC, catalog.TRADING_STATUS)
    ]
    config = dict(config_id=1, listing_id=1, price_type="REALTIME", provider_query_id=6)
    tables = one_index.replacing(
        master_attributes=union_all(master),
        config_listings=many("config_listings", n=1, **config),
    )
    assert_rows_distributed(pricing.missing_realtime_symbol(tables, T), 1500 * 1499)


@pytest.mark.parametrize(
    "check, sources",
    [
        (
            consistency.ric_symbol_mismatch,
            {catalog.RIC: 1, catalog.PROVIDER_SYMBOL: 56},
        ),
        (consistency.security_name_mismatch, {catalog.NAME: 1, catalog.HOUSE_NAME: 42}),
    ],
)
def test_mismatch_join_is_distributed_and_covers_only_members(
    one_index, many_values, check, sources
):
    master = [
        many_values(
            attr, "string_value", n=n, entity_id=entity_id, provider_query_id=source
        )
        for attr, source in sources.items()
        for entity_id, n in ((1, 1000), (2, N_ROWS))
    ]
    master.append(many_values(catalog.ISIN, n=1))
    assert_rows_distributed(
        check(one_index.replacing(master_attributes=union_all(master)), T), 1000 * 999
    )


def test_booking_delays_for_one_event_are_distributed(spark):
    event_exprs = ["1 AS provider_event_id", "DATE'2026-09-16' AS confirmed_on"]
    ts_expr = "TIMESTAMP_NTZ'2026-09-16' + make_dt_interval(0, 0, 0, id)"
    confirmed = spark.range(1500).selectExpr(*event_exprs, f"{ts_expr} AS confirmed_at")
    booked = spark.range(1500).selectExpr(
        *event_exprs, f"{ts_expr} AS booked_at", "id AS action_id"
    )
    delays = compute_booking_delays(
        union_all([confirmed, booked]), F.expr("INTERVAL '1' DAY")
    )
    assert_rows_distributed(delays, 1500**2)
