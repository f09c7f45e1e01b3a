"""Tests for day checks, notice recipients and acquired members, using hand-computed results."""

import pytest

from indexwarden.actions.bookings import validate_dividends
from indexwarden.actions.notices import get_notice_recipients
from indexwarden.day_checks import completeness, consistency, pricing
from indexwarden.indexes.weights import find_acquired_members
from indexwarden.master import catalog
from indexwarden.operators.attributes import Attribute
from indexwarden.settings import DEFAULTS
from tests.builders import (
    OPEN_END,
    T,
    attribute,
    day,
    make_df,
    collect_sorted_rows,
    make_tables,
    timespan,
)

ATTRIBUTES_BY_NAME = {
    attr.name: attr for attr in vars(catalog).values() if isinstance(attr, Attribute)
}
CODED_EXCHANGE, UNCODED_EXCHANGE = 9001, 9002


def member(number: int, timespan_id: int = 1, **others) -> dict:
    ids = {"security_id": number, "listing_id": number, "config_id": 1}
    return {"timespan_id": timespan_id, "fraction": 1.0, **ids, **others}


def config(
    listing_id: int, price_type: str = "REALTIME", source: int = 6, override=None
) -> dict:
    pricing_fields = {
        "config_id": 1,
        "price_type": price_type,
        "provider_query_id": source,
    }
    return {
        "listing_id": listing_id,
        "listing_currency_override": override,
        **pricing_fields,
    }


def build_attribute_rows(number: int, **overrides: list) -> list[dict]:
    """Build one default row per attribute for entity `number`, or one per value in `overrides`."""
    defaults = {
        "string_value": "x",
        "currency": "EUR",
        "stock_exchange_id": CODED_EXCHANGE,
    }
    return [
        attribute(attr, number, value, source=22 if name == "TerminalTicker" else 1)
        for name, attr in ATTRIBUTES_BY_NAME.items()
        for value in overrides.get(name, [defaults.get(attr.stored_in, 1)])
    ]


@pytest.fixture
def index(spark):
    """Return a table factory defaulting to client 3's opening snapshot of common stocks 1-6 and fund 7."""

    def build_tables(**overrides):
        security_types = {n: "Common Stock" if n < 7 else "Fund" for n in range(1, 8)}
        exchange_fields = {
            "stock_exchange_id": CODED_EXCHANGE,
            "valid_from": T,
            "valid_to": T,
        }
        defaults = dict(
            index_variations=[{"variation_id": 1, "client_id": 3}],
            index_timespans=[timespan(1, 1), timespan(2, 1, on=day(-1))],
            timespan_members=[member(n) for n in security_types],
            listings=[
                dict(
                    listing_id=n,
                    security_id=n,
                    issuer_id=n,
                    security_type=security_type,
                )
                for n, security_type in security_types.items()
            ],
            static_data=[
                {"kind": "mic", "mic": "XAAA", **exchange_fields},
                {
                    "kind": "rate",
                    "currency_from": "GBX",
                    "currency_to": "GBP",
                    "factor": 0.01,
                },
            ],
        )
        return make_tables(spark, **defaults | overrides)

    return build_tables


def test_check_4_proposes_source_by_exchange_and_override_by_currency(index):
    alternative_exchange_id = min(DEFAULTS.pricing.alternative_exchanges)
    tables = index(
        timespan_members=[
            member(1),
            member(2, stock_exchange_id=alternative_exchange_id, currency="GBP"),
            member(3, stock_exchange_id=CODED_EXCHANGE, currency="EUR"),
            member(3, stock_exchange_id=CODED_EXCHANGE, currency="EUR"),
            member(4, timespan_id=2),
        ],
        config_listings=[config(1), config(2, "CLOSE")],
        master_attributes=[attribute(catalog.REALTIME_ENABLED, 1, 1)],
    )
    assert collect_sorted_rows(pricing.missing_realtime_config(tables, T)) == [
        (1, 6, "REALTIME", 3, None, 1),
        (1, 38, "REALTIME", 2, "GBP", 1),
    ]


def test_check_4_1_accepts_future_symbol_and_flags_symbol_expiring_today(index):
    symbol_attr = catalog.PROVIDER_SYMBOL
    tables = index(
        config_listings=[
            config(1),
            config(2),
            config(3, source=38),
            config(4, source=22),
        ],
        master_attributes=[
            attribute(symbol_attr, 1, "A", start=day(5), source=6),
            attribute(symbol_attr, 2, "B", end=T, source=6),
            attribute(symbol_attr, 3, "C", source=6),
            *[attribute(catalog.RIC, 2, ric) for ric in ("B.1", "B.2")],
            attribute(catalog.TRADING_STATUS, 2, 0),
            attribute(catalog.TRADING_STATUS, 3, 4),
        ],
    )
    assert collect_sorted_rows(pricing.missing_realtime_symbol(tables, T)) == [
        (2, 2, 6, "B.1", None),
        (2, 2, 6, "B.2", None),
        (3, 3, 38, None, 4),
    ]


def test_check_5_preserves_duplicates_and_treats_empty_override_as_present(index):
    tables = index(
        config_listings=[
            *[config(1, "CLOSE")] * 2,
            config(1, "OPENING"),
            config(1, override=""),
            *map(config, (2, 3, 4)),
        ],
        master_attributes=[
            attribute(catalog.CURRENCY, 1, "GBX", start=day(-3), end=T),
            attribute(catalog.CURRENCY, 2, "GBX", start=day(3)),
            attribute(catalog.CURRENCY, 3, "GBX", end=day(-1)),
            attribute(catalog.CURRENCY, 4, "GBP"),
        ],
    )
    assert collect_sorted_rows(pricing.missing_currency_override(tables, T)) == [
        *[(1, 1, "CLOSE", 6, "GBX", day(-3), T, "GBP", 0.01)] * 2,
        (1, 2, "REALTIME", 6, "GBX", day(3), OPEN_END, "GBP", 0.01),
    ]


def test_check_6_flags_missing_null_and_blank_values_and_exchanges_without_mic(index):
    master_rows = [
        *build_attribute_rows(1, HouseSymbol=[], RIC=[""], ISIN=["a", "b"]),
        *build_attribute_rows(2, ISIN=[]),
        *build_attribute_rows(3, ISIN=["a", None]),
        *build_attribute_rows(4, Sedol=[" "]),
        *build_attribute_rows(5, StockExchangeId=[CODED_EXCHANGE, UNCODED_EXCHANGE]),
        *build_attribute_rows(7, ISIN=[]),
    ]
    findings_df = completeness.incomplete_member_identifiers(
        index(master_attributes=master_rows), T
    )
    assert collect_sorted_rows(
        findings_df, "listing_id", "isin", "sedol", "stock_exchange_id", "mic"
    ) == [
        (2, None, "x", CODED_EXCHANGE, "XAAA"),
        (3, None, "x", CODED_EXCHANGE, "XAAA"),
        (4, "x", " ", CODED_EXCHANGE, "XAAA"),
        (5, "x", "x", UNCODED_EXCHANGE, None),
        (6, None, None, None, None),
    ]


def test_check_6_1_covers_issuers_and_skips_excluded_exchanges(index):
    rules = DEFAULTS.fixings
    tables = index(
        index_variations=[
            dict(variation_id=-1, client_id=min(rules.client_ids), client_name="C")
        ],
        index_timespans=[timespan(1, -1, "Fixing", on=rules.since)],
        master_attributes=[
            *build_attribute_rows(1, ISIN=[], Sedol=[""], HouseSymbol=[]),
            *build_attribute_rows(2, Region=[], RIC=["a", "b"]),
            *build_attribute_rows(
                3, Region=[], StockExchangeId=[min(rules.excluded_exchanges)]
            ),
            *build_attribute_rows(4, IndustryCode=[None]),
            *build_attribute_rows(5),
            *build_attribute_rows(6),
        ],
    )
    findings_df = completeness.incomplete_fixing_identifiers(tables, T)
    assert collect_sorted_rows(
        findings_df, "client_name", "listing_id", "region", "industry_code", "ric"
    ) == [
        ("C", 2, None, "x", "a"),
        ("C", 2, None, "x", "b"),
        ("C", 4, "x", None, "x"),
    ]


def test_check_12_requires_exact_match_and_treats_nulls_as_mismatches(index):
    ric_symbol_pairs = {
        1: ("A", "A"),
        2: ("B", "b"),
        3: (None, None),
        4: ("D", "x"),
        7: ("G", "x"),
    }
    master_rows = [
        attribute(catalog.RIC, 5, "E"),
        attribute(catalog.PROVIDER_SYMBOL, 5, "x", source=6),
    ]
    for entity_id, (ric, symbol) in ric_symbol_pairs.items():
        master_rows.append(attribute(catalog.RIC, entity_id, ric))
        master_rows.append(
            attribute(catalog.PROVIDER_SYMBOL, entity_id, symbol, source=56)
        )
    tables = index(
        master_attributes=master_rows
        + [attribute(catalog.ISIN, n, f"I{n}") for n in range(1, 8)],
        timespan_members=[*map(member, (1, 2, 3, 5, 7)), member(4, fraction=0.0)],
    )
    assert collect_sorted_rows(
        consistency.ric_symbol_mismatch(tables, T), "isin", "ric", "symbol"
    ) == [
        ("I2", "B", "b"),
        ("I3", None, None),
    ]


def test_check_14_ignores_case_but_not_padding(index):
    name_pairs = {
        1: ("Ab", "aB"),
        2: ("Ab", "Ab "),
        3: ("Ab", None),
        4: ("Ab", "Cd"),
        7: ("Ab", "Cd"),
    }
    master_rows = [attribute(catalog.ISIN, n, f"I{n}") for n in (1, 2, 3, 7)]
    for entity_id, (name, house_name) in name_pairs.items():
        master_rows.append(attribute(catalog.NAME, entity_id, name))
        master_rows.append(
            attribute(catalog.HOUSE_NAME, entity_id, house_name, source=42)
        )
    assert collect_sorted_rows(
        consistency.security_name_mismatch(index(master_attributes=master_rows), T)
    ) == [
        (2, "I2", "Ab", "Ab "),
        (3, "I3", "Ab", None),
    ]


def test_pending_notice_recipients_are_clients_holding_the_isin(spark, index):
    isin_notice_dates = [
        ("I1", T),
        ("I1", T),
        ("I1", day(-1)),
        ("I2", day(1)),
        (None, T),
    ]
    notices_df = make_df(
        spark,
        [
            (isin, "merger", day(9), notice_date)
            for isin, notice_date in isin_notice_dates
        ],
        "isin string, action_type string, effective_date date, notice_date date",
    )
    tables = index(
        index_variations=[
            dict(variation_id=n, client_id=c) for n, c in ((1, 3), (2, 3), (3, 4))
        ],
        index_timespans=[timespan(n, n) for n in (1, 2, 3)],
        timespan_members=[
            member(1, 1),
            member(1, 2),
            member(1, 3, fraction=0.0),
            member(2, 3),
        ],
        master_attributes=[attribute(catalog.ISIN, n, f"I{n}") for n in (1, 2)],
    )
    assert collect_sorted_rows(get_notice_recipients(notices_df, tables, T)) == [
        (3, 1, "I1", "merger", day(9), T, 2),
        (4, 2, "I2", "merger", day(9), day(1), 1),
    ]


def test_only_members_acquired_before_run_date_are_overdue(index):
    acquisitions = {
        1: (day(-2), 50),
        2: (T, 50),
        3: (day(-2), 3),
        4: (day(-2), None),
        9: (day(-2), 50),
    }
    bookings = [
        dict(
            action_id=n,
            security_id=n,
            effective_date=effective_date,
            successor_id=successor_id,
        )
        for n, (effective_date, successor_id) in acquisitions.items()
    ]
    overdue_df = find_acquired_members(index(booked_actions=bookings), T)
    columns = "security_id", "successor_id", "n_variations", "days_overdue"
    assert collect_sorted_rows(overdue_df, *columns) == [(1, 50, 1, 2)]


def test_flags_dividend_amount_that_overflows_double(spark):
    dividend = {"gross_distribution_rate": "1e999", "pid": "1e308"}
    bookings_df = make_tables(
        spark, booked_actions=[{"dividend": dividend}]
    ).booked_actions
    actual = collect_sorted_rows(
        validate_dividends(bookings_df), "gross_distribution_rate", "pid", "bad_fields"
    )
    assert actual == [(None, 1e308, "gross_distribution_rate")]
