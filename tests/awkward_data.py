"""Random input tables drawn from small pools of edge-case values to force duplicates and ties.

All data, including the malformed files, is synthetic.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from indexwarden.master import catalog
from indexwarden.operators.attributes import Attribute
from indexwarden.sources.schemas import SCHEMAS
from tests.builders import (
    HEADER,
    OPEN_END,
    make_arrow_table,
    at,
    attribute,
    day,
    drop_file,
    timespan,
)

N_ENTITIES = 40
ISINS = [f"XA{number:09d}{number % 10}" for number in range(30)]
EDGE_CASE_STRINGS = [None, "", " ", "N/A"]
NAMES = [
    "Añil Mills",
    "AÑIL MILLS",
    "Añil  Mills ",
    "Añil\u00a0Mills",
    "Anil Mill",
    "Öre",
    "x𝒳y",
]
SECTOR_NAMES = ["Ships", "SHIPS", " Ships\t", "\u001cShips\u00a0", "Rails"]
SUITES = [
    "corporate_action",
    "sector_reconciliation",
    "duplicate_timespan",
    "day_shift",
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Generate every input table, write it to `output_dir` and return the directory path."""
    generator = _TableGenerator(seed)
    return write_tables(
        output_dir, {name: getattr(generator, name)() for name in SCHEMAS}
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; tables missing from `rows_by_table` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _TableGenerator(Random):
    """Random row generator with one method named after each input table."""

    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives or [None])

    def entity(self) -> int:
        return self.randint(1, N_ENTITIES + 2)

    def isin(self) -> str | None:
        return self.mostly(self.choice(ISINS), f" {ISINS[0]}", *EDGE_CASE_STRINGS)

    def moment(self) -> datetime | None:
        offset = self.one(-17, -16, -15, -5, -4, -2, -1, 0, 0, 0, 1)
        return self.mostly(
            at(days=offset, hours=self.one(0, 0, 12), microseconds=self.one(0, 0, 1))
        )

    def volume(self) -> int | None:
        return self.mostly(self.randint(0, 9), None, 400)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)

    def import_runs(self) -> list[dict]:
        microsecond = timedelta(microseconds=1)
        intervals = [timedelta(minutes=m) for m in (0, 1, 7, 20, 20, 45, 600, 1500)]
        base_times = [
            at(days=-367),
            datetime(2026, 3, 8, 1),
            datetime(2026, 6, 27),
            at(days=-3),
            at(),
        ]
        end_times = []
        for end in base_times:
            for _ in range(30):
                end += self.choice(intervals) + self.one(0, 0, 1) * microsecond
                end_times.append(end)
        return [
            {
                "id": run_id,
                "start_time": self.mostly(
                    end
                    - timedelta(minutes=self.one(-1, 0, 3, 10))
                    - self.one(0, 1) * microsecond
                ),
                "end_time": self.mostly(end, end, None),
                "total_securities": self.one(5, 5, 9, None),
                "done_securities": self.one(5, 5, None),
                "no_of_cas": self.volume() if end.day % 7 else None,
                "import_after": self.mostly(end - timedelta(hours=self.one(-1, 1, 5))),
                "status": self.one(
                    *["success"] * 4, "failed", "SUCCESS", "success ", None
                ),
            }
            for run_id, end in zip(self.sample(range(1000), len(end_times)), end_times)
        ]

    def index_variations(self) -> list[dict]:
        client_by_variation = {1: 3, 2: 3, 3: 9, 4: 12, 5: None, 6: 77, 1441: 9}
        return [
            dict(
                variation_id=variation,
                client_id=client,
                client_name=self.mostly(f"c{client}"),
            )
            for variation, client in client_by_variation.items()
        ]

    def index_timespans(self) -> list[dict]:
        days = [
            day(offset) for offset in (-78, -77, -5, -4, -2, -1, -1, 0, 0, 0, 1)
        ] + [None]
        kinds = (
            ["Open"] * 4
            + ["Close"] * 4
            + ["Fixing", "Fixing", "Rebalance", "open", None]
        )
        variations = [1, 1, 2, 3, 4, 5, 6, 8, 1441, None]
        return [
            timespan(
                timespan_id,
                *map(self.choice, (variations, kinds, days, [1, 2, 3, None])),
            )
            for timespan_id in range(240)
        ]

    def timespan_members(self) -> list[dict]:
        rows = [
            {
                "timespan_id": self.randint(20, 244),
                "config_id": self.one(1, 2, 3, None),
                "security_id": self.mostly(listing_id, None, self.entity()),
                "listing_id": listing_id,
                "fraction": self.one(0.5, 0.5, 0.25, -0.75, 0.0, -0.0, None),
                "stock_exchange_id": self.one(8, 11, 72, None),
                "currency": self.one("GBP", "ZAR", "USD", None),
            }
            for listing_id in (self.entity() for _ in range(1800))
        ]
        return self.with_repeats(rows)

    def listings(self) -> list[dict]:
        return [
            {
                "listing_id": listing_id,
                "security_id": self.mostly(listing_id, self.entity()),
                "security_type": self.mostly(
                    "Common Stock", "common stock", "Fund", None
                ),
                "issuer_id": self.mostly(self.entity()),
            }
            for listing_id in range(1, N_ENTITIES + 1)
        ]

    def config_listings(self) -> list[dict]:
        rows = [
            {
                "config_id": self.one(1, 2, 3),
                "listing_id": self.entity(),
                "price_type": self.one(
                    "REALTIME", "REALTIME", "CLOSE", "Realtime", "OPENING", None
                ),
                "provider_query_id": self.one(6, 38, 22, None),
                "listing_currency_override": self.one(None, None, "", "GBP"),
            }
            for _ in range(300)
        ]
        return self.with_repeats(rows)

    def attribute_value(self, attr: Attribute):
        code_values = {
            "EconomyId": [1, 2, 3],
            "TradingStatus": [0, 1, 2],
            "IsEnabledForRealtime": [1, 1, 0],
            "StockExchangeId": [8, 8, 11, 72, 174],
            "Currency": ["GBX", "ZAC", "ILA", "KWF", "USD"],
        }
        text_values = {
            "ISIN": [*ISINS, f" {ISINS[0]}", "US0378331005", "US0378331005\n"],
            "Sedol": [
                "0263494",
                "B0YBKJ7",
                "BOYBKJ7",
                *map(str, range(1000000, 1000200)),
            ],
            "Name": NAMES,
            "HouseName": NAMES,
            "EconomyName": SECTOR_NAMES,
        }
        if attr.name in code_values:
            return self.mostly(self.choice(code_values[attr.name]))
        return self.mostly(
            self.choice(
                text_values.get(attr.name, ["A.X", "A.X", "a.x", "\uffff", "𝒳"])
            ),
            *EDGE_CASE_STRINGS,
        )

    def master_attributes(self) -> list[dict]:
        attrs = {
            attr.name: attr
            for attr in vars(catalog).values()
            if isinstance(attr, Attribute)
        }
        sources = {
            "ProviderSymbol": [6, 22, 38, 56],
            "TerminalTicker": [22],
            "HouseName": [42],
        }
        bounds = [*map(day, (-2000, -600, -5, -3, -2, -1, 0, 1, 4)), OPEN_END, None]
        rows = []
        for attr in attrs.values():
            for entity_id in range(1, N_ENTITIES + 2):
                for source in sources.get(attr.name, [1]):
                    open_periods = [(date(2020, 1, 1), OPEN_END)] * self.one(
                        0, 1, 1, 1, 1
                    )
                    random_periods = [
                        self.choices(bounds, k=2) for _ in range(self.one(0, 0, 1, 3))
                    ]
                    for period in open_periods + random_periods:
                        value = self.attribute_value(attr)
                        provider_query_id = self.mostly(source, source, None)
                        row = attribute(
                            attr, entity_id, value, *period, source=provider_query_id
                        )
                        if self.random() < 0.02:
                            row["entity_type"] = "issuer"
                        rows.append(row)
        return self.with_repeats(rows)

    def provider_actions(self) -> list[dict]:
        rows = [
            {
                "provider_event_id": self.mostly(
                    self.randint(1, 4), self.randint(5, 60)
                ),
                "provider_id": self.mostly(7, 4),
                "isin": self.isin(),
                "status_id": self.one(1, 2, 2, 2, 3, None),
                "last_updated_at": self.moment(),
            }
            for _ in range(500)
        ]
        return self.with_repeats(rows)

    def booked_actions(self) -> list[dict]:
        amounts = [
            "0.25",
            " -.5 ",
            "5.",
            "2.5e-01",
            "0,25",
            "NaN",
            "1d",
            "\t1",
            "1\n",
            ".",
            "٣",
        ]
        fields = [
            "gross_distribution_rate",
            "non_taxable_amount",
            "pid",
            "non_pid",
            "currency",
        ]
        return [
            {
                "action_id": action_id,
                "security_id": self.mostly(self.entity()),
                "provider_action_id": self.mostly(
                    self.randint(1, 4), None, self.randint(5, 60)
                ),
                "action_name": self.one("Dividend", "Merger", None),
                "effective_date": self.mostly(day(self.randint(-4, 8))),
                "dividend": self.mostly(
                    {name: self.choice(amounts + EDGE_CASE_STRINGS) for name in fields}
                ),
                "successor_id": self.one(None, None, self.entity()),
                "booked_at": self.moment(),
            }
            for action_id in range(250)
        ]

    def sector_facts(self) -> list[dict]:
        rows = [
            {
                "isin": self.mostly(self.isin(), f"XB{self.entity()}"),
                "econ_num": self.one(1, 2, 3, None),
                "econ_name": self.mostly(self.choice(SECTOR_NAMES)),
                "fact_date": self.mostly(day(self.randint(-8, 1))),
            }
            for _ in range(250)
        ]
        return self.with_repeats(rows)

    def action_line(self) -> str:
        effective_date = f"{day(self.one(-45, -1, 3, 4, 5, 6, 7, 8, 43, 44)):%Y%m%d}"
        fields = [
            self.one("", '""', "XZ0", *ISINS[:6]),
            self.one("A.X", "", " "),
            self.one(*NAMES, "Añl Mils", "Ore", "xy", "", '"Añil; ""B"""'),
            self.one(
                "stock merger", "demerger", "takeover", "Stock Merger", "dividend", ""
            ),
            self.one("delisting", "Delisting", "other", ""),
            self.one("confirmed", "confirmed", "Confirmed", "proposed", ""),
            self.mostly(
                effective_date, "20260230", "2026-09-17", " 20260917", "00000101", ""
            ),
            self.one("", '"a;b"', "#", "\\"),
        ]
        return ";".join(self.mostly(fields, fields[:7], [*fields, ""], [], [" "]))

    def status_document(self, report_date: date) -> str:
        checks = {
            "a": "clear",
            "b": self.one("4: CHECK", "check", "ERROR", "ERROR CHECK", "", "é"),
        }
        timestamp_field = f'"timestamp": "{report_date} 10:00:00"'
        valid_json = json.dumps(
            {"timestamp": f"{report_date} 10:00:00", "checks": checks}, indent=2
        )
        edge_case_checks = [
            "{}",
            "[]",
            "null",
            '"x"',
            '{"a": 1}',
            '{"a": null}',
            '{"a": 1, "a": "CHECK"}',
        ]
        return self.one(
            *[valid_json] * 5,
            *(
                f'{{{timestamp_field}, "checks": {value}}}'
                for value in edge_case_checks
            ),
            *("", "null", valid_json[:-2]),
            *(
                f"{valid_json} x",
                f"{valid_json},{valid_json}",
                f"[{valid_json}]",
                f"{valid_json}]}}",
            ),
            valid_json.replace(str(report_date), "2026-01-01"),
            valid_json.replace('"', "'"),
            json.dumps({"checks": checks}),
        )

    def drop_files(self) -> list[dict]:
        contents = {}
        for feed in ("plain", "_hidden", "..", "a b+c%20é*:=[x]"):
            for file_date in map(day, [*self.sample([-6, -5, -4, -2, 0], 3), -1]):
                lines = [
                    HEADER,
                    *(self.action_line() for _ in range(self.mostly(40, 0))),
                ]
                content = self.one("\n", "\r\n").join(lines) + self.one("\n", "")
                contents[f"actions/{feed}/corporateactions-{file_date}.csv"] = content
        contents[f"actions/silent/corporateactions-{day(-1)}.csv"] = ""
        for path in (
            "a/corporateactions-2026-02-30.csv",
            "a/b/corporateactions-2026-09-15.csv",
        ):
            contents[f"actions/{path}"] = f"{HEADER}\n{self.action_line()}\n"
        for desk in range(12):
            for report_date in (day(-1), day(0), "2026-13-01"):
                for suite in self.sample(
                    [*SUITES, "import_health", "other"], self.one(1, 5, 6)
                ):
                    document = self.status_document(report_date)
                    contents[f"status/desk {desk}/{report_date}/{suite}.json"] = (
                        document
                    )
        return [drop_file(path, content) for path, content in contents.items()]

    def static_data(self) -> list[dict]:
        holidays = [day(offset) for offset in (-47, -43, -2, 3, 5, 5, 6, 41, 42)] + [
            None
        ]
        mics = [
            (8, "XAAA", 0),
            (8, "XBBB", 9),
            (8, "XBBB", 5),
            (11, None, 9),
            (72, "XOLD", -1),
        ]
        rates = [
            ("GBX", "GBP"),
            ("GBX", "GBP"),
            ("ZAC", "ZAR"),
            ("ZAC", "USD"),
            ("ILA", None),
        ]
        return [
            *(
                {"kind": "holiday", "calendar_id": 134, "holiday": holiday}
                for holiday in holidays
            ),
            {"kind": "holiday", "calendar_id": 7, "holiday": day(1)},
            *(
                dict(
                    kind="mic",
                    stock_exchange_id=x,
                    mic=mic,
                    valid_from=day(-9),
                    valid_to=day(end),
                )
                for x, mic, end in mics
            ),
            *(
                dict(kind="rate", currency_from=a, currency_to=b, factor=0.01)
                for a, b in rates
            ),
        ]
