"""Business rules for the checks: thresholds, IDs and code lists, with the desk's defaults."""

import tomllib
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date, time

# Default business date and time of day that a query checks.
DEFAULT_AS_OF = date(2026, 9, 16)
DEFAULT_CHECK_TIME = time(19, 30)

# Snapshot types of an index variation.
OPEN = "Open"
CLOSE = "Close"
REBALANCE = "Rebalance"
FIXING = "Fixing"
LIVE_TYPES = (OPEN, REBALANCE, FIXING)


@dataclass(frozen=True)
class ImportLimits:
    """Per-run and daily alert thresholds for the corporate-action importer."""

    lookback_days: int = 2
    history_days: int = 365
    max_run_minutes: int = 10
    max_gap_minutes: int = 20
    max_deviations: float = 2.0
    # Whether the volume baseline includes the days being checked.
    baseline_includes_recent: bool = True


@dataclass(frozen=True)
class ActionRules:
    """Rules for identifying corporate actions that require a notice or are late."""

    provider_id: int = 7
    confirmed_status_id: int = 2
    cancelled_status_id: int = 3
    horizon_weekdays: int = 3
    booking_hours: int = 24
    calendar_id: int = 134
    calendar_reach_weekdays: int = 30
    notice_business_days: int = 3
    # Keywords that flag an action as requiring a notice; 'merger' also matches demergers.
    notice_types: tuple[str, ...] = ("merger", "takeover")
    notice_categories: tuple[str, ...] = ("delist",)
    min_file_kb: float = 100.0


@dataclass(frozen=True)
class SectorRules:
    """Rules for reconciling provider sector facts with the master and merging them into it."""

    fresh_days: int = 4
    master_source: int = 1


@dataclass(frozen=True)
class PricingRules:
    """Rules for a listing's expected price source and currency override."""

    default_source: int = 6
    alternative_source: int = 38
    # Exchanges whose real-time prices come from the alternative source.
    alternative_exchanges: tuple[int, ...] = (72, 64, 83, 79, 90, 95, 88, 105, 8, 70)
    # Currencies used as overrides, and the quote currencies that require an override.
    override_currencies: tuple[str, ...] = ("CNH", "GBP", "KWD", "ILS", "ZAR")
    minor_currencies: tuple[str, ...] = ("CNY", "GBX", "ILA", "KWF", "ZAC")


@dataclass(frozen=True)
class IdentifierRules:
    """Securities in scope and trusted sources for the identifier checks."""

    security_type: str = "Common Stock"
    master_source: int = 1
    terminal_source: int = 22
    house_source: int = 42
    ric_source: int = 56
    # String comparison modes; see `indexwarden.functions.text.TEXT_NORMALIZERS`.
    symbol_comparison: str = "exact"
    name_comparison: str = "ignore_case"
    name_snapshot_types: tuple[str, ...] = LIVE_TYPES


@dataclass(frozen=True)
class FixingRules:
    """Rules for selecting the rebalance fixings whose members must have complete master data."""

    since: date = date(2026, 7, 1)
    client_ids: tuple[int, ...] = (9, 12, 20, 31, 32)
    excluded_variations: tuple[int, ...] = (1441, 2039, 2152)
    excluded_exchanges: tuple[int, ...] = (174, 180)
    report_unknown_exchange: bool = True


@dataclass(frozen=True)
class Settings:
    """Top-level configuration: all rules and the client whose indexes the daily suites check."""

    client_id: int = 3
    # Models train on data before this date and score data from this date onward.
    training_cutoff: date = date(2026, 7, 1)
    imports: ImportLimits = ImportLimits()
    actions: ActionRules = ActionRules()
    sectors: SectorRules = SectorRules()
    pricing: PricingRules = PricingRules()
    identifiers: IdentifierRules = IdentifierRules()
    fixings: FixingRules = FixingRules()

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Return the defaults overridden by a TOML document with one table per rule group."""
        return _apply_overrides(cls(), tomllib.loads(text))


def _apply_overrides(rules, overrides: dict):
    unknown_keys = overrides.keys() - {field.name for field in fields(rules)}
    if unknown_keys:
        raise ValueError(
            f"unknown settings for {type(rules).__name__}: {sorted(unknown_keys)}"
        )
    changes = {
        name: _coerce_to_default_type(getattr(rules, name), name, value)
        for name, value in overrides.items()
    }
    return replace(rules, **changes)


def _coerce_to_default_type(default, name: str, value):
    """Coerce a TOML value to the type of the default it overrides."""
    if is_dataclass(default) and isinstance(value, dict):
        return _apply_overrides(default, value)
    if (type(value), type(default)) in ((list, tuple), (int, float)):
        return type(default)(value)
    if type(value) is not type(default):
        raise ValueError(
            f"setting {name} must be of type {type(default).__name__}: {value!r}"
        )
    return value


DEFAULTS = Settings()
