"""Attribute definitions and the key and value columns of the security master."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexwarden.operators.attributes import Attribute

# The composite key of an attribute's history, and the value columns (each row populates one).
SERIES_KEY = ("entity_type", "entity_id", "name", "provider_query_id")
VALUE_COLUMNS = (
    "string_value",
    "int_value",
    "bool_value",
    "currency",
    "stock_exchange_id",
)

COMPANY_ID = Attribute("issuer", "CompanyId", "company_id")
COUNTRY_OF_CLASSIFICATION = Attribute(
    "issuer", "CountryOfClassification", "country_of_classification"
)
COUNTRY_OF_DOMICILE = Attribute("issuer", "CountryOfDomicile", "country_of_domicile")
MARKET_SEGMENT = Attribute("issuer", "MarketSegment", "market_segment")
REGION = Attribute("issuer", "Region", "region")

ISIN = Attribute("security", "ISIN", "isin")
NAME = Attribute("security", "Name", "security_name")
HOUSE_NAME = Attribute("security", "HouseName", "house_name")
COUNTRY = Attribute("security", "Country", "country")
ECONOMY_ID = Attribute("security", "EconomyId", "economy_id", stored_in="int_value")
ECONOMY_NAME = Attribute("security", "EconomyName", "economy_name")
INDUSTRY_CODE = Attribute("security", "IndustryCode", "industry_code")

STOCK_EXCHANGE_ID = Attribute(
    "listing", "StockExchangeId", "stock_exchange_id", stored_in="stock_exchange_id"
)
CURRENCY = Attribute("listing", "Currency", "currency", stored_in="currency")
TRADING_STATUS = Attribute(
    "listing", "TradingStatus", "trading_status", stored_in="int_value"
)
RIC = Attribute("listing", "RIC", "ric")
SEDOL = Attribute("listing", "Sedol", "sedol")
NON_BLANK_SEDOL = Attribute("listing", "Sedol", "sedol", blank_is_missing=True)
EXCHANGE_TICKER = Attribute("listing", "ExchangeTicker", "exchange_ticker")
TERMINAL_TICKER = Attribute("listing", "TerminalTicker", "terminal_ticker")
HOUSE_SYMBOL = Attribute("listing", "HouseSymbol", "house_symbol")
SHARE_CLASS_ID = Attribute("listing", "ShareClassId", "share_class_id")
PROVIDER_SYMBOL = Attribute("listing", "ProviderSymbol", "symbol")

REALTIME_ENABLED = Attribute(
    "variation", "IsEnabledForRealtime", "realtime_enabled", stored_in="bool_value"
)


def get_attribute_names() -> list[str]:
    """Return the sorted names of the attributes above, which are the only ones checks read."""
    return sorted(
        {value.name for value in globals().values() if isinstance(value, Attribute)}
    )


def value_as_text() -> Column:
    """Coalesce a master row's value columns into a single string column."""
    return F.coalesce(*[F.col(name).cast("string") for name in VALUE_COLUMNS])
