"""Holiday, market code and fixed currency rate lookups from the `static_data` table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexwarden.operators.validity import valid_on


def get_holidays(static_data_df: DataFrame, calendar_id: int) -> DataFrame:
    """Return the `holiday` dates for the given calendar."""
    is_calendar_holiday = (F.col("kind") == "holiday") & (
        F.col("calendar_id") == calendar_id
    )
    return static_data_df.where(is_calendar_holiday).select("holiday")


def get_market_codes(static_data_df: DataFrame, as_of: date) -> DataFrame:
    """Return the distinct (`stock_exchange_id`, `mic`) pairs valid on `as_of`."""
    codes_df = static_data_df.where((F.col("kind") == "mic") & valid_on(as_of))
    return codes_df.select("stock_exchange_id", "mic").distinct()


def get_constant_rates(static_data_df: DataFrame) -> DataFrame:
    """Return the fixed conversion `factor` from each quote `currency` to its `currency_to`."""
    rates_df = static_data_df.where(F.col("kind") == "rate")
    return rates_df.select(
        F.col("currency_from").alias("currency"), "currency_to", "factor"
    )
