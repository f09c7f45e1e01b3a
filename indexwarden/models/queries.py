"""Entry points for running model-based checks on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.models.import_runs import train_duration_model, train_failure_model
from indexwarden.models.sector_imputation import impute_sectors
from indexwarden.models.unusual_listings import rank_unusual_listings
from indexwarden.models.volume_forecast import forecast_volumes
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder


def import_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare weekday volumes since the training cutoff with forecasts and prediction intervals."""
    runs = Tables.from_folder(spark, data_dir).import_runs
    return forecast_volumes(runs, settings.training_cutoff)


def suspicious_master_records(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank valid listings by peer group anomaly score and report the top contributing feature."""
    return rank_unusual_listings(Tables.from_folder(spark, data_dir), as_of)
