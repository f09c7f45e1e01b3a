"""Entry points for running master data queries on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from indexwarden.master import history, identifiers, names, orphans, snapshots
from indexwarden.settings import DEFAULT_AS_OF, DEFAULTS, Settings
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import resolve_output_folder


def security_attributes_wide(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the security master on `as_of` in wide format, keeping all conflicting values."""
    return snapshots.pivot_security_attributes(
        Tables.from_folder(spark, data_dir), as_of
    )


def listing_exchange_lookup(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Look up each listing's exchange and market code, flagging missing mappings."""
    return snapshots.resolve_listing_exchanges(
        Tables.from_folder(spark, data_dir), as_of
    )


def attribute_daily_changes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return attributes that were added, removed or changed since the previous day."""
    return snapshots.find_daily_changes(
        Tables.from_folder(spark, data_dir).master_attributes, as_of
    )


def attribute_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of overlapping validity periods per attribute, flagging conflicting values."""
    return history.find_overlaps(Tables.from_folder(spark, data_dir).master_attributes)


def attribute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps between an attribute's validity periods."""
    return history.find_gaps(Tables.from_folder(spark, data_dir).master_attributes)


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute's coverage, nulls, blanks, duplicates and invalid periods."""
    return history.profile_attributes(
        Tables.from_folder(spark, data_dir).master_attributes
    )


def identifier_format_check(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return ISINs and SEDOLs with an invalid format or check digit."""
    return identifiers.find_format_errors(
        Tables.from_folder(spark, data_dir).master_attributes, as_of
    )


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which multiple securities or listings shared an identifier."""
    return identifiers.find_collisions(
        Tables.from_folder(spark, data_dir).master_attributes
    )


def frequent_identifier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely placeholder identifiers by their frequency."""
    return identifiers.find_frequent_values(
        Tables.from_folder(spark, data_dir).master_attributes
    )


def security_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster securities that are transitively linked by shared ISINs and SEDOLs."""
    return identifiers.build_identity_clusters(Tables.from_folder(spark, data_dir))


def name_difference_grades(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the match grade and edit distance between each security's master and house names."""
    master = Tables.from_folder(spark, data_dir).master_attributes
    return names.grade_name_pairs(master, as_of, settings.identifiers)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timespan, variation, listing and security IDs that are referenced but do not exist."""
    return orphans.find_orphans(Tables.from_folder(spark, data_dir))
