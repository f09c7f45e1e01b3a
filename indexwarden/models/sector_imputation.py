"""Impute a security's sector from its name tokens and industry code.

The model is naive Bayes, stored as a table of counts. This makes leave-one-out prediction cheap:
a security's own label is subtracted from the counts before scoring, so it cannot leak into that
security's prediction.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexwarden.functions.logic import is_true
from indexwarden.master.catalog import INDUSTRY_CODE, NAME
from indexwarden.master.snapshots import get_master_snapshot
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.joins import lookup
from indexwarden.sectors.reconciliation import get_sector_code_ranges
from indexwarden.sources.tables import Tables
from indexwarden.storage.job_runs import JobRun
from indexwarden.storage.scratch import materialize

# Pseudocount, in securities, that smooths each feature's sector distribution toward the prior.
SMOOTHING = 2.0

# Feature assigned to every security; its counts give the prior sector distribution.
_WILDCARD = ""


def impute_sectors(tables: Tables, as_of: date, job_run: JobRun) -> DataFrame:
    """Predict sectors and write each security's `known_num`, `predicted_num` and `confidence`.

    Leave-one-out accuracy on securities with a known sector is recorded in the job run's metadata.
    """
    features = materialize(_extract_features(tables, as_of), "sector-clues")
    securities = features.where(F.col("clue") == _WILDCARD).select(
        "security_id", "known_num"
    )
    scores = _score_sectors(features, job_run.write("model", _count_features(features)))
    predictions = securities.join(_select_top_sectors(scores), "security_id", "left")
    saved_predictions = job_run.write("sectors", predictions)
    is_correct = is_true(F.col("predicted_num") == F.col("known_num")).cast("int")
    metrics = saved_predictions.where(F.col("known_num").isNotNull()).agg(
        F.count("*").alias("n_held_out"), F.avg(is_correct).alias("held_out_accuracy")
    )
    job_run.finish(**metrics.first().asDict())
    return saved_predictions


def _extract_features(tables: Tables, as_of: date) -> DataFrame:
    """Return each listed security's distinct features (`clue`) with its known sector."""
    master = get_master_snapshot(tables, as_of)
    securities = tables.listings.select("security_id").distinct()
    name_tokens = F.regexp_extract_all(F.lower(NAME.column), F.lit(r"[\p{L}\p{N}]+"), 0)
    industry_token = F.concat(F.lit("#"), INDUSTRY_CODE.column)
    features = (
        securities.withColumn("clue", F.lit(_WILDCARD))
        .union(NAME.rows(master).select("security_id", F.explode(name_tokens)))
        .union(INDUSTRY_CODE.rows(master).select("security_id", industry_token))
    )
    labels = securities.join(
        get_sector_code_ranges(master), "security_id", "left"
    ).select("security_id", F.col("highest").alias("known_num"))
    return lookup(features.dropna().distinct(), labels, ["security_id"], "inner")


def _count_features(features: DataFrame) -> DataFrame:
    """Count labelled securities per feature and sector, with per-sector and overall totals."""
    labelled = features.where(F.col("known_num").isNotNull()).withColumnRenamed(
        "known_num", "sector"
    )
    securities = labelled.where(F.col("clue") == _WILDCARD)
    sector_sizes = securities.groupBy("sector").agg(F.count("*").alias("n_in_sector"))
    return lookup(
        labelled.groupBy("clue", "sector").agg(F.count("*").alias("n_with_clue")),
        sector_sizes.withColumn("n_labelled", securities.agg(F.count("*")).scalar()),
        ["sector"],
    )


def _score_sectors(features: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute each security's unnormalized log posterior for sectors seen in other securities."""
    own_count = is_true(F.col("known_num") == F.col("sector")).cast("int")
    leave_one_out_count = F.col("n_with_clue") - own_count
    prior = (F.col("n_in_sector") - own_count) / (
        F.col("n_labelled") - F.col("known_num").isNotNull().cast("int")
    )
    # Smoothed log-likelihood ratio of a feature, omitting the term common to all sectors. It is
    # zero for sectors never seen with the feature, so those pairs need no rows.
    log_ratio = F.log1p(leave_one_out_count / (prior * SMOOTHING))
    # Every security has the `_WILDCARD` feature, so joining on it would be skewed. Pass its counts
    # (one row per sector) to all tasks through a scalar subquery instead.
    is_wildcard = F.col("clue") == _WILDCARD
    sectors = (
        counts.where(is_wildcard)
        .drop("clue")
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    priors = features.where(is_wildcard).withColumn("sectors", sectors)
    return (
        features.where(~is_wildcard)
        .join(counts, "clue")
        .unionByName(priors.select(*features.columns, F.inline("sectors")))
        .where(leave_one_out_count > 0)
        .groupBy("security_id", "sector")
        .agg(
            F.sum(F.when(is_wildcard, F.log(prior)).otherwise(log_ratio)).alias("score")
        )
    )


def _select_top_sectors(scores: DataFrame) -> DataFrame:
    top_score = F.max("score").over(Window.partitionBy("security_id"))
    # Round so that floating-point summation order does not break ties between sectors.
    relative_odds = scores.withColumn(
        "odds", F.round(F.exp(F.col("score") - top_score), 9)
    )
    top_sectors = get_latest_per_key(
        relative_odds, ["security_id"], ["odds", "sector"], F.sum("odds").alias("all")
    )
    return top_sectors.select(
        "security_id",
        F.col("sector").alias("predicted_num"),
        (F.col("odds") / F.col("all")).alias("confidence"),
    )
