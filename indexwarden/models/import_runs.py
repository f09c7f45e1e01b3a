"""Models that predict an import run's duration and failure risk.

Both are trained on runs that ended before a cutoff date, saved with the job run, and reloaded to
score the later runs. Holdout metrics are recorded in the job run's metadata.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.functions.dates import seconds_between, time_literal
from indexwarden.imports.runs import is_unsuccessful, run_duration_seconds
from indexwarden.storage.job_runs import JobRun


def train_duration_model(runs: DataFrame, cutoff: date, job_run: JobRun) -> DataFrame:
    """Fit a linear regression of duration on workload and return each holdout run's residual."""
    train_df, test_df = _split_at_cutoff(_get_runs_with_duration(runs), cutoff)
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6)
    examples = train_df.withColumns(
        {"label": run_duration_seconds(), "weight": F.lit(1)}
    )
    regression.fit(_build_training_data(examples, _workload_features(), [0.0])).save(
        job_run.path("model")
    )

    scores = job_run.write("scores", score_durations(test_df, job_run.path("model")))
    mean_duration = train_df.agg(F.avg(run_duration_seconds())).scalar()
    metrics = scores.withColumn("constant", mean_duration).agg(
        F.avg(F.abs("excess_seconds")).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("actual_seconds") - F.col("constant"))).alias(
            "error_of_constant"
        ),
    )
    job_run.finish(**metrics.first().asDict())
    return scores


def score_durations(runs: DataFrame, model_path: str) -> DataFrame:
    """Return each run's actual, expected and excess seconds using a saved duration model."""
    features_df = _get_runs_with_duration(runs).withColumn(
        "features", array_to_vector(F.array(*_workload_features()))
    )
    return (
        LinearRegressionModel.load(model_path)
        .transform(features_df)
        .select(
            "id",
            run_duration_seconds().alias("actual_seconds"),
            F.col("prediction").alias("expected_seconds"),
            (run_duration_seconds() - F.col("prediction")).alias("excess_seconds"),
        )
    )


def train_failure_model(runs: DataFrame, cutoff: date, job_run: JobRun) -> DataFrame:
    """Fit a logistic regression on features known at run start and score holdout failure risk."""
    train_df, test_df = _split_at_cutoff(
        runs.where(F.col("start_time").isNotNull()), cutoff
    )
    regression = LogisticRegression(
        weightCol="weight", family="binomial", regParam=0.003, tol=1e-4
    )
    # Pre-aggregate identical examples so the solver iterates over a bounded table, not the run log.
    examples = (
        train_df.withColumns(_raw_start_features())
        .groupBy(*_raw_start_features(), is_unsuccessful().alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    regression.fit(
        _build_training_data(examples, _failure_features(), [0.0, 1.0])
    ).save(job_run.path("model"))

    scores = job_run.write("scores", score_failures(test_df, job_run.path("model")))
    has_both_classes = scores.select("failed").distinct().count() == 2
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    labelled = scores.withColumn("label", F.col("failed").cast("double"))
    job_run.finish(
        area_under_roc=evaluator.evaluate(labelled) if has_both_classes else None
    )
    return scores


def score_failures(runs: DataFrame, model_path: str) -> DataFrame:
    """Return each started run's `failed` flag and the `risk` predicted by a saved failure model."""
    features = array_to_vector(F.array(*_failure_features()))
    features_df = runs.withColumns(_raw_start_features()).withColumn(
        "features", features
    )
    scored = LogisticRegressionModel.load(model_path).transform(features_df)
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select("id", is_unsuccessful().alias("failed"), risk.alias("risk"))


def _split_at_cutoff(runs: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("end_time") < time_literal(cutoff)
    return runs.where(is_before_cutoff), runs.where(~is_before_cutoff)


def _get_runs_with_duration(runs: DataFrame) -> DataFrame:
    timed_runs = runs.where(F.col("end_time") > F.col("start_time"))
    return timed_runs.dropna(subset=["total_securities", "no_of_cas"])


def _workload_features() -> list[Column]:
    return [F.col("total_securities").cast("double"), F.col("no_of_cas").cast("double")]


def _raw_start_features() -> dict[str, Column]:
    """Return the start hour, plus security count and backlog minutes in 0.1-wide log buckets."""

    def log_bucket(value: Column) -> Column:
        return F.when(value > 0, F.floor(F.log1p(value) * 10) / 10).when(
            value <= 0, 0.0
        )

    return {
        "hour": F.hour("start_time"),
        "due": log_bucket(F.col("total_securities").cast("double")),
        "backlog": log_bucket(
            seconds_between(F.col("import_after"), F.col("start_time")) / 60
        ),
    }


def _failure_features() -> list[Column]:
    """Encode `_raw_start_features` as a one-hot hour and numeric values with null indicators."""
    features = [F.expr(f"double(hour = {hour})") for hour in range(24)]
    for value in (F.col("due"), F.col("backlog")):
        features += [F.coalesce(value, F.lit(0.0)), value.isNull().cast("double")]
    return features


def _build_training_data(
    examples: DataFrame, features: Sequence[Column], prior_labels: Sequence[float]
) -> DataFrame:
    """Vectorize the examples and add prior rows of near-zero weight to handle empty input."""
    observed = examples.select(
        F.array(*features), F.col("label").cast("double"), "weight"
    )
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)),
        F.explode(F.lit(list(prior_labels))),
        F.lit(1e-6),
    )
    train_df = observed.union(prior).toDF("features", "label", "weight")
    return train_df.withColumn("features", array_to_vector(F.col("features")))
