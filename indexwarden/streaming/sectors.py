"""Streaming monitor for sector reconciliation breaks."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.master.catalog import ECONOMY_ID, ISIN
from indexwarden.operators.frames import cached
from indexwarden.operators.grouping import get_latest_per_key
from indexwarden.operators.validity import valid_on
from indexwarden.sectors.reconciliation import filter_valid_facts
from indexwarden.sources.tables import Tables
from indexwarden.storage.scratch import materialize
from indexwarden.streaming.change_log import ChangeLog
from indexwarden.streaming.monitor import Monitor, with_state_partitions

_BREAKS_SCHEMA = (
    "security_id bigint, isin string, fact_date date, provider_num int, master_num int"
)
_N_BUCKETS = 1024


def break_monitor(
    facts: DataFrame,
    tables: Tables,
    as_of: date | Callable[[], date],
    folder: str,
    n_state_partitions: int | None = None,
) -> Monitor:
    """Track securities whose master data on `as_of` lacks the provider's latest sector code.

    The state holds one fact per ISIN, with one partition per core by default. Each batch reconciles
    only its own ISINs against the master data at processing time and appends the changes. For a
    monitor that runs for multiple days, pass `as_of` as a callable that returns the date.
    """
    code_cache = _MasterCodeCache(tables, as_of if callable(as_of) else lambda: as_of)
    breaks = ChangeLog(tables.spark, f"{folder}/breaks", _BREAKS_SCHEMA, ["isin"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 cannot reuse a cached batch that retains the aggregation's sort order.
        with cached(batch_df.repartition("isin")) as updates:
            breaks.record(
                batch_id, updates, _find_breaks(code_cache.around(updates), updates)
            )

    n_state_partitions = (
        n_state_partitions or tables.spark.sparkContext.defaultParallelism
    )
    facts = filter_valid_facts(with_state_partitions(facts, n_state_partitions))
    latest_facts = get_latest_per_key(facts, ["isin"], ["fact_date", "econ_num"])
    writer = latest_facts.writeStream.outputMode("update").foreachBatch(process_batch)
    return Monitor(folder, writer, breaks.read)


class _MasterCodeCache:
    """Cache of master ISINs and sector codes, refreshed when the date or master files change."""

    def __init__(self, tables: Tables, get_as_of: Callable[[], date]):
        self._tables, self._today = tables, get_as_of
        self._cut_from = self._codes = None

    def around(self, facts: DataFrame) -> DataFrame:
        """Return all codes in the facts' ISIN buckets; sorting by bucket enables data skipping."""
        master = self._tables.master_attributes
        as_of = self._today()
        cache_key = (as_of, frozenset(master.inputFiles()))
        if cache_key != self._cut_from:
            valid_df = master.where(valid_on(as_of))
            isins = ISIN.values(valid_df).dropna().withColumn("bucket", _isin_bucket())
            codes = isins.join(
                ECONOMY_ID.values(valid_df), "security_id", "left"
            ).orderBy("bucket")
            self._cut_from, self._codes = cache_key, materialize(codes, "master-codes")
        buckets = [
            bucket for (bucket,) in facts.select(_isin_bucket()).distinct().collect()
        ]
        return self._codes.where(f"bucket IN ({', '.join(map(str, buckets or [-1]))})")


def _isin_bucket() -> Column:
    return F.pmod(F.hash("isin"), F.lit(_N_BUCKETS))


def _find_breaks(master_codes: DataFrame, facts: DataFrame) -> DataFrame:
    return (
        master_codes.join(facts, "isin")
        .groupBy(
            "security_id", "isin", "fact_date", F.col("econ_num").alias("provider_num")
        )
        .agg(
            F.max("economy_id").alias("master_num"),
            F.count_if(F.col("economy_id") == F.col("econ_num")).alias("n_equal"),
        )
        .where(F.col("n_equal") == 0)
        .drop("n_equal")
    )
