"""Replay historical data through a monitor to backfill or backtest it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexwarden.sources.drop_folder import restore_drop_folder, watch_drop_folder
from indexwarden.sources.tables import Tables
from indexwarden.storage import files
from indexwarden.storage.scratch import new_scratch_path
from indexwarden.streaming.monitor import Monitor, read_inbox_stream


class Replay:
    """Streams that deliver every stored row exactly once, unchanged and in arbitrary order.

    Rows are split into `n_deliveries` chunks, and the monitor stops after each one. This exercises
    the conditions a live monitor must handle: rows arriving months late, and restarts.
    """

    def __init__(self, tables: Tables, n_deliveries: int = 3):
        self._tables = tables
        self._n_deliveries = n_deliveries
        self._deliverers: list[Callable[[int], None]] = []
        self.folder = new_scratch_path(tables.spark, "replay")

    def rows(self, table: str) -> DataFrame:
        """Stage an input table for replay and return it as a stream."""
        spark = self._tables.spark
        source_df = getattr(self._tables, table)
        staging_dir = f"{self.folder}/waiting/{table}"
        inbox = f"{self.folder}/inbox"
        staged_df = source_df.withColumn(
            "delivery", self._delivery_of(*source_df.columns)
        )
        staged_df.write.partitionBy("delivery").parquet(staging_dir)
        files.make_folder(spark, f"{inbox}/{table}")

        def deliver(delivery_id: int) -> None:
            partition_path = f"{staging_dir}/delivery={delivery_id}"
            if files.exists(spark, partition_path):
                files.commit_path(
                    spark, partition_path, f"{inbox}/{table}/{delivery_id}"
                )

        self._deliverers.append(deliver)
        return read_inbox_stream(spark, inbox, table)

    def files(self, drop_files: DataFrame) -> DataFrame:
        """Stream archived files by restoring them to a watched drop folder."""
        spark = self._tables.spark
        drop_dir = f"{self.folder}/drop"
        files.make_folder(spark, drop_dir)

        def deliver(delivery_id: int) -> None:
            delivery_files = drop_files.where(
                self._delivery_of("file_path") == delivery_id
            )
            restore_drop_folder(delivery_files, drop_dir)

        self._deliverers.append(deliver)
        return watch_drop_folder(spark, drop_dir)

    def run(self, monitor: Monitor) -> DataFrame:
        """Run a monitor built on these streams after each delivery and return its final result."""
        for delivery_id in range(self._n_deliveries):
            for deliver in self._deliverers:
                deliver(delivery_id)
            monitor.catch_up()
        return monitor.result()

    def _delivery_of(self, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(self._n_deliveries))
