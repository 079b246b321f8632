"""Streaming sinks and helpers for running streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wishlens.scaling.joins import join_null_safe
from wishlens.scaling.scratch import materialize, release
from wishlens.scaling.sizes import get_shuffle_partitions
from wishlens.sources.tables import StoredTable


@dataclass(frozen=True)
class Stream:
    """A runnable streaming job with its sink and checkpoint. ``look_for_input`` optionally polls for new input."""

    spark: SparkSession
    writer: DataStreamWriter
    look_for_input: Callable[[], None] = lambda: None

    def drain(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self._run(self.writer.trigger(availableNow=True))

    def keep_running(self, interval_seconds: float = 60) -> None:
        """Process new input at a fixed trigger interval until the query is stopped."""
        self._run(
            self.writer.trigger(processingTime=f"{interval_seconds:f} seconds"),
            interval_seconds,
        )

    def _run(
        self, writer: DataStreamWriter, interval_seconds: float | None = None
    ) -> None:
        self.look_for_input()
        with ExitStack() as cleanup:
            for name, value in self._settings().items():
                if self.spark.conf.get(name, None) is None:
                    self.spark.conf.set(name, value)
                    cleanup.callback(self.spark.conf.unset, name)
            query = writer.start()
            cleanup.callback(query.stop)
            while query.awaitTermination(interval_seconds) is False:
                self.look_for_input()

    def _settings(self) -> dict[str, str]:
        """Return the Spark configs to apply while the query runs, unless already set on the session."""
        return {
            # State is unbounded without a watermark, so store it on disk instead of on the heap.
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            # By default, Spark launches a separate listing task for each file or bucket in a micro-batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }


class BucketedTable:
    """A stored table that a stream upserts into by key. The first micro-batch creates it.

    Rows are hash-bucketed on ``bucket_by``, a subset of the key columns, with one bucket per shuffle partition. Each
    micro-batch reads and writes only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        self.stored = StoredTable(spark, path)
        self._key = key
        self._bucket_by = bucket_by or key
        self._bucket = f"pmod(xxhash64({', '.join(self._bucket_by)}), {get_shuffle_partitions(spark)})"

    def rows_like(self, batch: DataFrame) -> DataFrame:
        """Return the stored rows that match ``batch`` on ``bucket_by``. ``batch`` must have the table's schema."""
        if not self.stored.exists():
            return batch.limit(0)
        return join_null_safe(
            self.stored.read(around=batch),
            batch.select(*self._bucket_by),
            self._bucket_by,
            "semi",
        )

    def upsert(self, df: DataFrame, tag: str | None = None) -> None:
        """Upsert ``df`` by key, unless the latest write already has this tag."""
        if not self.stored.exists():
            self.stored.replace(df, self._key, tag=tag, split_by=self._bucket)
        elif not self.stored.written_by(tag):
            self.stored.upsert(df, tag=tag)


def append_to_parquet(df: DataFrame, target: str, name: str) -> Stream:
    """Append each row exactly once to the Parquet directory ``<target>/<name>``."""
    writer = (
        _create_checkpointed_writer(df, target, name)
        .format("parquet")
        .option("path", f"{target}/{name}")
    )
    return Stream(df.sparkSession, writer)


def apply_batches(
    df: DataFrame, target: str, name: str, handler: Callable[[DataFrame, str], None]
) -> Stream:
    """Call ``handler`` with each micro-batch's new or updated rows and a tag. The last batch may be replayed.

    Each batch is materialized first, so that ``handler`` can read it several times without recomputing it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        materialized = materialize(batch)
        handler(materialized, f"batch-{batch_id}")
        release(materialized)

    return Stream(
        df.sparkSession,
        _create_checkpointed_writer(df, target, name)
        .outputMode("update")
        .foreachBatch(process_batch),
    )


def _create_checkpointed_writer(
    df: DataFrame, target: str, name: str
) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{target}/checkpoints/{name}")
