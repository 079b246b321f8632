"""Versioned Parquet tables with atomic overwrites and upserts.

Each write goes to a new directory and is committed by a small numbered manifest that lists the table's
directories. A failed job leaves the table unchanged, a job can read a table while overwriting it, and no files
are ever deleted. Each table supports only one writer at a time.

A table that receives upserts can be partitioned with ``split_by``, for example by month or hash bucket. A batch then
reads only the partitions it touches, and only partitions with updates are joined against those updates.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wishlens.scaling.folders import Folder
from wishlens.scaling.joins import join_dimension, join_null_safe, split_by_bloom_filter
from wishlens.scaling.sizes import fits_broadcast

# Number of accumulated upserts that triggers compaction into a new base snapshot.
MAX_UPDATES = 50


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    key: list[str]
    partition_by: list[str]
    base: str
    updates: list[str]
    tag: str | None
    split_by: str | None = None
    updated_parts: list[int] = field(default_factory=list)


class StoredTable:
    """A versioned, merge-on-read Parquet table at a path.

    A write can include a ``tag`` identifying its run or micro-batch, which lets a restarted job detect
    work that is already committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")
        self._seen = 0
        self._listed_base: dict[str, DataFrame] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def written_by(self, tag: str | None) -> bool:
        """Return whether the latest commit has this tag. Untagged commits never match."""
        version = self._latest() if tag else None
        return version is not None and version.tag == tag

    def read(
        self,
        filter_df: DataFrame | None = None,
        around: DataFrame | None = None,
        updated_or: str | None = None,
    ) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame.

        ``filter_df`` holds the values to keep for one column, which must be functionally dependent on the key. Other
        rows are dropped before updates are merged. ``around`` prunes a ``split_by`` table to the partitions that its
        rows map to. ``updated_or`` is a highly selective SQL predicate on the base snapshot; only matching base rows
        and updated rows are returned.
        """
        return functools.reduce(
            DataFrame.union, self.layers(filter_df, around, updated_or)
        )

    def layers(
        self,
        filter_df: DataFrame | None = None,
        around: DataFrame | None = None,
        updated_or: str | None = None,
    ) -> list[DataFrame]:
        """Return the DataFrames that :meth:`read` unions: the unchanged base rows and the upserted rows, if any.

        With ``updated_or``, the list has a single DataFrame: the few matching base rows are ranked together with the
        updates, so the updates are scanned only once.
        """
        version = self._current()
        columns = StructType.fromJson(version.schema).names
        partition_filter = F.lit(True) if around is None else self.in_parts_of(around)
        has_updates = (
            F.col("_part").isin(version.updated_parts)
            if version.split_by
            else F.lit(True)
        )

        def apply_filters(rows: DataFrame) -> DataFrame:
            rows = rows.filter(partition_filter)
            return (
                rows
                if filter_df is None
                else join_dimension(rows, filter_df, filter_df.columns[0], "left_semi")
            )

        def get_latest_records(rows: DataFrame) -> DataFrame:
            version_rank = F.rank().over(
                Window.partitionBy(*version.key).orderBy(F.desc_nulls_last("_version"))
            )
            return (
                rows.withColumn("_recency", version_rank)
                .filter("_recency = 1 AND NOT _removed")
                .select(columns)
            )

        base_df = self._base(version).filter(updated_or or "true")
        if not version.updates:
            return [apply_filters(base_df).select(columns)]
        updates_df = apply_filters(self._scan(version, version.updates))
        if updated_or:
            return [
                get_latest_records(
                    updates_df.unionByName(
                        apply_filters(base_df).withColumn("_removed", F.lit(False))
                    )
                )
            ]
        changed_keys_df = updates_df.select(*version.key).distinct()
        unchanged_df = apply_filters(base_df.filter(~has_updates)).union(
            anti_join_keys(apply_filters(base_df.filter(has_updates)), changed_keys_df)
        )
        return [unchanged_df.select(columns), get_latest_records(updates_df)]

    def in_parts_of(self, rows: DataFrame) -> Column:
        """Build a filter for the partitions that ``rows`` map to. Valid only on a DataFrame read before any update."""
        split_by = self._current().split_by
        if not split_by:
            return F.lit(True)
        return F.col("_part").isin(
            [
                partition
                for (partition,) in rows.select(_part(split_by)).distinct().collect()
            ]
        )

    def replace(
        self,
        rows: DataFrame,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        tag: str | None = None,
        split_by: str | None = None,
        laid_out: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``. A ``key`` is required for later upserts.

        ``split_by`` is a low-cardinality integer SQL expression over the key columns that partitions the table. Rows
        are shuffled by its value unless ``laid_out`` indicates that they are already clustered into tasks of bounded
        size that each write to only a few partitions.
        """
        previous_version = self._latest()
        base_dir = self._write(rows, split_by, laid_out, partition_by)
        number = previous_version.number + 1 if previous_version else 1
        self._publish(
            _Version(
                number,
                rows.schema.jsonValue(),
                list(key),
                list(partition_by),
                base_dir,
                [],
                tag,
                split_by,
            )
        )

    def upsert(
        self,
        rows: DataFrame,
        remove: DataFrame | None = None,
        tag: str | None = None,
        laid_out: bool = False,
    ) -> None:
        """Delete all existing rows whose key appears in ``rows`` or ``remove``, and insert ``rows``.

        Only the changes are written; they are merged on read. See :meth:`replace` for ``laid_out``.
        """
        version = self._current()
        if not version.key:
            raise ValueError(f"The table at {self.path} has no key")
        number = version.number + 1
        changes_df = rows.withColumn("_removed", F.lit(False))
        if remove is not None:
            tombstones_df = remove.select(*version.key, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        update_dir = self._write(
            changes_df.withColumn("_version", F.lit(number)), version.split_by, laid_out
        )
        partition_dirs = Folder(self.spark, f"{self.path}/{update_dir}").names(
            "_part=*"
        )
        partitions = sorted(
            {
                *version.updated_parts,
                *(int(name.partition("=")[2]) for name in partition_dirs),
            }
        )
        self._publish(
            replace(
                version,
                number=number,
                updates=[*version.updates, update_dir],
                tag=tag,
                updated_parts=partitions,
            )
        )
        if len(version.updates) + 1 >= MAX_UPDATES:
            self.compact()

    def compact(self) -> None:
        """Merge the updates into a new base snapshot so that reads no longer need a join."""
        version = self._current()
        self.replace(
            self.read(),
            version.key,
            version.partition_by,
            version.tag,
            version.split_by,
        )

    def superseded_paths(self) -> list[str]:
        """List unreferenced data directories and old manifests. Expire them in this order, and only between writes."""
        version = self._current()
        unused_dirs = set(Folder(self.spark, self.path).names("*rows[-=]*")) - {
            version.base,
            *version.updates,
        }
        old_manifests = [
            f"{self._versions.location}/{name}"
            for name in self._versions.names("*.json")[:-1]
        ]
        return [
            f"{self.path}/{data_dir}" for data_dir in sorted(unused_dirs)
        ] + old_manifests

    def _base(self, version: _Version) -> DataFrame:
        """Return the base snapshot. Its directory is immutable, so its partitions are listed only once."""
        if version.base not in self._listed_base:
            self._listed_base = {version.base: self._scan(version, [version.base])}
        return self._listed_base[version.base]

    def _scan(self, version: _Version, data_dirs: Sequence[str]) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_version", "integer")
            .add("_removed", "boolean")
        )
        reader = self.spark.read.schema(
            schema.add("_rows", "string").add("_part", "long")
        )
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{name}" for name in data_dirs)
        )

    def _write(
        self,
        rows: DataFrame,
        split_by: str | None,
        laid_out: bool,
        partition_by: Sequence[str] = (),
    ) -> str:
        if split_by:
            rows = rows.withColumn("_part", _part(split_by))
            if not laid_out:
                # Rebalancing writes one file per small partition and splits large partitions across tasks.
                rows = rows.hint("rebalance", "_part")
            partition_by = ["_part", *partition_by]
        data_dir = f"_rows={uuid.uuid4().hex}"
        rows.write.parquet(
            f"{self.path}/{data_dir}", partitionBy=list(partition_by) or None
        )
        return data_dir

    def _publish(self, version: _Version) -> None:
        self._versions.publish_text(
            _format_version_file_name(version.number), json.dumps(asdict(version))
        )

    def _latest(self) -> _Version | None:
        """Return the latest version, if any. Manifests are listed once; later calls only check for the next number."""
        if not self._versions.holds(_format_version_file_name(self._seen)):
            self._seen = int(
                (self._versions.last_name("*.json") or "0").removesuffix(".json")
            )
        while self._versions.holds(_format_version_file_name(self._seen + 1)):
            self._seen += 1
        return (
            _Version(
                **json.loads(
                    self._versions.read_text(_format_version_file_name(self._seen))
                )
            )
            if self._seen
            else None
        )

    def _current(self) -> _Version:
        version = self._latest()
        if version is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return version


def month_partition_expr(date_column: str) -> str:
    """Return a ``split_by`` expression that partitions by calendar month."""
    return f"year({date_column}) * 100 + month({date_column})"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), tag: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows, partition_by=partition_by, tag=tag)
    return table.read()


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a stored table, optionally selecting only ``columns``."""
    df = StoredTable(spark, path).read()
    return df.select(*columns) if columns else df


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view for ``spark.sql``, without materializing it."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def anti_join_keys(
    rows: DataFrame,
    keys: DataFrame,
    materialized_candidates_df: DataFrame | None = None,
) -> DataFrame:
    """Anti-join ``rows`` against ``keys``. If ``keys`` is too large to broadcast, shuffle only Bloom filter matches.

    To save a scan, pass the first result of ``split_by_bloom_filter(rows, keys, keys.columns)`` as
    ``materialized_candidates_df`` if it is already materialized.
    """
    if fits_broadcast(keys):
        return join_null_safe(rows, keys, keys.columns, "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys, keys.columns)
    if materialized_candidates_df is not None:
        candidates_df = materialized_candidates_df
        keys = split_by_bloom_filter(keys, materialized_candidates_df, keys.columns)[0]
    return unmatched_df.union(
        join_null_safe(candidates_df, keys, keys.columns, "left_anti")
    )


def _part(split_by: str) -> Column:
    return F.expr(f"zeroifnull(bigint({split_by}))")


def _format_version_file_name(number: int) -> str:
    return f"{number:010d}.json"
