"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from wishlens.scaling.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wishlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for temporary output that is deleted on application exit."""
    return f"{_get_app_scratch_folder(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives the planner an accurate
    size for broadcast decisions. The query's shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables of DataFrames returned by :func:`materialize`. They must not be read afterwards.

    Other DataFrames are ignored, so only this application's own scratch data is ever deleted.
    """
    for df in dfs:
        if df in _materialized_paths:
            Folder(df.sparkSession, _materialized_paths.pop(df)).remove()


def materialize_with_totals(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and return the result along with the named aggregates computed over it."""
    materialized_df = materialize(df)
    return (
        materialized_df,
        materialized_df.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict(),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _get_app_scratch_folder(spark: SparkSession, parent_dir: str) -> str:
    cache_key = (spark.sparkContext.applicationId, parent_dir)
    if cache_key not in _app_scratch_folders:
        folder = Folder(spark, f"{parent_dir.rstrip('/')}/wishlens-{uuid.uuid4().hex}")
        folder.create_until_exit()
        _app_scratch_folders[cache_key] = folder.location
    return _app_scratch_folders[cache_key]
