"""Exactly-once folder sinks for micro-batches and readers that fold them back."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators.versions import latest_by
from quarterdeck.sources.sinks import VersionedTable


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to ``root/batch_id=<n>``; a replay overwrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def batch_writer(targets: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each derived frame to its folder."""
    def run(batch: DataFrame, batch_id: int) -> None:
        shared = len(targets) > 1
        if shared:
            batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for root, derive in targets.items():
                write_batch(derive(batch), root, batch_id)
        finally:
            if shared:
                batch.unpersist()
    return run


def read_appended(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All rows appended by a batch sink (the batch_id partition column dropped)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root).drop("batch_id")


def read_changelog_latest(spark: SparkSession, root: str, key: Sequence[str]) -> DataFrame:
    """For an update-mode changelog: the most recently emitted row per key."""
    log = spark.read.parquet(root)
    value_cols = [c for c in log.columns if c != "batch_id"]
    return latest_by(log, key, ["batch_id"]).select(*value_cols)


def upsert_writer(root: str, key: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores each batch's winning rows as a delta of a versioned
    table; a replayed batch replaces its own delta."""
    def run(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, root).append(latest_by(batch, key, order), batch_id)
    return run


def read_upserted(spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The winning row of each key over all batches."""
    return latest_by(VersionedTable(spark, root).rows(), key, order)


def compact(spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str]) -> None:
    """Fold all deltas so far into a full version; readers then skip them."""
    table = VersionedTable(spark, root)
    table.write(latest_by(table.rows(), key, order), version=table.next_number() - 1)
