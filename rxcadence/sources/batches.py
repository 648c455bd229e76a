"""Parquet tables written incrementally in numbered batches with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import create_small_df
from rxcadence.sources.versions import get_current_versions, write_version
from rxcadence.sources.workspace import glob_paths

SNAPSHOT_INTERVAL = 50
BATCHES_PER_MERGE = 16
CUSTOMER_BUCKETS = 16


class BatchTable:
    """A table with one directory per batch. A batch is committed only once fully written."""

    def __init__(self, output: OutputFolder, name: str, schema: str | StructType):
        self.spark = output.spark
        self.path = output.path(name)
        self.schema = schema if isinstance(schema, str) else schema.toDDL()

    def batches(self, before: float = math.inf) -> list[int]:
        """Return the committed batch IDs less than `before`, in ascending order."""
        return sorted(
            batch_id for batch_id in self._folders("changes") if batch_id < before
        )

    def add(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write `rows` as this batch unless it is already committed. Return the stored batch."""
        if batch not in self.batches():
            self._write("changes", batch, rows)
        self._compact(batch, place=len(self.batches(before=batch + 1)))
        return self.batch(batch)

    def batch(self, batch_id: int) -> DataFrame:
        return self._read([self._folders("changes")[batch_id]]).drop("batch")

    def _compact(self, batch: int, place: int) -> None:
        """Compact batches to limit directory reads. `place` is the 1-based position of `batch`."""

    def _folders(self, kind: str) -> dict[int, str]:
        versions = get_current_versions(self.spark, f"{self.path}/{kind}/*")
        return {int(batch_id): path for batch_id, path in versions.items()}

    def _write(self, kind: str, batch: int, rows: DataFrame) -> None:
        batch_df = rows.withColumn("batch", F.lit(batch).cast("bigint"))
        write_version(
            self.spark, f"{self.path}/{kind}/{batch}", partial(self._save, batch_df)
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class AppendTable(BatchTable):
    """An append-only table with tiered compaction.

    Every 16 batches are compacted into one directory, every 16 of those into another, and so on.
    Write amplification and the number of directories read grow logarithmically with batch count.
    """

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the rows of all batches with IDs less than `before`."""
        return self._read(self._cover(self.batches(before))).drop("batch")

    def _compact(self, batch: int, place: int) -> None:
        if _compaction_span(place) > 1 and batch not in self._folders("merged"):
            paths = self._cover(
                self.batches(batch + 1), skipped=place - _compaction_span(place)
            )
            self._write("merged", batch, self._read(paths))

    def _cover(self, batch_ids: list[int], skipped: int = 0) -> list[str]:
        """Return the fewest paths covering `batch_ids[skipped:]`, given the table's first IDs."""
        batch_paths = self._folders("changes")
        merged_paths = self._folders("merged")
        paths = []
        position = len(batch_ids)
        while position > skipped:
            batch_id = batch_ids[position - 1]
            paths.append(merged_paths.get(batch_id, batch_paths[batch_id]))
            position -= _compaction_span(position) if batch_id in merged_paths else 1
        return paths


class CustomerTable(AppendTable):
    """An `AppendTable` partitioned by a hash bucket of `cust_no` and sorted by `cust_no`."""

    def read_buckets_of(
        self, customers_df: DataFrame, before: float = math.inf
    ) -> DataFrame:
        """Like `read`, but prune buckets that cannot contain the given customers."""
        buckets = {
            f"bucket={n}"
            for (n,) in customers_df.select(_customer_bucket()).distinct().collect()
        }
        batch_dirs = self._cover(self.batches(before)) if buckets else []
        paths = (
            path
            for batch_dir in batch_dirs
            for path in glob_paths(self.spark, f"{batch_dir}/*")
        )
        return self._read([p for p in paths if p.rpartition("/")[2] in buckets]).drop(
            "batch"
        )

    def _save(self, rows: DataFrame, path: str) -> None:
        # Rebalancing splits a skewed bucket or customer across multiple tasks.
        bucketed_df = rows.withColumn("bucket", _customer_bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.sortWithinPartitions("bucket", "cust_no").write.partitionBy(
            "bucket"
        ).parquet(path)


class UpsertTable(BatchTable):
    """A table that upserts on non-null keys, keeping the row from the latest batch.

    Each batch writes only its changed rows. Periodic full snapshots bound the number of batches
    that must be merged on read.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str | StructType,
        keys: Sequence[str],
        snapshot_interval: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(output, name, schema)
        self.keys = list(keys)
        self.snapshot_interval = snapshot_interval

    def add_changed(self, batch: int, rows: DataFrame) -> DataFrame:
        """Like `add`, but skip rows that are already in the table."""
        return self.add(batch, rows.subtract(self.read(before=batch)))

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row per key. The large base is not shuffled if the delta is small."""
        batch_ids = self.batches(before)
        batch_paths = self._folders("changes")
        snapshots = {
            n: path for n, path in self._folders("snapshots").items() if n < before
        }
        base_ids = sorted(snapshots)[-1:] or batch_ids[:1]
        df = self._read(
            [snapshots.get(batch_id, batch_paths[batch_id]) for batch_id in base_ids]
        )
        if delta_paths := [
            batch_paths[batch_id] for batch_id in batch_ids if batch_id > base_ids[0]
        ]:
            delta_df = self._read(delta_paths)
            window = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
            latest_df = delta_df.withColumn("_age", F.row_number().over(window)).filter(
                "_age = 1"
            )
            unchanged_df = df.join(delta_df, self.keys, "left_anti")
            df = latest_df.drop("_age").unionByName(unchanged_df)
        return df.drop("batch")

    def _compact(self, batch: int, place: int) -> None:
        if place % self.snapshot_interval == 0 and batch not in self._folders(
            "snapshots"
        ):
            self._write("snapshots", batch, self.read(before=batch + 1))


def _compaction_span(place: int) -> int:
    """Return the number of batches to compact: the highest power of 16 that divides `place`."""
    span = 1
    while place % (span * BATCHES_PER_MERGE) == 0:
        span *= BATCHES_PER_MERGE
    return span


def _customer_bucket() -> Column:
    return F.pmod(F.xxhash64("cust_no"), F.lit(CUSTOMER_BUCKETS))
