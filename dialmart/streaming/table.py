"""A Parquet table for streaming micro-batch writes with exactly-once semantics."""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmart.files import Location

# Tombstone flag: a change row with this column set to true deletes its key.
DELETED_COLUMN = "_deleted"
_BATCH, _SHARD = "_batch", "_shard"
_MAX_BATCHES = 10**12


class _Part(NamedTuple):
    """A data directory holding the changes of batches ``first`` to ``last``, and its shards."""

    first: int
    last: int
    name: str
    shards: Sequence[int]


@dataclass(frozen=True, eq=False)
class StreamTable:
    """A table that is append-only or, when ``keys`` is set, upserted by key.

    Each batch writes only its changes to a new directory, then commits it with a marker file.
    A batch replayed after a restart either finds its marker or writes another directory, so no
    rows are lost or duplicated. Reading a keyed table returns the latest row for each key.

    Compaction is tiered: every ``merge_every`` batches are merged into one directory, every
    ``merge_every`` of those are merged again, and so on. Read and write amplification therefore
    grow only logarithmically with the batch count. Markers are looked up by name, never listed.

    Attributes:
        schema: DDL schema. Columns prefixed with ``_`` are internal and hidden from readers.
        shard: Integer partition expression, such as the row's day, used for partition pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    shard: Column | None = None
    merge_every: int = 8

    @property
    def progress_path(self) -> str:
        """Checkpoint location for the stream's offsets and state, tied to this table's commits."""
        return (self._root / "progress").path

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        df = self.found_by(self._next_batch())
        return df.drop(*(name for name in df.columns if name.startswith("_")))

    def found_by(
        self,
        batch_id: int,
        shards: Collection[int] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return a snapshot of the table as it was just before ``batch_id``.

        Args:
            shards: Shards to read. If they include a row, they must include all later versions
                of its key.
            row_filter: Filter applied before deduplicating by key, with the same requirement.
        """
        df = self._latest(self._parts(0, batch_id - 1), shards, row_filter)
        return df.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN, _BATCH)

    def follow(self) -> DataFrame:
        """Read appended rows as a stream. Rows from an interrupted batch may be duplicated."""
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder("changes-*"))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed and is therefore a replay.

        Only the latest batch can be replayed, unless the stream's checkpoint is lost or stale.
        """
        if self._marker(batch_id + 1, batch_id + 1).is_file():
            latest_id = self._next_batch() - 1
            raise RuntimeError(
                f"{self.path} is at batch {latest_id}, but its stream at batch {batch_id}"
            )
        return self._marker(batch_id, batch_id).is_file()

    def commit(self, batch_id: int, changes_df: DataFrame) -> None:
        """Commit one batch of changes. For a keyed table, it must have at most one row per key.

        A sharded table evaluates the changes twice, so they should be materialized first.
        """
        self._write(batch_id, batch_id, changes_df)
        first_batch = min(self._starts(batch_id))
        if first_batch < batch_id:
            merged_df = self._latest(self._parts(first_batch, batch_id))
            # A tombstone is needed only while an older directory may contain its key.
            self._write(
                first_batch,
                batch_id,
                merged_df if first_batch else merged_df.where(~F.col(DELETED_COLUMN)),
            )

    def superseded(self) -> list[str]:
        """List the data directories made obsolete by compaction.

        No reader, replay of the latest batch or caught-up streaming consumer will read them.
        """
        next_batch = self._next_batch()
        active_parts = [
            *self._parts(0, next_batch - 1),
            *self._parts(0, next_batch - 2),
        ]
        parts = (
            part
            for last_batch in range(next_batch)
            for part in self._ending_at(last_batch)
        )
        return [self._folder(part.name) for part in parts if part not in active_parts]

    @property
    def _root(self) -> Location:
        return Location(self.spark, self.path)

    def _folder(self, name: str) -> str:
        return (self._root / "data" / name).path

    def _marker(self, first_batch: int, last_batch: int) -> Location:
        return self._root / "commits" / f"{first_batch:012d}-{last_batch:012d}"

    def _next_batch(self) -> int:
        batch_ids = range(_MAX_BATCHES)
        return bisect_left(
            batch_ids, True, key=lambda n: not self._marker(n, n).is_file()
        )

    def _starts(self, last_batch: int) -> Iterator[int]:
        """Yield the possible first batch IDs of a part ending at ``last_batch``."""
        span = 1
        while (last_batch + 1) % span == 0:
            yield last_batch + 1 - span
            span *= self.merge_every

    def _ending_at(self, last_batch: int) -> Iterator[_Part]:
        """Yield the committed parts ending at ``last_batch``, widest batch range first."""
        for first_batch in sorted(self._starts(last_batch)):
            if (marker := self._marker(first_batch, last_batch)).is_file():
                yield _Part(first_batch, last_batch, *json.loads(marker.read_text()))

    def _parts(self, first_batch: int, last_batch: int) -> list[_Part]:
        """Return the fewest parts that cover the inclusive batch range."""
        parts = []
        while last_batch >= first_batch:
            if not (part := next(self._ending_at(last_batch), None)):
                raise RuntimeError(f"{self.path} lacks batch {last_batch}")
            parts.append(part)
            last_batch = part.first - 1
        return parts

    def _latest(
        self,
        parts: Sequence[_Part],
        shards: Collection[int] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        dir_names = [part.name for part in parts]
        if shards is not None:
            dir_names = [
                f"{p.name}/{_SHARD}={n}" for p in parts for n in p.shards if n in shards
            ]
        reader = self.spark.read.schema(
            f"{self.schema}, {DELETED_COLUMN} boolean, {_BATCH} bigint"
        )
        df = reader.option("recursiveFileLookup", True).parquet(
            *map(self._folder, dir_names)
        )
        if not dir_names:
            return df.limit(0)
        if row_filter:
            df = row_filter(df)
        if self.keys and len(parts) > 1:
            newest_first = Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
            df = df.withColumn("_age", F.row_number().over(newest_first)).where(
                "_age = 1"
            )
        return df.drop("_age")

    def _write(self, first_batch: int, last_batch: int, df: DataFrame) -> None:
        dir_name = f"{'changes' if first_batch == last_batch else 'merged'}-{last_batch:012d}-{uuid4().hex}"
        output_dir = Location(self.spark, self._folder(dir_name))
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        output_df = df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            ),
            is_deleted.alias(DELETED_COLUMN),
            F.lit(last_batch).cast("bigint").alias(_BATCH),
        )
        if self.shard is None:
            output_df.write.parquet(output_dir.path)
        else:
            # Range partitioning writes a small shard as one file and splits a large one over tasks.
            sharded_df = output_df.withColumn(_SHARD, self.shard)
            repartitioned_df = sharded_df.repartitionByRange(
                _SHARD, F.xxhash64(*output_df.columns)
            )
            repartitioned_df.write.parquet(output_dir.path, partitionBy=_SHARD)
        shards = [
            int(entry.partition("=")[2]) for entry in output_dir.names() if "=" in entry
        ]
        self._marker(first_batch, last_batch).create(json.dumps([dir_name, shards]))


def collect_shards(df: DataFrame, shard: Column) -> set[int]:
    """Collect the distinct shard IDs of a materialized DataFrame.

    Shards are days or hash buckets, so the result is small.
    """
    return {shard_id for shard_id, in df.select(shard).distinct().collect()}
