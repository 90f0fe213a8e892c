"""A Parquet table that supports upserts by key from micro-batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from connsift.operators.joins import BROADCAST_BYTES
from connsift.sources.storage import (
    list_folder,
    release,
    materialize_temp_table,
    get_size_bytes,
)
from connsift.sources.versions import VersionStore

# A part is compacted with all newer parts once their combined size reaches this multiple of its own.
# A row is therefore rewritten only about once each time the table quadruples in size.
MERGE_RATIO = 3

_PREFIX = "part-"


class Part(NamedTuple):
    """The name and size in bytes of a Parquet directory with at most one row per key."""

    name: str
    size: int


class KeyedTable:
    """A merge-on-read table: each upsert writes a new part, whose rows supersede older ones with the same key.

    Rows hold absolute values, never deltas, so replaying a batch is idempotent. Small parts are compacted
    without rewriting large ones. A part written by this instance is deleted at the compaction after the
    one that replaced it, so readers can use it until then; see also :meth:`obsolete_parts`.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]) -> None:
        self.spark = spark
        self.root = root
        self.keys = keys
        self._versions = VersionStore(spark, f"{root}/manifests")
        self._written: dict[str, DataFrame] = {}

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows; ``updates_df`` must have at most one row per key."""
        parts = [*self.parts(), self._write(updates_df)]
        compactable_indices = [
            index
            for index, part in enumerate(parts)
            if sum(newer_part.size for newer_part in parts[index + 1 :])
            >= MERGE_RATIO * part.size
        ]
        if compactable_indices:
            obsolete_names = self._written.keys() - {part.name for part in parts}
            release(*map(self._written.pop, obsolete_names))
            parts[compactable_indices[0] :] = [
                self._write(
                    self._merged(parts[compactable_indices[0] :]).hint("rebalance")
                )
            ]
        self._versions.publish(lambda _: {"parts": parts})

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(
            [Part(*part) for part in self._versions.current().manifest["parts"]]
        )

    def parts(self) -> list[Part]:
        """Return the active parts, oldest first."""
        version = self._versions.latest()
        return [Part(*part) for part in version.manifest["parts"]] if version else []

    def obsolete_parts(self) -> list[str]:
        """Return the paths of unreferenced parts, which may be deleted while no job is writing."""
        active_names = {part.name for part in self.parts()}
        return [
            f"{self.root}/{name}"
            for name in list_folder(self.spark, self.root, _PREFIX)
            if name not in active_names
        ]

    def _merged(self, parts: Sequence[Part]) -> DataFrame:
        """Union the parts, anti-joining each against the keys of newer parts.

        The keys are broadcast when the newer parts are small, to avoid shuffling the older part.
        """
        paths = [f"{self.root}/{part.name}" for part in parts]
        merged_df = self.spark.read.parquet(paths[-1])
        reader = self.spark.read.schema(merged_df.schema)
        for next_index, path in enumerate(paths[:-1], start=1):
            part_df, newer_keys = reader.parquet(path), reader.parquet(
                *paths[next_index:]
            ).select(*self.keys)
            if sum(part.size for part in parts[next_index:]) <= BROADCAST_BYTES:
                newer_keys = broadcast(newer_keys)
            merged_df = merged_df.union(
                part_df.join(
                    newer_keys,
                    [part_df[key].eqNullSafe(newer_keys[key]) for key in self.keys],
                    "anti",
                )
            )
        return merged_df

    def _write(self, df: DataFrame) -> Part:
        materialized_df, path = materialize_temp_table(df, f"{self.root}/{_PREFIX}")
        part = Part(path.rpartition("/")[2], get_size_bytes(self.spark, path))
        self._written[part.name] = materialized_df
        return part
