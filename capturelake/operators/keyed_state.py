"""A keyed current-state table in buckets, kept up to date by merging changes.

The state holds, per key, the deciding change: its data image, operation and sequence, with deletes
kept as tombstones so that a late, older change never brings a deleted key back. Keys are dealt into
buckets by hash. A merge reads the buckets that its changes touch, writes these anew as a version of
its own and then records, in one small file, which version holds each bucket; all other buckets stay
where they are. Merging the same label again changes nothing, and a stop before the record leaves the
state as it was. Replaced versions stay until the owner of the folder clears them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions.jsonvalues import image_value
from capturelake.operators.state import key_text
from capturelake.sinks.ledger import Ledger

STATE_SCHEMA = "_key string, data map<string,string>, operation string, changeSequence string"
BUCKETS = 16
MERGED = "merged"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per ``_key``, the change with the greatest sequence."""
    best = changes.groupBy("_key").agg(F.max_by(F.struct("data", "operation", "changeSequence"), F.col("changeSequence")).alias("b"))
    return best.select("_key", "b.data", "b.operation", "b.changeSequence")


class KeyedState:
    """State below ``root``; the number of buckets must stay the same for its whole life."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.ledger = Ledger(spark, f"{self.root}/ledger")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("_key"), F.lit(self.buckets)).cast("int")

    def merged(self) -> list[str]:
        """Labels of finished merges; they sort in the order of merging."""
        return self.ledger.done_items(MERGED)

    def versions(self) -> dict[int, str]:
        """The version that holds each bucket written so far."""
        done = self.merged()
        return {int(b): v for b, v in json.loads(self.ledger.note(MERGED, done[-1])).items()} if done else {}

    def _read(self, versions: dict[int, str]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.schema(STATE_SCHEMA).parquet(*[f"{self.root}/versions/{v}/bucket={b}" for b, v in sorted(versions.items())])

    def merge(self, label: str, changes: DataFrame, key_column: str) -> list[int]:
        """Merge changes (``data, operation, changeSequence``) once under ``label``; return the buckets written."""
        if self.ledger.is_done(MERGED, label):
            return []
        incoming = latest_changes(changes.select(key_text(key_column).alias("_key"), "data", "operation", "changeSequence")).persist()
        try:
            touched = sorted(r[0] for r in incoming.select(self.bucket()).distinct().collect())
            versions = self.versions()
            if touched:
                prior = self._read({b: v for b, v in versions.items() if b in touched})
                merged = latest_changes(prior.unionByName(incoming)).withColumn("bucket", self.bucket())
                merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/versions/{label}")
        finally:
            incoming.unpersist()
        self.ledger.mark_done(MERGED, label, json.dumps(versions | {b: label for b in touched}))
        return touched

    def live_rows(self, columns: tuple[str, ...]) -> DataFrame:
        """Rows of keys that are not deleted: the configured columns and the deciding change."""
        return self._read(self.versions()).where(F.col("operation") != "DELETE").select(
            *[image_value(F.col("data"), c).alias(c) for c in columns],
            F.col("changeSequence").alias("last_change_sequence"), F.col("operation").alias("last_operation"))
