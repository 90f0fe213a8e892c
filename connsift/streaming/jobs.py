"""Streaming job definitions. Each job stores its output table and checkpoint under one directory.

No job sets a watermark, because late data must never be dropped. State is therefore retained for
every key and should be stored on disk: see :data:`DISK_STATE`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from connsift.functions.decisions import Thresholds
from connsift.functions.expressions import array_of, text
from connsift.functions.rules import RULE_NAMES
from connsift.layout import FOCUS_CLASSES, NUMERIC_FEATURES
from connsift.operators.cleaning import filter_valid_connections, with_rule_flags
from connsift.operators.counting import class_cells, class_value_counts
from connsift.operators.gain import gain_changes, gains_from_sums
from connsift.operators.joins import union_with_source
from connsift.operators.labels import VERDICT, with_attack_class
from connsift.operators.metrics import (
    DETECTION_RATE,
    FALSE_ALARM_RATE,
    compute_confusion_counts,
)
from connsift.operators.thresholds import with_decisions
from connsift.plans.evaluate import Detector
from connsift.session import session_settings
from connsift.sources.raw_files import invalid_lines, parse_usable_records
from connsift.sources.versions import VersionStore
from connsift.streaming.keyed_table import KeyedTable

# RocksDB state store defaults for jobs whose state grows with the data. Session settings take precedence.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamingJob:
    """Configured stream writers and a ``result`` callable that reads their current output."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    large_state: bool = False

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries or resume them from their checkpoints; ``trigger`` is passed to each writer."""
        defaults = DISK_STATE if self.large_state else {}
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        trigger = trigger or {"processingTime": "0 seconds"}
        with session_settings(self.spark, settings):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def ingest_lines(
    lines: DataFrame, attack_classes: DataFrame, output_dir: str
) -> StreamingJob:
    """Append valid records with their attack class to ``records``, and malformed lines to ``quarantine``."""
    spark = lines.sparkSession
    records = with_attack_class(parse_usable_records(lines), attack_classes)
    return StreamingJob(
        spark,
        [
            _build_append_writer(records, output_dir, "records"),
            _build_append_writer(invalid_lines(lines), output_dir, "quarantine"),
        ],
        lambda: spark.read.schema(records.schema).parquet(f"{output_dir}/records"),
    )


def flag_connections(feed: DataFrame, output_dir: str) -> StreamingJob:
    """Append the rule flags of each valid connection, deduplicated by ``conn_id``."""
    spark = feed.sparkSession
    flags = deduplicate_stream(
        with_rule_flags(filter_valid_connections(feed)).select(
            "conn_id", "seen_at", *RULE_NAMES
        )
    )
    return StreamingJob(
        spark,
        [_build_append_writer(flags, output_dir, "flags")],
        lambda: spark.read.schema(flags.schema).parquet(f"{output_dir}/flags"),
        large_state=True,
    )


def classify_connections(
    feed: DataFrame, detector: Detector, output_dir: str
) -> StreamingJob:
    """Upsert the class probabilities and prediction for each valid connection.

    Duplicate events get the same scores and upsert the same key, so no streaming state is needed.
    """
    spark = feed.sparkSession
    table = KeyedTable(spark, f"{output_dir}/decisions", ["conn_id"])

    def classify_batch(batch_df: DataFrame) -> None:
        table.upsert(
            detector.classify(batch_df.dropDuplicates(["conn_id"]), ["seen_at"])
        )

    return StreamingJob(
        spark,
        [
            _build_foreach_batch_writer(
                filter_valid_connections(feed), "append", classify_batch, output_dir
            )
        ],
        table.read,
    )


def count_confusion(
    scores: DataFrame,
    attack_classes: DataFrame,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> StreamingJob:
    """Maintain the confusion matrix of logged scores, with each cell's share of its actual class."""
    table = KeyedTable(
        scores.sparkSession, f"{output_dir}/cells", ["actual", "predicted"]
    )
    confusion_counts = compute_confusion_counts(
        with_decisions(with_attack_class(scores, attack_classes), thresholds)
    )
    share_expr = "row_count / sum(row_count) OVER (PARTITION BY actual) AS actual_share"
    writer = _build_foreach_batch_writer(
        confusion_counts, "update", table.upsert, output_dir
    )
    return StreamingJob(
        scores.sparkSession, [writer], lambda: table.read().selectExpr("*", share_expr)
    )


def monitor_hourly_rates(
    scores: DataFrame,
    attack_classes: DataFrame,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> StreamingJob:
    """Maintain DoS and Probe detection and false alarm rates per UTC hour of ``seen_at``.

    Late rows update their original event-time window.
    """
    table = KeyedTable(
        scores.sparkSession, f"{output_dir}/hours", ["hour_start", "attack"]
    )
    focus_class_expr = f"explode({array_of(map(text, FOCUS_CLASSES))}) AS attack"
    counts = (
        with_decisions(with_attack_class(scores, attack_classes), thresholds)
        .selectExpr("seen_at", "attack AS actual", "predicted", focus_class_expr)
        .groupBy(window("seen_at", "1 hour").start.alias("hour_start"), "attack")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(actual = attack) AS support"),
            expr("count_if(actual = attack AND predicted = attack) AS true_positives"),
            expr(
                "count_if(actual != attack AND predicted = attack) AS false_positives"
            ),
        )
    )
    rates = counts.selectExpr("*", DETECTION_RATE, FALSE_ALARM_RATE)
    writer = _build_foreach_batch_writer(rates, "update", table.upsert, output_dir)
    return StreamingJob(scores.sparkSession, [writer], table.read)


def upsert_labels(
    feed: DataFrame, verdicts: DataFrame, attack_classes: DataFrame, output_dir: str
) -> StreamingJob:
    """Upsert each connection with its latest label, regardless of which arrives first.

    Both streams are unioned into one aggregation, whose state is one small row per connection. A
    stream-stream join would have to retain every connection event and every label update.
    """
    table = KeyedTable(feed.sparkSession, f"{output_dir}/connections", ["conn_id"])
    events = feed.selectExpr(
        "conn_id", "struct(seen_at, service) AS connection"
    ).unionByName(
        verdicts.selectExpr("conn_id", f"{VERDICT} AS verdict"),
        allowMissingColumns=True,
    )
    merged_df = events.groupBy("conn_id").agg(
        *(F.max(name).alias(name) for name in ("connection", "verdict"))
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        connections = batch_df.filter("connection IS NOT NULL").select(
            "conn_id", "connection.*", "verdict.label", "verdict.labelled_at", "verdict"
        )
        attack_if_labelled = expr("IF(verdict IS NULL, NULL, attack)")
        table.upsert(
            with_attack_class(connections, attack_classes)
            .withColumn("attack", attack_if_labelled)
            .drop("verdict")
        )

    writer = _build_foreach_batch_writer(merged_df, "update", upsert_batch, output_dir)
    return StreamingJob(feed.sparkSession, [writer], table.read, large_state=True)


def track_gains(
    records: DataFrame,
    attack_classes: DataFrame,
    output_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> StreamingJob:
    """Incrementally update and publish each feature's information gain after every micro-batch.

    The cost scales with the batch size rather than the full history. The state holds class counts per
    feature value, and each batch emits only the totals it updated, along with its own counts. Subtracting
    the two gives the previous counts, which is enough to update the stored sums.
    """
    spark = records.sparkSession
    version_store = VersionStore(spark, f"{output_dir}/gains")

    def update_gains(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = version_store.latest()
        sums = gain_changes(batch_df)
        if latest_version and latest_version.manifest["batch_id"] >= batch_id:
            # A replayed batch is already included in the sums, but must still run to commit its state.
            sums.write.format("noop").mode("append").save()
            return
        if latest_version:
            sums = sums.union(
                spark.read.schema(sums.schema).parquet(latest_version.folder)
            )

        def write_gains(version_dir: str) -> dict:
            gains_from_sums(sums, features).coalesce(1).write.parquet(version_dir)
            return {"batch_id": batch_id}

        version_store.publish(write_gains)

    labelled_df = with_attack_class(filter_valid_connections(records), attack_classes)
    class_counts = union_with_source(
        {
            False: class_value_counts(labelled_df, features),
            True: class_cells(labelled_df, features),
        },
        "added",
    )
    writer = class_counts.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return StreamingJob(
        spark,
        [writer.foreachBatch(update_gains)],
        lambda: spark.read.parquet(version_store.current().folder).select(
            "feature", "row_count", "information_gain"
        ),
        large_state=True,
    )


def deduplicate_stream(stream: DataFrame, key: str = "conn_id") -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to its key's partition, so each task first
    deduplicates within its own Arrow batches.
    """

    def deduplicate_arrow_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def _build_append_writer(
    rows: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    return rows.writeStream.format("parquet").options(
        path=f"{output_dir}/{name}",
        checkpointLocation=f"{output_dir}/checkpoint_{name}",
    )


def _build_foreach_batch_writer(
    rows: DataFrame,
    mode: str,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
) -> DataStreamWriter:
    writer = rows.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
