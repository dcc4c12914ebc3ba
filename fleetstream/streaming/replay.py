"""Topic streams that stop, restart from their checkpoint and deliver exactly once.

Every sink writes one folder per micro-batch id with overwrite, so a batch
that runs again after a failure or restart replaces its own output and
nothing else. Readers of the sink keep one row per key (offset, id or unit).
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators.tracks import latest_unit_snapshot
from fleetstream.session import scratch_path
from fleetstream.sources import ingest as IN
from fleetstream.sources.tables import append_by_batch, current_rows, merge_by_batch, read_batches
from fleetstream.sources.topic_source import TOPIC_SCHEMA, topic_stream
from fleetstream.sources.topics import read_topic, table_path

INCIDENT_SCHEMA = ("id string, time timestamp, enroute_time timestamp, citizen_id bigint, building_id bigint, "
                   "priority int, in_ambulance boolean, x double, y double")


def batch_folder_sink(out: str, transform):
    """foreachBatch function writing ``transform(batch)`` to ``out/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))
    return write


def run_with_restart(stream: DataFrame, sink, checkpoint: str, stop_after: int = 2,
                     poll_seconds: float = 0.2) -> None:
    """Run until ``stop_after`` batches are done or no input is left, stop, then resume from the checkpoint."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(processingTime="0 seconds").start())
    while query.isActive:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        waiting = query.lastProgress is not None and not query.status["isDataAvailable"] and not query.status["isTriggerActive"]
        if len(done) >= stop_after or waiting:
            break
        time.sleep(poll_seconds)
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    resumed = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    resumed.awaitTermination()


def offset_steps(messages: DataFrame, steps: int) -> list[int]:
    """The last offsets of ``steps`` equal ranges of the offsets of a topic; none for an empty one."""
    low, high = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    return [] if low is None else sorted({low + (high - low) * i // steps for i in range(1, steps + 1)})


def offset_of_rank(messages: DataFrame, share: float, parts: int = 1024) -> int | None:
    """The smallest offset that at least ``share`` of all distinct offsets don't exceed; None without messages.

    Distinct offsets are counted in ``parts`` ranges, then in parts of the one that holds it, and so on.
    """
    low, high, count = messages.agg(F.min("msg_offset"), F.max("msg_offset"), F.countDistinct("msg_offset")).first()
    if low is None:
        return None
    rank = max(1, -int(-count * share // 1))
    while low < high:
        width = -(-(high - low + 1) // parts)
        inside = messages.where(F.col("msg_offset").between(low, high))
        counts = inside.groupBy(F.floor((F.col("msg_offset") - low) / width).alias("part")).agg(
            F.countDistinct("msg_offset").alias("n")).orderBy("part").collect()  # at most ``parts`` rows
        for part, n in counts:
            if rank <= n:
                low, high = low + part * width, min(high, low + (part + 1) * width - 1)
                break
            rank -= n
    return low


def follow_topic(spark: SparkSession, path: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 stops: Iterable[int], start: str | int = "earliest",
                 transform: Callable[[DataFrame], DataFrame] = lambda messages: messages) -> None:
    """Take in a topic up to each of these offsets, as if no more had arrived yet, and stop there.

    Every run resumes from the offset that the one before committed. ``start`` says where the
    first one begins.
    """
    for until in stops:
        messages = transform(topic_stream(spark, path, start, until))
        (messages.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())


def _follow(spark: SparkSession, root: str, topic: str, sink, steps: int) -> None:
    stops = offset_steps(read_topic(spark, root, topic), steps)
    follow_topic(spark, table_path(root, topic), sink, scratch_path(spark, f"{topic}-checkpoint"), stops)


def topic_replay_restart(spark: SparkSession, root: str, steps: int = 4) -> DataFrame:
    """Replay the unit topic as a stream that stops and restarts ``steps`` times; one row per offset."""
    out = scratch_path(spark, "unit-replay")
    _follow(spark, root, "unit_feed", batch_folder_sink(out, lambda b: b.dropDuplicates(["msg_offset"])), steps)
    return read_batches(spark, out, TOPIC_SCHEMA)


def topic_start_latest(spark: SparkSession, root: str, attach: int | None = None, steps: int = 3) -> DataFrame:
    """Attach a reader at the end of the unit topic, then deliver what arrives later, over several restarts.

    ``attach`` is the last offset in the topic when the reader first starts; by default half of all
    offsets are there by then. The messages after it arrive in ``steps`` parts, with a stop after each.
    """
    messages = read_topic(spark, root, "unit_feed")
    attach = offset_of_rank(messages, 0.5) if attach is None else attach
    out = scratch_path(spark, "unit-arrivals")
    if attach is not None:
        later = offset_steps(messages.where(F.col("msg_offset") > attach), steps)
        sink = batch_folder_sink(out, lambda b: b.dropDuplicates(["msg_offset"]))
        follow_topic(spark, table_path(root, "unit_feed"), sink, scratch_path(spark, "unit-arrivals-checkpoint"),
                     [attach, *later], start="latest")
    return read_batches(spark, out, TOPIC_SCHEMA)


def stream_incident_upsert(spark: SparkSession, root: str, steps: int = 4) -> DataFrame:
    """Stream incident messages; each batch is merged into the table, where the latest arrival per id wins."""
    table = scratch_path(spark, "incident-table")
    quarantine = scratch_path(spark, "incident-quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        ingested = IN.ingest_incident_messages(batch)
        append_by_batch(ingested.rejects, quarantine, batch_id)
        merge_by_batch(ingested.accepted, table, batch_id, "id", ["seq"])

    _follow(spark, root, "incident_feed", write, steps)
    return current_rows(spark, table, INCIDENT_SCHEMA)


def stream_latest_snapshot(spark: SparkSession, root: str, steps: int = 4) -> DataFrame:
    """Relay the newest valid message per unit from each batch; the last relayed row per unit wins."""
    out = scratch_path(spark, "snapshot-relay")
    _follow(spark, root, "unit_feed", batch_folder_sink(out, latest_unit_snapshot), steps)
    relayed = read_batches(spark, out, "unit_id bigint, msg_offset bigint, msg_value string")
    latest = F.max_by(F.struct("msg_offset", "msg_value"), F.col("msg_offset"))
    return relayed.groupBy("unit_id").agg(latest.alias("l")).select("unit_id", "l.msg_offset", "l.msg_value")
