"""Live trails as a stream, with the per-unit state kept as a small table.

A unit's trail state is its cut (the newest returned-and-arriving reading, by
``(ts, seq)``) and its ten newest later positions. That state merges
exactly whatever order rows arrive in: a later cut only drops the oldest
entries, and the ten newest of a subset are the ten newest of the whole set
above the cut. Each micro-batch merges its readings into the previous state
version with native Spark (a per-unit maximum and a ranked top ten, so one
busy unit never needs a single task) and writes the new version under its
batch id, so a replayed batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetstream.functions.names import RETURNING_STATES
from fleetstream.session import scratch_path
from fleetstream.sources import ingest as IN
from fleetstream.sources.tables import append_by_batch, current_rows
from fleetstream.sources.topics import read_topic, table_path
from fleetstream.streaming.replay import follow_topic, offset_steps

STATE_SCHEMA = "unit_id bigint, kind string, ts timestamp, seq bigint, x double, z double"


def _as_state_rows(readings: DataFrame) -> DataFrame:
    returned = F.col("state").isin(*RETURNING_STATES) & F.col("arriving")
    return readings.select("unit_id", F.when(returned, F.lit("cut")).otherwise(F.lit("pos")).alias("kind"),
                           "ts", "seq", "x", "z")


def merge_trail_state(state: DataFrame, rows: DataFrame, n: int = 10) -> DataFrame:
    """New state from the previous state and new state rows (kind ``cut`` or ``pos``)."""
    both = state.unionByName(rows).dropDuplicates(["unit_id", "kind", "seq"])
    key = F.struct("ts", "seq")
    cuts = (both.filter(F.col("kind") == "cut").groupBy("unit_id")
            .agg(F.max_by(F.struct("ts", "seq", "x", "z"), key).alias("c"))
            .select("unit_id", F.lit("cut").alias("kind"), "c.ts", "c.seq", "c.x", "c.z"))
    cut_keys = cuts.select("unit_id", F.struct("ts", "seq").alias("_cut"))
    pos = both.filter(F.col("kind") == "pos").join(cut_keys, "unit_id", "left")
    pos = pos.filter(F.col("_cut").isNull() | (key > F.col("_cut"))).drop("_cut")
    w = Window.partitionBy("unit_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    newest = pos.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")
    return cuts.unionByName(newest)


def trails_of(state: DataFrame) -> DataFrame:
    """The trail rows of a state table: rank 1 newest."""
    w = Window.partitionBy("unit_id").orderBy(F.col("ts").desc(), F.col("seq").desc())
    return (state.filter(F.col("kind") == "pos").withColumn("rank", F.row_number().over(w))
            .select("unit_id", "rank", "ts", "x", "z"))


def stream_live_trails(spark: SparkSession, root: str, steps: int = 4) -> DataFrame:
    """Stream unit readings with several stops and restarts, keep trail state per batch; the final trails."""
    states = scratch_path(spark, "trail-state")

    def write(batch: DataFrame, batch_id: int) -> None:
        state = current_rows(spark, states, STATE_SCHEMA, before=batch_id)
        readings = IN.ingest_unit_readings(batch).accepted
        append_by_batch(merge_trail_state(state, _as_state_rows(readings)), states, batch_id)

    follow_topic(spark, table_path(root, "unit_feed"), write, scratch_path(spark, "trail-checkpoint"),
                 offset_steps(read_topic(spark, root, "unit_feed"), steps))
    return trails_of(current_rows(spark, states, STATE_SCHEMA))
