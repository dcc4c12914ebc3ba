"""Garbage requests paired with trucks as a stream-to-stream join.

Both topics are read leniently, given a one-minute event-time watermark and
deduplicated by offset within it. Each request is left-outer-joined with the
garbage trucks bound for its building in the same tumbling window; the
time bound ``|truck.ts - request.ts| < width`` lets Spark drop join state
once the watermark passes. Joined rows are logged per micro-batch, and the
pairing keeps the newest truck per request. Rows later than the watermark
are dropped, as in any watermarked stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators.services import garbage_requests, service_deficits, window_start
from fleetstream.session import scratch_path
from fleetstream.sources import ingest as IN
from fleetstream.sources.topics import read_topic, stage_topic_files
from fleetstream.streaming.replay import batch_folder_sink

TRANSFER_SCHEMA = "msg_offset bigint, msg_key string, msg_value string, msg_ts timestamp"
VEHICLE_SCHEMA = "msg_offset bigint, msg_topic string, msg_key string, msg_value string, msg_ts timestamp"


def _stream(spark: SparkSession, folder: str, schema: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def correlation_stream(requests: DataFrame, vehicles: DataFrame, width_seconds: int = 60,
                       delay: str = "1 minute") -> DataFrame:
    """Stream of (request, candidate truck) rows; null truck columns for unmatched requests."""
    req = (requests.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
           .withColumn("window_start", window_start(F.col("ts"), width_seconds)))
    veh = (vehicles.filter(F.col("service") == "garbage").filter(F.col("target").isNotNull())
           .withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
           .select(F.col("seq").alias("vehicle_seq"), "vehicle_id", "capacity", F.col("target").alias("_target"),
                   F.col("ts").alias("_vts"), window_start(F.col("ts"), width_seconds).alias("_vw")))
    width = F.expr(f"INTERVAL {int(width_seconds)} SECONDS")
    cond = ((req["building"] == veh["_target"]) & (req["window_start"] == veh["_vw"])
            & (veh["_vts"] > req["ts"] - width) & (veh["_vts"] < req["ts"] + width))
    return req.join(veh, cond, "leftOuter").select(
        "seq", "window_start", "building", "amount", "vehicle_seq", "vehicle_id", "capacity", "_vts")


def newest_pairing(log: DataFrame) -> DataFrame:
    """One row per request with its newest truck (or none), like the batch pairing."""
    best = F.max_by(F.struct("vehicle_seq", "vehicle_id", "capacity"),
                    F.when(F.col("vehicle_seq").isNotNull(), F.struct("_vts", "vehicle_seq")))
    return log.groupBy("seq", "window_start", "building", "amount").agg(best.alias("v")).select(
        "seq", "window_start", "building", "amount", F.col("v.vehicle_seq").alias("vehicle_seq"),
        F.col("v.vehicle_id").alias("vehicle_id"), F.col("v.capacity").alias("capacity"))


def _run_correlation(spark: SparkSession, root: str, files: int) -> DataFrame:
    t_folder = scratch_path(spark, "transfer-topic")
    v_folder = scratch_path(spark, "vehicle-topic")
    t_files = stage_topic_files(read_topic(spark, root, "transfer_feed"), t_folder, files)
    v_files = stage_topic_files(read_topic(spark, root, "vehicle_feed"), v_folder, files)
    requests = garbage_requests(IN.ingest_transfers(_stream(spark, t_folder, TRANSFER_SCHEMA, t_files), dedupe=False).accepted)
    vehicles = IN.ingest_vehicles(_stream(spark, v_folder, VEHICLE_SCHEMA, v_files), dedupe=False).accepted
    out = scratch_path(spark, "garbage-pairs")
    query = (correlation_stream(requests, vehicles).writeStream
             .foreachBatch(batch_folder_sink(out, lambda b: b))
             .option("checkpointLocation", scratch_path(spark, "garbage-pairs-checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return newest_pairing(spark.read.parquet(out).drop("batch_id"))


def stream_garbage_correlation(spark: SparkSession, root: str, files: int = 8) -> DataFrame:
    """Garbage requests paired with trucks by a watermarked stream-to-stream join."""
    return _run_correlation(spark, root, files)


def garbage_deficit_job(spark: SparkSession, root: str, files: int = 8) -> DataFrame:
    """The deficit job as a stream: write unfulfilled and late deficits; rows per table."""
    pairs = _run_correlation(spark, root, files)
    out = scratch_path(spark, "garbage-deficits")
    deficits = service_deficits(pairs)
    deficits.write.mode("overwrite").partitionBy("kind").parquet(out)
    written = spark.read.parquet(out)
    return written.groupBy(F.col("kind").alias("table_name")).agg(F.count(F.lit(1)).alias("rows"))
