"""Publishing rows as keyed JSON messages, and writing them to a folder topic.

A published frame has ``topic``, ``key`` and ``value`` columns, the shape a
Kafka sink takes; :func:`write_messages` lays the same rows out as one
folder per topic so a file-based stream can replay them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.columns import iso_instant, iso_instant_trimmed

UNIT_TOPIC = "telemetry.ambulance"
TRANSFER_TOPIC = "in.telemetry.transfer"
VEHICLE_TOPIC_PREFIX = "in.telemetry.vehicle."


def _json_key(col) -> F.Column:
    return F.to_json(F.struct(col.cast("long").alias("Key")))


def publish_readings(readings: DataFrame, topic: str = UNIT_TOPIC) -> DataFrame:
    """Readings back to ambulance messages: integer-text key, camelCase JSON body."""
    body = F.struct(
        iso_instant(F.col("ts")).alias("timestamp"), F.col("speed").cast("float").alias("speed"),
        F.col("state").alias("state"), F.col("arriving").alias("arriving"),
        F.col("patients").alias("patients"), F.col("x").cast("float").alias("x"),
        F.col("z").cast("float").alias("z"), F.col("source").alias("source"), F.col("target").alias("target"))
    return readings.select("seq", F.lit(topic).alias("topic"), F.col("unit_id").cast("string").alias("key"),
                           F.to_json(body).alias("value"))


def publish_transfers(offers: DataFrame, topic: str = TRANSFER_TOPIC) -> DataFrame:
    """Flattened offers to transfer messages keyed by their slot key."""
    body = F.struct(
        iso_instant_trimmed(F.col("ts")).alias("Timestamp"), F.col("active").alias("Active"),
        F.col("offer_priority").alias("Priority"), F.col("amount").alias("Amount"),
        F.col("x").alias("PositionEastward"), F.col("z").alias("PositionNorthward"),
        F.col("reason").alias("Reason"), F.col("building").alias("Building"),
        F.col("vehicle").alias("Vehicle"), F.col("citizen").alias("Citizen"))
    return offers.select("offer_key", "ts", F.lit(topic).alias("topic"), _json_key(F.col("offer_key")).alias("key"),
                         F.to_json(body).alias("value"))


def publish_vehicles(readings: DataFrame, buildings: DataFrame,
                     services=("garbage", "fire", "health")) -> DataFrame:
    """Vehicle readings to one topic per owning building's service."""
    owners = buildings.filter(F.col("service").isin(*services)).select(
        F.col("building_id").alias("_owner"), F.col("service").alias("_service"))
    joined = readings.join(owners, readings["owner"].cast("long") == owners["_owner"])
    body = F.struct(
        iso_instant_trimmed(F.col("ts")).alias("Timestamp"), F.col("speed").alias("Speed"),
        F.col("x").alias("PositionEastward"), F.col("z").alias("PositionNorthward"),
        F.col("source").alias("Source"), F.col("target").alias("Target"),
        F.col("category").alias("VehicleCategory"), F.col("flags").alias("Flags"))
    return joined.select("vehicle_id", "ts", F.concat(F.lit(VEHICLE_TOPIC_PREFIX), F.col("_service")).alias("topic"),
                         _json_key(F.col("vehicle_id")).alias("key"), F.to_json(body).alias("value"))


def as_topic_dump(messages: DataFrame, offset_col: str = "seq") -> DataFrame:
    """Shape published messages like a topic dump so the ingest readers accept them."""
    return messages.select(F.col(offset_col).alias("msg_offset"), F.col("topic").alias("msg_topic"),
                           F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
                           F.current_timestamp().alias("msg_ts"))


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write messages as parquet, one folder per topic, and return what was written."""
    messages.write.mode("overwrite").partitionBy("topic").parquet(path)
    return messages.sparkSession.read.schema(messages.schema).parquet(path).select(messages.columns)
