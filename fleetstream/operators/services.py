"""City services: garbage demand against trucks, vehicle registries and building health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstream.functions.columns import pack_flags, vehicle_speed
from fleetstream.functions.names import NO_REASON_CODE

GARBAGE_CODE = 0
SERVICE_TOPIC_PREFIX = "in.telemetry.vehicle."
PUBLISHED_SERVICES = ["garbage", "fire", "health"]


def garbage_requests(transfers: DataFrame, reason_code: int = GARBAGE_CODE) -> DataFrame:
    """Transfer offers of one reason (garbage by default), active or not."""
    return transfers.filter(F.col("reason_code") == reason_code).select(
        "seq", "ts", "building", "amount", "priority", "active")


def window_start(ts, width_seconds: int):
    """Start of the tumbling window ``[k*width, (k+1)*width)`` from the epoch holding ``ts``."""
    width_us = int(width_seconds) * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("long") * F.lit(width_us))


def correlate_requests(requests: DataFrame, vehicles: DataFrame, width_seconds: int = 60,
                       service: str = "garbage") -> DataFrame:
    """Each request with the newest vehicle reading bound for its building in the same window.

    Vehicles are reduced to one row per (target, window) before the join, so
    the join is one-to-at-most-one and never multiplies rows.
    """
    v = vehicles.filter(F.col("service") == service).filter(F.col("target").isNotNull())
    latest = (v.withColumn("_w", window_start(F.col("ts"), width_seconds))
              .groupBy("target", "_w")
              .agg(F.max_by(F.struct("seq", "vehicle_id", "capacity"), F.struct("ts", "seq")).alias("v")))
    req = requests.withColumn("window_start", window_start(F.col("ts"), width_seconds))
    joined = req.join(latest, (req["building"] == latest["target"]) & (req["window_start"] == latest["_w"]), "left")
    return joined.select("seq", "window_start", "building", "amount",
                         F.col("v.seq").alias("vehicle_seq"), F.col("v.vehicle_id").alias("vehicle_id"),
                         F.col("v.capacity").alias("capacity"))


def service_deficits(correlated: DataFrame, threshold: int = 20) -> DataFrame:
    """Requests with no vehicle (unfulfilled) or with ``amount - capacity > threshold`` (late)."""
    no_vehicle = F.col("vehicle_seq").isNull()
    excess = F.col("amount") - F.col("capacity")
    return (correlated.filter(no_vehicle | (excess > threshold))
            .select("seq", "window_start", "building", "amount", "vehicle_id",
                    F.when(~no_vehicle, excess).alias("excess"),
                    F.when(no_vehicle, F.lit("unfulfilled")).otherwise(F.lit("late")).alias("kind")))


def deficits_daily_by_building(deficits: DataFrame) -> DataFrame:
    """Deficits per building and day: unfulfilled and late counts, largest late excess."""
    return deficits.groupBy("building", F.to_date("window_start").alias("day")).agg(
        F.count_if(F.col("kind") == "unfulfilled").alias("unfulfilled"),
        F.count_if(F.col("kind") == "late").alias("late"),
        F.max(F.when(F.col("kind") == "late", F.col("excess"))).alias("max_excess"))


def transfer_reason_counts(transfers: DataFrame) -> DataFrame:
    """Offers per reason label and UTC day, with active offers and total amount."""
    return transfers.groupBy("reason", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("offers"), F.count_if(F.col("active")).alias("active"),
        F.sum(F.col("amount").cast("long")).alias("amount"))


def vehicle_category_counts(vehicles: DataFrame) -> DataFrame:
    """Distinct vehicles and readings per service and decoded category name."""
    cats = F.coalesce(F.col("categories"), F.array(F.lit("NONE")))
    return (vehicles.select("service", "vehicle_id", F.explode(cats).alias("category"))
            .groupBy("service", "category")
            .agg(F.countDistinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("readings")))


def vehicle_readings_from_samples(samples: DataFrame, keep_owner: bool = False) -> DataFrame:
    """Game-memory vehicle samples to readings: speed, ground position and packed flags.

    The target is the sample's real target. ``keep_owner`` also keeps the
    owning building, which routing by service needs.
    """
    extra = ["owner"] if keep_owner else []
    return samples.dropDuplicates(["vehicle_id", "ts"]).select(
        "vehicle_id", "ts", *extra, vehicle_speed("vx", "vy", "vz").alias("speed"),
        F.col("x").cast("double").alias("x"), F.col("z").cast("double").alias("z"),
        "source", "target", "category", pack_flags("flags_lo", "flags_hi").alias("flags"))


def flatten_offers(blocks: DataFrame) -> DataFrame:
    """One row per used slot of each (reason, priority) offer block; stale entries past count dropped."""
    used = F.slice("offers", 1, F.greatest(F.col("count"), F.lit(0)))
    live = blocks.filter((F.col("reason") != NO_REASON_CODE) & F.col("offers").isNotNull())
    flat = live.select("ts", "reason", "priority", F.posexplode(used).alias("slot", "o"))
    key = ((F.col("reason").cast("long") * 8 + F.col("priority")) * 256 + F.col("slot"))
    return flat.select("ts", "reason", "priority", F.col("slot").cast("int").alias("slot"),
                       key.cast("long").alias("offer_key"), F.col("o.active").alias("active"),
                       F.col("o.priority").alias("offer_priority"), "o.amount", "o.x", "o.z",
                       "o.building", "o.vehicle", "o.citizen")


def service_vehicles(buildings: DataFrame, samples: DataFrame, service: str) -> DataFrame:
    """Vehicles owned by buildings of one service, with distinct samples and latest sample time."""
    owners = buildings.filter(F.col("service") == service).select("building_id")
    s = samples.filter(F.col("owner") != 0).dropDuplicates(["vehicle_id", "ts"])
    joined = s.join(owners, s["owner"].cast("long") == owners["building_id"])
    return joined.groupBy("building_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("samples"), F.max("ts").alias("last_ts"))


def building_health(buildings: DataFrame, households: DataFrame, citizens: DataFrame) -> DataFrame:
    """Residents, sick and dead citizens per existing building (bit 0 of flags set)."""
    existing = buildings.filter(F.col("flags").bitwiseAND(F.lit(1)) == 1).select("building_id")
    residents = (households.select(F.col("building_id").cast("long").alias("building_id"),
                                   F.explode(F.coalesce("citizens", F.array().cast("array<bigint>"))).alias("citizen_id"))
                 .filter(F.col("citizen_id") != 0).dropDuplicates(["building_id", "citizen_id"]))
    health = residents.join(citizens, "citizen_id", "left")
    counts = health.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("residents"), F.count_if(F.col("sick")).alias("sick"),
        F.count_if(F.col("dead")).alias("dead"))
    return (existing.join(counts, "building_id", "left")
            .select("building_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ["residents", "sick", "dead"]]))


def abandonment_factors(buildings: DataFrame, transfers: DataFrame, deficits: DataFrame) -> DataFrame:
    """How much more often buildings now gone had each trouble than standing ones, per service.

    A building stands while bit 0 of its flags is set. Its troubles are the reasons of its transfer
    offers, except NONE, and the kinds of its garbage deficits; each counts once per building, so repeated
    offers change nothing. ``lift`` is the share of gone buildings with the trouble over that of
    standing ones, null where either has no buildings or no standing one had it.
    """
    had = (transfers.where(F.col("reason") != "NONE").select("building", F.col("reason").alias("trouble"))
           .unionByName(deficits.select("building", F.col("kind").alias("trouble"))).distinct())
    stands = F.col("flags").bitwiseAND(F.lit(1)) == 1
    marked = buildings.select("building_id", "service", stands.alias("stands"))
    # Services are few, so the counts of either side are small.
    totals = marked.groupBy(F.col("service").alias("of")).agg(F.count_if(~F.col("stands")).alias("gone"),
                                                              F.count_if("stands").alias("standing"))
    cases = marked.join(had, F.col("building_id") == F.col("building").cast("long")).groupBy("service", "trouble").agg(
        F.count_if(~F.col("stands")).alias("gone_with"), F.count_if("stands").alias("standing_with"))
    lift = F.try_divide(F.try_divide("gone_with", "gone"), F.try_divide("standing_with", "standing"))
    return cases.join(totals, F.col("service").eqNullSafe(F.col("of"))).select(
        "service", "trouble", "gone", "standing", "gone_with", "standing_with", lift.alias("lift"))
