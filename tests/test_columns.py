from datetime import datetime, timezone

from pyspark.sql import functions as F

from fleetstream.functions import columns as C


def test_entity_id_fraction_digits(spark):
    rows = [(datetime(2024, 1, 1, 0, 0, 0, us, tzinfo=timezone.utc),) for us in (0, 120000, 123400)]
    df = spark.createDataFrame(rows, "ts timestamp").select(C.entity_id(F.col("ts"), F.lit(7)).alias("id"))
    ids = sorted(r.id for r in df.collect())
    assert ids == ["2024-01-01T00:00:00.120Z-7", "2024-01-01T00:00:00.123400Z-7", "2024-01-01T00:00:00Z-7"]


def test_reason_labels(spark):
    df = spark.createDataFrame([(0,), (114,), (115,), (255,), (None,)], "c long")
    got = [r.r for r in df.select(C.reason_label(F.col("c")).alias("r")).collect()]
    assert got == ["GARBAGE", "CASH", "NONE", "NONE", "NONE"]


def test_bit_sets(spark):
    df = spark.createDataFrame([(0, 2 ** 11 + 2 ** 32), (2 ** 29, 0)], "cat long, fl long")
    got = df.select(C.vehicle_categories(F.col("cat")).alias("c"), C.vehicle_flags(F.col("fl")).alias("f")).collect()
    assert got[0].c == ["NONE"]
    assert got[0].f == ["CREATED", "ARRIVING", "FLOATING"]
    assert got[1].c == ["NONE", "GARBAGE_TRUCK"]
    assert got[1].f == ["CREATED"]
    exact = df.select(C.vehicle_categories(F.col("cat"), exact=True).alias("c")).collect()
    assert exact[0].c == [] and exact[1].c == ["GARBAGE_TRUCK"]


def test_pack_flags_and_speed(spark):
    df = spark.createDataFrame([(-2147483648, 1, 3.0, 0.0, 4.0)], "lo int, hi int, vx float, vy float, vz float")
    r = df.select(C.pack_flags("lo", "hi").alias("f"), C.vehicle_speed("vx", "vy", "vz").alias("s")).first()
    assert r.f == 6442450944
    assert r.s == 31.25


def test_parse_instant(spark):
    df = spark.createDataFrame([("2032-01-01T00:37:43.5402419Z",), ("2032-01-01T00:00:10Z",),
                                ("2032-13-01T00:00:00Z",), ("2032-01-01 00:00:00",), ("x",)], "t string")
    got = [r.p for r in df.select(C.parse_instant(F.col("t")).alias("p")).collect()]
    assert got[0] == datetime(2032, 1, 1, 0, 37, 43, 540241)
    assert got[1] == datetime(2032, 1, 1, 0, 0, 10)
    assert got[2:] == [None, None, None]


def test_trimmed_instant(spark):
    df = spark.createDataFrame([(datetime(2032, 1, 1, 0, 0, 10, 500000),), (datetime(2032, 1, 1, 0, 0, 10),)],
                               "ts timestamp")
    got = [r.t for r in df.select(C.iso_instant_trimmed(F.col("ts")).alias("t")).collect()]
    assert got == ["2032-01-01T00:00:10.5Z", "2032-01-01T00:00:10Z"]
