from collections import Counter

from pyspark.sql import functions as F

from fleetstream.llm.sharding import even_tree, number_within, place, with_new_region


def test_growth_moves_rows_only_into_the_new_shard(spark):
    tree = even_tree(2, 2, 4)
    rows = spark.range(20_000).select(place(F.col("id"), tree).alias("old"),
                                      place(F.col("id"), with_new_region(tree, 16)).alias("new")).collect()
    assert all(r.new in (r.old, 16) for r in rows)
    assert all(1100 < n < 1400 for n in Counter(r.old for r in rows).values())
    assert 1000 < sum(r.new == 16 for r in rows) < 1350


def test_weights_set_the_share_and_confine_moves(spark):
    tree = {"a": {"x": (0, 1.0), "y": (1, 1.0)}, "b": {"z": (2, 2.0)}}
    heavier = {"a": tree["a"], "b": {"z": (2, 6.0)}}
    rows = spark.range(20_000).select(place(F.col("id"), tree).alias("old"), place(F.col("id"), heavier).alias("new")).collect()
    assert all(r.new in (r.old, 2) for r in rows)
    assert abs(sum(r.new == 2 for r in rows) / 20_000 - 0.75) < 0.02


def test_slots_have_no_gap_with_nulls_and_repeated_rows(spark):
    rows = spark.createDataFrame([(i % 3, None if i % 5 == 0 else i % 7) for i in range(500)], "shard int, doc_id long")
    slots = {}
    for r in number_within(rows, "shard", ["doc_id"]).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 500
    assert number_within(rows.limit(0), "shard", ["doc_id"]).count() == 0
