import random

import numpy as np
from cases import SCHEMA, TEXTS, documents
from pyspark.sql import functions as F

from fleetstream.llm.quality import _rising, document_quality, fit_quality, quality_score, text_statistics


def _made_up_documents():
    """Plain sentences, and the same kind of words as shouting or as menu entries."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = ["".join(rng.choices(["ba", "ti", "lo", "ren", "ou"], k=rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        good = i % 4 > 0
        text = " ".join(words).capitalize() + "." if good else (" | " if i % 8 else "!! ").join(words).upper()
        rows.append((i, text, int(good)))
    return rows


def test_held_out_documents_get_their_label(spark, tmp_path):
    rows = _made_up_documents()
    odd = [(1000 + i, t, None) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t, _ in rows + odd], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, q, 0) for i, _, q in rows + odd[:3]], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    assert sorted(found) == [i for i, _, _ in rows + odd]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    held_out = [(found[i].predicted, q) for i, _, q in rows if found[i].held_out]
    assert 150 < len(held_out) < 250 and np.mean([p == q for p, q in held_out]) > 0.97


def test_without_labels_or_with_one_kind(spark):
    stats = documents(spark).select(text_statistics(F.col("text")).alias("stats"))
    for label, expected in ((None, 0.5), (7, 0.5), (1, 1.0), (0, 0.0)):
        model = fit_quality(stats.withColumn("label", F.lit(label).cast("int")))
        scores = [r[0] for r in stats.select(quality_score(F.col("stats"), model)).collect()]
        assert len(scores) == len(TEXTS) and np.allclose(scores, expected)
    assert fit_quality(stats.withColumn("label", F.lit(1)).limit(0)) is None


def test_calibration_curve_is_the_nearest_rising_one():
    rng = np.random.default_rng(1)
    for _ in range(50):
        n = rng.integers(1, 5, 12).astype(float)
        good = np.floor(rng.random(12) * (n + 1))
        place, share = _rising(np.arange(12.0), good, n)
        assert (np.diff(share) > 0).all() and (np.diff(place) > 0).all()
        # At each place: the highest over earlier starts of the lowest mean up to later ends.
        best = [max(min(good[a:b].sum() / n[a:b].sum() for b in range(i + 1, 13)) for a in range(i + 1)) for i in range(12)]
        assert np.allclose(np.unique(np.round(best, 9)), np.unique(np.round(share, 9)))
