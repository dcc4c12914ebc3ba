import random

from cases import SCHEMA, TEXTS, documents
from pyspark.sql import functions as F

from fleetstream.llm.language import identify, learn


def _text(rng, syllables):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(30))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(4)
    kinds = {"aa": ["ba", "ti", "lo", "ren"], "bb": ["sch", "ung", "eit", "ba"], "cc": ["ção", "ti", "nhe", "os"]}
    rows = [(i, _text(rng, kinds[lang]), lang, None, None) for i in range(120) for lang in kinds]
    trees = learn(spark.createDataFrame(rows, SCHEMA))
    fresh = spark.createDataFrame([(i, _text(rng, kinds[lang]), lang, None, None) for i in range(30) for lang in kinds], SCHEMA)
    found = fresh.select("lang", identify(F.col("text"), trees).alias("f")).collect()
    assert sum(r.lang == r.f.lang for r in found) >= 88 and all(0 <= r.f.score <= 1 for r in found)
    odd = {r.doc_id: r.f.lang for r in documents(spark).select("doc_id", identify(F.col("text"), trees).alias("f")).collect()}
    assert {i for i, lang in odd.items() if lang == "und"} == {i for i, t in enumerate(TEXTS) if not any(map(str.isalpha, t or ""))}


def test_nothing_learned_gives_no_language(spark):
    assert learn(documents(spark, [])) is None and learn(documents(spark, [None, ""])) is None
    assert documents(spark, ["abc"]).select(identify(F.col("text"), None).alias("f")).first().f.lang == "und"
