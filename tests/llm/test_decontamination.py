from itertools import combinations

from cases import TEXTS, documents, with_odd_columns

from fleetstream.llm.decontamination import MASKS, PASSAGE, SHORTEST, benchmark_overlaps

ITEM = "in which year did the old lighthouse near the northern harbour lose its famous green lamp"


def test_mask_hits_every_passage_with_two_replaced_words():
    for bad in combinations(range(PASSAGE), 2):
        assert any(all(start + p not in bad for p in MASKS[0]) for start in range(PASSAGE - MASKS[0][-1]))


def _replaced(length):
    """Every choice of as many words as may differ in an item of this length."""
    return combinations(range(length), length // 5)


def test_masks_hit_every_short_item_with_replaced_words():
    for length in range(SHORTEST, PASSAGE + 1):
        for bad in _replaced(length):
            assert any(all(start + p not in bad for p in mask) for mask in MASKS for start in range(length - mask[-1]))


def test_short_items_are_found_whole(spark):
    words = ITEM.split()
    items = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(5, PASSAGE)], "item_id long, text string")
    cases = [(n, bad) for n in range(SHORTEST, PASSAGE) for bad in _replaced(n)]
    texts = ["so it says " + " ".join("xx" if i in bad else w for i, w in enumerate(words[:n])) + " and more" for n, bad in cases]
    got = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(documents(spark, texts), items).collect()}
    for i, (n, bad) in enumerate(cases):
        assert (got[i, n].matched, got[i, n].first_word, got[i, n].last_word) == (n - len(bad), 3, n + 2)
    assert all(item >= SHORTEST for _, item in got)


def test_passages_are_found_and_clean_texts_left_alone(spark):
    words = ITEM.split()
    changed = " ".join("xx" if i in (4, 9) else w for i, w in enumerate(words))
    half = " ".join("xx" if i % 2 else w for i, w in enumerate(words))
    texts = [*TEXTS, f"so {ITEM.upper()} indeed", f"so {changed}", half, " ".join(words[:7]), ITEM]
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "two words"), (None, ITEM)], "item_id long, text string")
    got = benchmark_overlaps(with_odd_columns(documents(spark, texts)), items).collect()
    n = len(TEXTS)
    assert {(r.doc_id, r.item_id) for r in got} == {(n, 1), (n + 1, 1), (n + 4, 1)}
    assert {r.doc_id: (r.first_word, r.matched) for r in got}[n] == (1, PASSAGE)
    assert benchmark_overlaps(documents(spark, []), items).count() == 0
    assert benchmark_overlaps(documents(spark), items.limit(0)).count() == 0


def test_seeds_and_passages_are_found_in_separate_stages(spark):
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    plan = benchmark_overlaps(documents(spark), items)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [_best_passage") == 1
    between = plan[plan.index("ArrowEvalPython [_best_passage"):plan.index("ArrowEvalPython [seeds")]
    assert "Exchange hashpartitioning(doc_id" in between
