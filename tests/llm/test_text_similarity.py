import random

import pytest
from cases import TEXTS, documents, with_odd_columns

from fleetstream.llm import text_similarity
from fleetstream.llm.text_similarity import similar_groups


def _sets(texts):
    words = [(t or "").encode().lower().split() for t in texts]
    return [{tuple(w)} if 0 < len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in words]


def _expected(texts):
    sets, group = _sets(texts), list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("family", [4_000_000, 600])
def test_groups_equal_all_pairs(spark, monkeypatch, family):
    """Chains of near copies, texts that only share a passage, and odd texts; in one and in many blocks."""
    monkeypatch.setattr(text_similarity, "FAMILY_SHINGLES", family)
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(60)]
    chain = [[word() for _ in range(120)]]
    for _ in range(25):
        changed = list(chain[-1])
        changed[rng.randrange(120)] = word()
        chain.append(changed)
    texts = [*TEXTS, *[" ".join(c) for c in chain], *[" ".join(passage + [word() for _ in range(40)]) for _ in range(20)]]
    got = {tuple(r) for r in similar_groups(with_odd_columns(documents(spark, texts))).collect()}
    assert got == _expected(texts)


def test_empty_table_and_repeated_rows(spark):
    assert similar_groups(documents(spark, [])).count() == 0
    twice = similar_groups(documents(spark, ["a b", "A  B"], copies=2)).collect()
    assert sorted(map(tuple, twice)) == [(0, 1, 0), (0, 1, 0), (1, 1, 0), (1, 1, 0)]
