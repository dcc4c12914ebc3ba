import random
from collections import Counter

import pytest
from cases import documents, with_odd_columns

from fleetstream.llm.spelling import spelling_variants, word_counts


def _near(a, b):
    """Whether one letter put in, left out or replaced turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _expected(counts):
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if _near(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return out


def _texts():
    """Made-up words over few letters, so that many are near each other, in very uneven numbers."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abÀ", k=rng.randint(6, 8))) for _ in range(400)} | {"a" * n for n in (6, 7, 8, 3000, 3001)}
    texts = []
    for i, w in enumerate(sorted(words)):
        texts += [f"{w.replace('a', 'A', 1)}, x" for _ in range(5 ** rng.randint(1, 4) if i % 9 == 0 else rng.randint(4, 9))]
    return [None, "", "short wörd", *texts]


@pytest.mark.parametrize("index_words", [50_000, 60])
def test_equals_comparing_all_words(spark, index_words):
    texts = _texts()
    counts = Counter(t.split(",")[0].lower().replace("à", "À") for t in texts[3:])
    rows = spelling_variants(documents(spark, texts), index_words=index_words).collect()
    assert len(rows) == len({r.word for r in rows})
    assert {tuple(r) for r in rows} == _expected({w: n for w, n in counts.items() if n >= 5})


def test_tables_without_words_and_odd_columns(spark):
    for texts in ([], [None, "", "12 . 34"]):
        assert spelling_variants(documents(spark, texts)).count() == 0
    docs = with_odd_columns(documents(spark, ["Élan élan ELAN naïve÷naïve"])).selectExpr("*", "1 AS word", "2 AS form")
    assert {r.word: r.n for r in word_counts(docs).collect()} == {"Élan": 1, "élan": 1, "elan": 1, "naïve÷naïve": 1}
