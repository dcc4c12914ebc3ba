import hashlib
import random
from collections import defaultdict

import pytest

from fleetstream.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turns array<struct<role:string,text:string,turn:int>>, node int, `a.b` int"


def _expected(rows):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in rows:
        clean = tuple((r or "", t or "") for r, t in (x or (None, None) for x in turns or []))
        for d in range(len(clean) + 1):
            members[clean[:d]].append(conv_id)
        ends[clean].append(conv_id)
    out = []
    for node in members:
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                    sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below),
                    sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m),
                    hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(out, key=str)


def _conversations():
    """Made-up chats over few different turns; a third of them are equal."""
    rng = random.Random(9)
    turns = [("user", "a b"), ("user", "a"), ("assistant", " c  d\te "), (None, None), None, ("user", "")]
    rows = [(i, [rng.choice(turns) for _ in range(rng.randint(0, 5))]) for i in range(-20, 220)]
    rows += [(i, [("user", "a b"), ("assistant", "x y z")]) for i in range(1000, 1100)]
    return [*rows, (500, None), (501, [("user", f"{i % 7}") for i in range(300)])]


@pytest.mark.parametrize("batch, block", [(10_000, 100_000), (7, 20), (1, 1)])
def test_equals_plain_tries(spark, batch, block):
    rows = _conversations()
    data = [(i, t if t is None else [x and (*x, 1) for x in t], 1, 2) for i, t in rows]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = prefix_nodes(spark.createDataFrame(data, SCHEMA), block_turns=block).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == _expected(rows)


def test_no_conversations_and_only_empty_ones(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
    found = prefix_nodes(spark.createDataFrame([(3, None, 1, 1), (2, [], 1, 1)], SCHEMA)).collect()
    assert list(map(tuple, found)) == _expected([(3, None), (2, [])])
