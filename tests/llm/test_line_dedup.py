from cases import TEXTS, documents, with_odd_columns

from fleetstream.llm.line_dedup import LineRuns, drop_repeated_lines

SPACES = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))


def _expected(texts):
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 40:
                holders.setdefault(_key(line), set()).add(i)
    out = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        left = [x for x in lines if len(holders.get(_key(x), ())) < 5 or max(holders[_key(x)]) == i]
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


def test_lines_equal_a_plain_count(spark):
    got = drop_repeated_lines(with_odd_columns(documents(spark))).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == _expected(TEXTS)
    assert sum(r.n_dropped for r in got) == 6
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_runs_are_merged_by_level(spark):
    runs = LineRuns(spark, min_docs=3, fanout=2)
    for doc in (9, 7, 5, 3):
        runs.add(spark.createDataFrame([(doc, b"common"), (doc, str(doc).encode())], "doc long, key binary"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert [(bytes(r.key), r.n_docs, r.keeper) for r in runs.repeated().collect()] == [(b"common", 3, 9)]


def test_a_filter_on_what_is_left_does_not_cut_texts_twice(spark):
    left = drop_repeated_lines(documents(spark)).where("text RLIKE '[^ ]' AND n_lines > 1")
    assert left._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
