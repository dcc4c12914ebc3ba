"""Spelling variants: words one letter apart, found by search in a suffix index of the vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.session import cut_lineage

#: What counts as a word: a run of Latin letters, accents included (and the signs × and ÷ between them).
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words that one index holds, about.
INDEX_WORDS = 50_000
#: Words that are looked up together.
LOOKUP_WORDS = 8_192


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs in all texts; A-Z count as a-z. A null text has no words."""
    lower = F.translate(F.col(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class SuffixIndex:
    """FM-index over distinct words that are set between delimiters.

    All suffixes that start with a pattern are neighbours in suffix order, so a pattern is an
    interval of ranks. ``_before`` leads from the interval of a pattern to that of the pattern
    with one more letter in front.
    """

    def __init__(self, words: list[str]):
        self.words = words
        text = _code_points("\n" + "\n".join(words) + "\n")
        self.letters, symbols = np.unique(text, return_inverse=True)  # the delimiter comes first
        size = len(text)
        rank, width = symbols.astype(np.int64), 1
        while True:  # each turn sorts the suffixes by twice as many letters
            following = np.zeros(size, np.int64)
            following[:-width] = rank[width:] + 1
            key = rank * (size + 1) + following
            self.order = np.argsort(key, kind="stable")
            steps = np.diff(key[self.order]) != 0
            rank[self.order] = np.concatenate([[0], np.cumsum(steps)])
            width *= 2
            if steps.all() or width >= size:
                break
        self.preceding = symbols[self.order - 1]
        places = np.argsort(self.preceding, kind="stable")
        self.size = size
        self.preceding_places = self.preceding[places] * size + places
        self.starts = np.flatnonzero(symbols == 0)

    def _before(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = symbol * self.size
        return np.searchsorted(self.preceding_places, first + low), np.searchsorted(self.preceding_places, first + high)

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that stand before each interval: numbers of intervals, and letters."""
        kinds = len(self.letters)
        wide = high - low > kinds
        # A narrow interval is read, a wide one is asked for every letter.
        narrow = np.flatnonzero(~wide)
        width = (high - low)[narrow]
        within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
        read = np.repeat(narrow, width) * kinds + self.preceding[np.repeat(low[narrow], width) + within]
        asked = (np.flatnonzero(wide)[:, None] * kinds + np.arange(kinds)).ravel()
        pairs = np.concatenate([np.unique(read), asked])
        pairs = pairs[pairs % kinds > 0]
        return pairs // kinds, pairs % kinds

    def near(self, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and an indexed word that differ by one letter put in, left out or replaced.

        The last half of the query is matched as it is, the rest with the one difference; words
        that differ in the last half are not found. Each pair is given once, by its numbers.
        """
        length = np.array([len(q) for q in queries], np.int64)
        points = _code_points("".join(queries))
        symbols = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(symbols, len(self.letters) - 1)] == points
        symbols = np.where(known, symbols, len(self.letters))  # matches nothing
        start = np.cumsum(length) - length
        exact = length // 2

        # Each state is a query, the letters of it that are left, and the interval of what is matched.
        query, left = np.arange(len(queries)), length.copy()
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(self.starts))
        changed = np.zeros(len(queries), bool)
        found = []
        while len(query):
            after = []
            # A difference inside a run of one letter counts at the first letter of the run only.
            open_ = np.flatnonzero(~changed & (left <= (length - exact)[query]))
            q, n, lo, hi = query[open_], left[open_], low[open_], high[open_]
            letter = np.where(n > 0, symbols[start[q] + n - 1], -1)
            earlier = np.where(n > 1, symbols[start[q] + n - 2], -1)
            left_out = (n > 0) & (letter != earlier)
            after.append((q[left_out], n[left_out] - 1, lo[left_out], hi[left_out]))
            state, other = self._letters_before(lo, hi)
            state, other = state[other != letter[state]], other[other != letter[state]]
            lo, hi = self._before(other, lo[state], hi[state])
            after.append((q[state], n[state], lo, hi))
            replaced = n[state] > 0
            after.append((q[state][replaced], n[state][replaced] - 1, lo[replaced], hi[replaced]))

            done = changed & (left == 0)
            lo, hi = self._before(np.zeros(done.sum(), np.int64), low[done], high[done])
            hit = lo < hi
            found.append((query[done][hit], np.searchsorted(self.starts, self.order[lo[hit]])))

            on = left > 0
            query, left, changed = query[on], left[on] - 1, changed[on]
            low, high = self._before(symbols[start[query] + left], low[on], high[on])
            query, left, low, high = (np.concatenate(parts) for parts in zip((query, left, low, high), *after))
            changed = np.concatenate([changed, np.ones(len(query) - len(changed), bool)])
            alive = low < high
            query, left, low, high, changed = query[alive], left[alive], low[alive], high[alive], changed[alive]
        return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def _best_near(table: pa.Table) -> pa.Table:
    """Per word that asks: how many indexed words are near, and the most frequent of them."""
    held = table.filter(table["held"]).select(["word", "turned", "n"]).to_pandas().drop_duplicates("turned")
    # In order of the words as they are written, so that the first of equals is the smallest.
    held = held.sort_values("word", ignore_index=True)
    asking = table.filter(table["asks"])
    backward = asking.num_rows > 0 and asking["backward"][0].as_py()
    rows = {"word": [], "n_near": [], "form_n": [], "form": []}
    if len(held):
        index, often, written = SuffixIndex(held["turned"].tolist()), held["n"].to_numpy(), held["word"].to_numpy()
        for start in range(0, asking.num_rows, LOOKUP_WORDS):
            part = asking.slice(start, LOOKUP_WORDS)
            queries = part["turned"].to_pylist()
            query, near = index.near(queries)
            if backward:  # words that share both halves are found forward already
                new = np.array([not index.words[v].startswith(queries[q][:len(queries[q]) // 2])
                                for q, v in zip(query.tolist(), near.tolist())], bool)
                query, near = query[new], near[new]
            ranked = np.lexsort((near, -often[near], query))
            asked, first, count = np.unique(query[ranked], return_index=True, return_counts=True)
            best = near[ranked][first]
            rows["word"] += part["word"].take(pa.array(asked)).to_pylist()
            rows["n_near"] += count.tolist()
            rows["form_n"] += often[best].tolist()
            rows["form"] += written[best].tolist()
    return pa.table(rows, pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()),
                                     ("form", pa.string())]))


def near_words(vocabulary: DataFrame, min_length: int, index_words: int = INDEX_WORDS) -> DataFrame:
    """Per word of (word, n) rows the number of words one letter away and the most frequent of them.

    Of two words one letter apart, one holds the first or the last half of the other. So every
    word is dealt to the indexes of the halves that it may share, forward and turned around, and looked
    up in those of its own halves. A half that more than ``index_words`` words share gets
    several indexes, and each of its words asks all of them. Words without a near word are left out.
    """
    total = vocabulary.count()
    turned = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).withColumn(
        "turned", F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")))
    length = F.length("word")

    def half(size: Column) -> Column:
        return F.floor(size / 2).cast("int")

    # A near word may be one letter shorter or longer.
    halves = F.filter(F.array(half(length - 1), half(length + 1)), lambda h: h >= min_length // 2)
    dealt = turned.withColumn("size", F.explode(halves)).withColumn("half", F.expr("right(turned, size)"))
    crowded = (dealt.groupBy("backward", "half").agg(F.ceil(F.count("*") / index_words).alias("parts"))
               .where("parts > 1"))
    dealt = dealt.join(crowded, ["backward", "half"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    key = F.xxhash64("half")
    groups = max(1, -(-2 * total // index_words))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    cells = (dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("cell", F.explode(F.array_distinct(F.array(
                 F.struct(F.col("part").alias("held"), F.col("other").alias("asks")),
                 F.struct(F.col("other").alias("held"), F.col("part").alias("asks")))))))
    rows = cells.select(
        "word", "turned", "n", "backward",
        F.when(F.col("parts") > 1, key).otherwise(F.pmod(key, F.lit(groups))).alias("index"), "cell",
        (F.col("cell.held") == F.col("part")).alias("held"),
        ((F.col("cell.asks") == F.col("part")) & (F.col("size") == half(length))).alias("asks"))
    found = rows.groupBy("backward", "index", "cell").applyInArrow(
        _best_near, "word string, n_near long, form_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                     F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5,
                      ratio: int = 5, index_words: int = INDEX_WORDS) -> DataFrame:
    """Group the words of all texts with the more frequent words that they are variants of.

    Words have at least ``min_length`` letters and occur at least ``min_count`` times. ``form`` is
    the most frequent word one letter away (the smallest of equals), if it is at least ``ratio``
    times as frequent, and ``root`` is where a walk from form to form ends. Returns
    (word, form, root, n, n_near, form_n); no texts or no such words give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant")
    counts = word_counts(docs, text).where((F.col("n") >= min_count) & (F.length("word") >= min_length))
    vocabulary = cut_lineage(counts, "vocabulary")
    near = near_words(vocabulary, min_length, index_words)
    clear = F.col("form_n") >= ratio * F.col("n")
    words = cut_lineage(vocabulary.join(near, "word", "left").select(
        "word", F.when(clear, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("form_n")).alias("form_n")), "spelling-forms")

    # Every step to a form multiplies the frequency, so walks are short; each turn doubles the steps taken.
    roots = words.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    most, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while min_count * ratio**(steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            "spelling-roots")
        steps *= 2
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
