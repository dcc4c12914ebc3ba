"""Byte pair encoding and decoding through a compiled token automaton.

The merges of a vocabulary are compiled into a deterministic automaton whose
arcs carry whole tokens and which accepts exactly the token sequences that the
merges produce. Encoding a word then means following the one accepted path
that spells it; decoding means writing out the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.memo import Memo
from fleetstream.session import long_rows

NEVER = 1 << 60


class TokenAutomaton:
    """Deterministic automaton over tokens, grown by one gadget per merge.

    It starts as one state with a looping arc for every base symbol. The gadget
    for a merge ``(a, b)`` copies the state that ``a`` arcs enter, leaves out the
    ``b`` arc of the copy, sends all ``a`` arcs there, and lays an ``ab`` arc
    beside every ``a`` arc, ending where ``b`` arcs end. So ``a`` can no longer be
    followed by ``b``, and ``ab`` can stand in its place.

    Copies share their arcs with the state they were copied from: only the arc
    left out is stored, with the step of its merge. An arc ``t`` of the state that
    ``u`` enters is missing if that state or an ancestor left out ``t`` itself, or
    left out the arc that ``t`` was laid beside before ``t`` existed.
    """

    def __init__(self, n_symbols: int):
        self.left_out: list[dict[int, int]] = [{} for _ in range(n_symbols)]
        self.copied_from: list[tuple[int, int]] = [(-1, NEVER)] * n_symbols
        self.laid_beside: list[tuple[int, int]] = [(-1, NEVER)] * n_symbols

    def add_merge(self, a: int, b: int) -> int:
        """Apply the gadget of the next merge and return the number of its token."""
        step = len(self.left_out)
        self.left_out[a].setdefault(b, step)
        self.left_out.append({})
        self.copied_from.append((b, step))
        self.laid_beside.append((a, step))
        return step

    def has_arc(self, after: int, token: int) -> bool:
        """Whether ``token`` may follow ``after``."""
        state, state_step = after, NEVER
        while state >= 0:
            left_out = self.left_out[state]
            if left_out:
                arc, arc_step = token, NEVER
                while arc >= 0:
                    cut = left_out.get(arc, NEVER)
                    if cut < state_step and cut <= arc_step:
                        return False
                    arc, arc_step = self.laid_beside[arc]
            state, state_step = self.copied_from[state]
        return True


class WordTokenizer:
    """Tokenizer for lower-cased words whose last symbol carries an end mark.

    ``spec`` is the parsed JSON description of the tokenizer. Texts are put in
    NFC, lower-cased and split by the pattern of the description; each piece is
    encoded on its UTF-8 bytes. Special tokens inside a text are kept as such.
    """

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        byte_of = _printable_bytes()
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = split["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for label, i in [*vocab.items(), *self.special.items()]:
            self.labels[i] = label

        symbols = sorted((s for s in vocab if s in byte_of or s.removesuffix(end) in byte_of and s.endswith(end)),
                         key=vocab.get)
        number = {s: n for n, s in enumerate(symbols)}
        self.automaton = TokenAutomaton(len(symbols))
        for a, b in (m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            number[a + b] = self.automaton.add_merge(number[a], number[b])
        # Arcs by the bytes they spell, apart for those that end a word.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        self.ids = np.zeros(len(number), dtype=np.int32)
        for label, n in number.items():
            ends = label.endswith(end)
            spelled = bytes(byte_of[c] for c in (label.removesuffix(end) if ends else label))
            (self.final if ends else self.inner)[spelled] = n
            self.ids[n] = vocab[label]
        # Longest label by its first three bytes, so that few lengths are tried.
        self.longest: dict[bytes, int] = {}
        for spelled in (*self.inner, *self.final):
            self.longest[spelled[:3]] = max(len(spelled), self.longest.get(spelled[:3], 0))

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def encode_word(self, word: str, arcs: dict[int, bool]) -> bytes:
        """Token ids of one piece, as packed 32-bit integers.

        Follows arcs from the start, longest label first, and steps back from
        dead ends, each of which is entered once. ``arcs`` is the table of
        transitions that earlier words have asked for.
        """
        text = word.encode("utf-8")
        size, inner, final, longest = len(text), self.inner, self.final, self.longest
        path: list[int] = []
        tries: list[int] = []
        dead: set[tuple[int, int]] = set()
        start, after = 0, -1
        stop = min(size, longest.get(text[:3], 2))
        while start < size:
            while stop > start:
                token = (inner if stop < size else final).get(text[start:stop])
                if token is not None and (after < 0 or arcs[after << 32 | token]) and (stop, token) not in dead:
                    break
                stop -= 1
            if stop > start:
                path.append(token)
                tries.append(start)
                start, after = stop, token
                stop = min(size, start + longest.get(text[start:start + 3], 2))
            else:
                dead.add((start, path.pop()))
                stop, start = start - 1, tries.pop()
                after = path[-1] if path else -1
        return self.ids[path].tobytes()

    def encoder(self) -> Callable[[str | None], bytes]:
        """A function from a text to its packed token ids, with a memory of words.

        No piece reaches over a space, so the text is cut at spaces and each
        distinct cutting is normalised, split and encoded once.
        """
        find = regex.compile(self.pattern).findall
        special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        packed = {s: np.int32(i).tobytes() for s, i in self.special.items()}
        arcs = Memo(lambda pair: self.automaton.has_arc(pair >> 32, pair & 0xFFFFFFFF))
        pieces = Memo(lambda piece: self.encode_word(piece, arcs))

        def encode_cutting(cutting: str) -> bytes:
            # A capital sigma is lower-cased alike wherever it stands.
            plain = unicodedata.normalize("NFC", cutting).replace("Σ", "σ").lower()
            return b"".join(map(pieces.__getitem__, find(plain)))

        cuttings = Memo(encode_cutting)

        def encode(text: str | None) -> bytes:
            parts = []
            for part in special.split(text or "") if special else [text or ""]:
                if part in packed:
                    parts.append(packed[part])
                else:
                    parts.extend(map(cuttings.__getitem__, part.split(" ")))
            for memory in (arcs, pieces, cuttings):
                memory.trim()
            return b"".join(parts)

        return encode


def _printable_bytes() -> dict[str, int]:
    """Byte by the character that stands for it in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def _parts(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The same rows in smaller pieces, since their results are larger than they are."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), rows):
            yield batch.slice(start, rows)


def encode(docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", ids: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """Add the token ids of the whole text as array column ``ids``.

    With ``decoded`` the text that the ids decode to is added too, by the same Python worker,
    which holds the tokenizer already. A null or empty text has no tokens. All other columns
    and rows stay; columns that have these names already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # as large as the vocabulary

    @F.arrow_udf("ids array<int>, decoded string")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_text = shared.value.encoder()
        for part in _parts(batches):
            packed = [encode_text(x.as_py()) for x in part]
            offsets = np.zeros(len(packed) + 1, dtype=np.int32)
            np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            back = _joined_labels(found, shared.value.labels) if decoded else pa.nulls(len(found), pa.string())
            yield pa.StructArray.from_arrays([found, back], ["ids", "decoded"])

    rows = docs.withColumn(ids, coded(F.col(text)))
    if decoded:
        rows = rows.withColumn(decoded, F.col(ids)["decoded"])
    return rows.withColumn(ids, F.col(ids)["ids"])


def _joined_labels(ids: pa.Array, labels: list[str]) -> pa.Array:
    return pa.array([" ".join(map(labels.__getitem__, x.values.to_numpy(zero_copy_only=False).tolist()))
                     if x.is_valid else None for x in ids], pa.string())


def decode(ids: Column, tokenizer: WordTokenizer) -> Column:
    """Text of an array of token ids: the labels of the arcs, joined by spaces; null for null."""
    shared = SparkSession.active().sparkContext.broadcast(tokenizer.labels)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in _parts(batches):
            yield _joined_labels(part, shared.value)

    return text(ids)


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = WordTokenizer.from_file(path)
    docs = long_rows(spark).read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode(docs, tokenizer, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.translate(F.col("ids").cast("string"), "[],", ""), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
