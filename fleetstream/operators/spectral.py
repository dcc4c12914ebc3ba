"""Frequency spectra of city metric series over long sliding windows.

Samples are assigned to every window that holds them (a 3650-day window sliding by 365 days
gives ten) and detrended there. A window can be longer than one task should hold, so nothing here
gathers one: samples are numbered once per series, by chunks of time, and the Fourier
transform runs in parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetstream.operators.sequence import CHUNK, chunk_of, with_running

DAY_US = 86_400 * 1_000_000
WINDOW_DAYS = 3650
SLIDE_DAYS = 365
#: Samples are numbered in chunks of this many days.
CHUNK_DAYS = 30
#: Each step of a transform deals a window to at least MIN_PARTS tasks, and to more if they would
#: take in over PART_VALUES values.
MIN_PARTS = 4
PART_VALUES = 1 << 18


def daily_series(samples: DataFrame, value: str = "deaths") -> DataFrame:
    """A series summed to whole UTC days, zero-filled from its first to its last day."""
    daily = samples.groupBy(F.to_date("ts").alias("day")).agg(
        F.sum(value).alias(value), F.count(F.lit(1)).alias("samples"))
    span = samples.agg(F.min(F.to_date("ts")).alias("a"), F.max(F.to_date("ts")).alias("b"))
    days = span.filter(F.col("a").isNotNull()).select(F.explode(F.sequence("a", "b")).alias("day"))
    return days.join(daily, "day", "left").select(
        "day", F.coalesce(value, F.lit(0)).cast("long").alias(value),
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"))


def sliding_windows(samples: DataFrame, keys=(), window_days: int = WINDOW_DAYS,
                    slide_days: int = SLIDE_DAYS) -> DataFrame:
    """Every (window, sample) pair; windows start at whole multiples of the slide after the epoch.

    Adds window_start, window_end and idx, the sample's position in its window
    in (ts, seq) order. Within a series a window is a run of samples, so positions follow from
    those in the series and the first one in the window.
    """
    keys = list(keys)
    size_us, slide_us = window_days * DAY_US, slide_days * DAY_US
    chunked = samples.withColumn(CHUNK, chunk_of(F.unix_millis("ts"), CHUNK_DAYS * 86_400))
    numbered = with_running(chunked, keys, ["ts", "seq"], [("_place", "sum", F.lit(1), True)]).drop(CHUNK)
    t = F.unix_micros("ts")
    first_k = F.floor((t - F.lit(size_us)) / F.lit(slide_us)).cast("long") + 1
    last_k = F.floor(t / F.lit(slide_us)).cast("long")
    spread = numbered.withColumn("_k", F.explode(F.sequence(first_k, last_k)))
    starts = spread.groupBy(*keys, "_k").agg(F.min("_place").alias("_first"))
    return spread.join(starts, [*keys, "_k"]).select(
        *samples.columns, F.timestamp_micros(F.col("_k") * F.lit(slide_us)).alias("window_start"),
        F.timestamp_micros(F.col("_k") * F.lit(slide_us) + F.lit(size_us)).alias("window_end"),
        (F.col("_place") - F.col("_first")).cast("int").alias("idx"))


def detrended_windows(windows: DataFrame, value: str = "deaths", mode: str = "first", keys=()) -> DataFrame:
    """Drop each window's first sample and subtract it (``first``) or the previous one (``diff``)."""
    keys = [*keys, "window_start"]
    if mode == "first":
        base, on = windows.filter(F.col("idx") == 0).select(*keys, F.col(value).alias("_base")), keys
    elif mode == "diff":
        base = windows.select(*keys, (F.col("idx") + 1).alias("idx"), F.col(value).alias("_base"))
        on = [*keys, "idx"]
    else:
        raise ValueError(f"unknown detrend mode {mode!r}")
    return windows.filter(F.col("idx") >= 1).join(base, on).select(
        *keys, (F.col("idx") - 1).cast("int").alias("j"), (F.col(value) - F.col("_base")).cast("double").alias("value"))


class _Transform:
    """Sizes of one window's transform, and the steps that a task does with its part.

    A transform of any length n is a convolution with a chirp, which works on ``size`` values, a
    power of two. These are the cells of a table of ``rows`` x ``columns``, transformed along one
    side, turned by an angle for each cell, and transformed along the other. Every task has some
    lines of the table; between two steps the table is turned around.
    """

    def __init__(self, n: int, bits: int, parts: int):
        self.n, self.size, self.parts = n, 1 << bits, parts
        self.columns, self.rows = 1 << (bits - bits // 2), 1 << bits // 2

    def lines(self, total: int, part: int) -> np.ndarray:
        return np.arange(total // self.parts * part, total // self.parts * (part + 1))

    def chirp(self, j: np.ndarray) -> np.ndarray:
        return np.exp(-1j * np.pi * (j * j % (2 * self.n)) / self.n)

    def turn(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return np.exp(-2j * np.pi * (row[:, None] * column % self.size) / self.size)

    def first(self, part: int, j: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Transform the samples, and the chirp, over every ``rows``-th place."""
        row = self.lines(self.rows, part)
        table = np.zeros((2, len(row), self.columns), complex)
        table[0, j % self.rows - row[0], j // self.rows] = value * self.chirp(j)
        place = row[:, None] + self.rows * np.arange(self.columns)
        place = np.minimum(place, self.size - place)  # the chirp runs both ways from 0
        table[1] = np.where(place < self.n, self.chirp(place).conj(), 0)
        return np.fft.fft(table, axis=2) * self.turn(row, np.arange(self.columns))

    def second(self, part: int, table: np.ndarray) -> np.ndarray:
        """Finish both transforms, multiply them, and begin the way back."""
        product = np.fft.fft(table, axis=1).prod(axis=0)
        back = np.fft.ifft(product, axis=0) * self.turn(np.arange(self.rows), self.lines(self.columns, part)).conj()
        return back.T[None]

    def third(self, part: int, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Finish the way back; return frequencies up to half the length and their values."""
        k = self.lines(self.rows, part) + self.rows * np.arange(self.columns)[:, None]
        values = np.fft.ifft(table[0], axis=0)
        wanted = k <= self.n // 2
        return k[wanted], values[wanted] * self.chirp(k[wanted])


_PIECES = "n long, bits int, parts int, part int, origin int, cells binary"


def _pieces(keys: dict, plan: _Transform, bits: int, part: int, table: np.ndarray) -> pa.Table:
    """The table cut into one piece for each task of the next step."""
    pieces = [p.tobytes() for p in np.split(table, plan.parts, axis=2)]
    count = len(pieces)
    return pa.table(keys | {"n": [plan.n] * count, "bits": pa.array([bits] * count, pa.int32()),
                            "parts": pa.array([plan.parts] * count, pa.int32()), "part": pa.array(range(count), pa.int32()),
                            "origin": pa.array([part] * count, pa.int32()), "cells": pa.array(pieces, pa.binary())})


def _step(number: int, names: list[str]):
    def run(group: pa.Table) -> pa.Table:
        n, bits, parts, part = (group[c][0].as_py() for c in ("n", "bits", "parts", "part"))
        plan = _Transform(n, bits, parts)

        def keys(count: int) -> dict:
            return {c: group[c].take(pa.array(np.zeros(count, np.int64))) for c in names}

        if number == 1:
            samples = group.filter(pa.compute.is_valid(group["j"]))
            table = plan.first(part, samples["j"].to_numpy().astype(np.int64), samples["value"].to_numpy())
            return _pieces(keys(parts), plan, bits, part, table)
        layers, height, width = (2, plan.rows, plan.columns) if number == 2 else (1, plan.columns, plan.rows)
        ordered = group.sort_by("origin")["cells"].to_pylist()
        table = np.concatenate([np.frombuffer(p, complex).reshape(layers, height // parts, width // parts)
                                for p in ordered], axis=1)
        if number == 2:
            return _pieces(keys(parts), plan, bits, part, plan.second(part, table))
        k, values = plan.third(part, table)
        return pa.table(keys(len(k)) | {"k": pa.array(k, pa.int32()), "re": values.real, "im": values.imag,
                                        "n": pa.array(np.full(len(k), n), pa.int32())})
    return run


def spectrum(detrended: DataFrame, keys=(), window_days: int = WINDOW_DAYS) -> DataFrame:
    """Unnormalised real Fourier transform of each detrended window, bins 0..n/2.

    ``freq_per_day = k / window_days`` and ``period_days = window_days / n``.
    Windows without values give no rows. The work is spread over tasks in three grouped steps.
    """
    keys = [*keys, "window_start"]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in detrended.select(keys).schema)
    length = F.length(F.bin(2 * F.col("n") - 2))  # a power of two that holds 2n - 1 values
    sizes = (detrended.groupBy(*keys).agg(F.count("*").alias("n"))
             .withColumn("bits", F.greatest(length, F.lit(2 * (MIN_PARTS.bit_length() - 1))))
             .withColumn("parts", F.least(F.expr("shiftleft(1, bits div 2)"), F.greatest(
                 F.lit(MIN_PARTS), F.expr(f"shiftleft(1L, bits) div {PART_VALUES}"))).cast("int"))
             .withColumn("bits", F.col("bits").cast("int")))
    rows = F.expr("shiftleft(1, bits div 2)")
    samples = detrended.join(sizes, keys).withColumn(
        "part", F.floor(F.col("j") % rows / (rows / F.col("parts"))).cast("int"))
    # Every part takes part, also one without samples.
    every = sizes.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    table = samples.unionByName(every, allowMissingColumns=True)
    for number in (1, 2):
        table = table.groupBy(*keys, "part").applyInArrow(_step(number, keys), f"{types}, {_PIECES}")
    bins = table.groupBy(*keys, "part").applyInArrow(_step(3, keys), f"{types}, k int, re double, im double, n int")
    own_mirror = (F.col("k") == 0) | (2 * F.col("k") == F.col("n"))  # real for real samples
    days = F.lit(float(window_days))
    return bins.select(*keys, "k", (F.col("k") / days).alias("freq_per_day"), "re",
                       F.when(own_mirror, 0.0).otherwise(F.col("im")).alias("im"), "n",
                       (days / F.col("n")).alias("period_days"))
