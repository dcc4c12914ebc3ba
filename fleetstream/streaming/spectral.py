"""The death spectrum as a stream: each ten-year window is transformed once, when it closes.

City messages are read leniently and kept in a table by batch. A window closes when the newest event
time is past its end by the allowed delay; then it is detrended and transformed from that
table with the batch operators, so no task and no state holds a whole window. Samples that arrive
after their window has closed are left out of it. When the input ends, the windows still open are
transformed as they are; a later batch replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import spectral as SP
from fleetstream.session import cut_lineage, scratch_path
from fleetstream.sources import ingest as IN
from fleetstream.sources.tables import append_by_batch, batch_ids, read_batches
from fleetstream.sources.topics import read_topic, table_path
from fleetstream.streaming.replay import follow_topic, offset_steps

SAMPLE_SCHEMA = "seq bigint, ts timestamp, deaths bigint"
SPECTRUM_SCHEMA = ("window_start timestamp, k int, freq_per_day double, re double, im double, n int, "
                   "period_days double")


def transform_windows(spark: SparkSession, out: str, batch_id: int, delay_seconds: int, finish: bool = False) -> None:
    """Write the spectra of the windows that this batch closed, or with ``finish`` of all still open."""
    def limit(before: int) -> tuple:
        done = [f"{out}/samples/batch_id={b}" for b in batch_ids(spark, f"{out}/samples") if b < before]
        rows = spark.read.schema(SAMPLE_SCHEMA).parquet(*done) if done else spark.createDataFrame([], SAMPLE_SCHEMA)
        return rows, rows.agg(F.max("ts") - F.make_dt_interval(secs=F.lit(delay_seconds))).first()[0]

    _, closed_before = limit(batch_id)
    samples, closed = limit(batch_id + 1)
    windows = SP.sliding_windows(cut_lineage(samples.dropDuplicates(["seq"]), "stream-samples"))
    if closed_before is not None:
        windows = windows.where(F.col("window_end") > closed_before)
    if not finish:
        windows = windows.where(F.col("window_end") <= F.lit(closed))
    append_by_batch(SP.spectrum(SP.detrended_windows(windows)), f"{out}/spectrum", batch_id)


def stream_death_spectrum(spark: SparkSession, root: str, steps: int = 3, delay_seconds: int = 60) -> DataFrame:
    """Run the spectrum stream over the city topic with several stops and restarts; all spectrum rows."""
    out = scratch_path(spark, "death-spectrum-stream")

    def write(batch: DataFrame, batch_id: int) -> None:
        append_by_batch(IN.ingest_city_metrics(batch).accepted, f"{out}/samples", batch_id)
        transform_windows(spark, out, batch_id, delay_seconds)

    follow_topic(spark, table_path(root, "city_feed"), write, scratch_path(spark, "death-spectrum-checkpoint"),
                 offset_steps(read_topic(spark, root, "city_feed"), steps))
    last = max(batch_ids(spark, f"{out}/samples"), default=-1)
    transform_windows(spark, out, last + 1, delay_seconds, finish=True)
    return read_batches(spark, f"{out}/spectrum", SPECTRUM_SCHEMA)
