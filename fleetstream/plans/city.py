"""City service analyses: transfers, garbage deficits, vehicles, buildings and metric spectra."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.operators import services as SV
from fleetstream.operators import spectral as SP
from fleetstream.operators.cases import pileup_knock_on as follow_pileups
from fleetstream.operators.alerts import death_waves
from fleetstream.session import cut_lineage, scratch_path
from fleetstream.sources import ingest as IN
from fleetstream.sources.publish import publish_transfers, publish_vehicles, write_messages
from fleetstream.sources.tables import keep_ingested
from fleetstream.sources.topics import read_table, read_topic


def transfers(spark: SparkSession, root: str) -> DataFrame:
    return IN.ingest_transfers(read_topic(spark, root, "transfer_feed")).accepted


def vehicles(spark: SparkSession, root: str) -> DataFrame:
    return IN.ingest_vehicles(read_topic(spark, root, "vehicle_feed")).accepted


def city_deaths(spark: SparkSession, root: str) -> DataFrame:
    return IN.ingest_city_metrics(read_topic(spark, root, "city_feed")).accepted


def death_samples(spark: SparkSession, root: str) -> DataFrame:
    """The death series from a written table, for jobs that go over it more than once."""
    return cut_lineage(city_deaths(spark, root), "death-samples")


def ingest_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfer offers read leniently, reason labelled; rejected messages go to a table of their own."""
    found = IN.ingest_transfers(read_topic(spark, root, "transfer_feed"))
    return keep_ingested(found, scratch_path(spark, "transfers"))


def ingest_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Service vehicle messages with decoded names; rejected messages go to a table of their own."""
    found = IN.ingest_vehicles(read_topic(spark, root, "vehicle_feed"))
    return keep_ingested(found, scratch_path(spark, "vehicles"))


def ingest_city_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The city's death counts over event time."""
    return city_deaths(spark, root)


def garbage_requests(spark: SparkSession, root: str) -> DataFrame:
    """Garbage transfer offers."""
    return SV.garbage_requests(transfers(spark, root))


def correlate_requests(spark: SparkSession, root: str, width_seconds: int = 60) -> DataFrame:
    """Garbage requests paired with the newest truck bound there in the same minute."""
    return SV.correlate_requests(SV.garbage_requests(transfers(spark, root)), vehicles(spark, root),
                                 width_seconds)


def service_deficits(spark: SparkSession, root: str, width_seconds: int = 60, threshold: int = 20) -> DataFrame:
    """Unfulfilled and late garbage requests, written as one labelled table."""
    deficits = SV.service_deficits(correlate_requests(spark, root, width_seconds), threshold)
    return cut_lineage(deficits, "service-deficits")


def deficits_daily_by_building(spark: SparkSession, root: str) -> DataFrame:
    """Garbage deficits per building and day."""
    return SV.deficits_daily_by_building(service_deficits(spark, root))


def transfer_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Offers per reason and day."""
    return SV.transfer_reason_counts(transfers(spark, root))


def vehicle_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles per service and category."""
    return SV.vehicle_category_counts(vehicles(spark, root))


def vehicle_readings_from_samples(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle readings derived from game-memory samples."""
    return SV.vehicle_readings_from_samples(read_table(spark, root, "vehicle_samples"))


def flatten_offers(spark: SparkSession, root: str) -> DataFrame:
    """One row per used transfer offer slot."""
    return SV.flatten_offers(read_table(spark, root, "offer_blocks"))


def publish_transfer_messages(spark: SparkSession, root: str) -> DataFrame:
    """Flattened offers as transfer-topic messages."""
    messages = publish_transfers(SV.flatten_offers(read_table(spark, root, "offer_blocks")))
    return write_messages(messages, scratch_path(spark, "transfer-messages"))


def publish_vehicle_messages(spark: SparkSession, root: str) -> DataFrame:
    """Service vehicle readings as messages routed by service."""
    readings = SV.vehicle_readings_from_samples(read_table(spark, root, "vehicle_samples"), keep_owner=True)
    messages = publish_vehicles(readings, read_table(spark, root, "buildings"))
    return write_messages(messages, scratch_path(spark, "vehicle-messages"))


def service_vehicles(spark: SparkSession, root: str, service: str = "garbage") -> DataFrame:
    """Vehicles owned by buildings of one service."""
    return SV.service_vehicles(read_table(spark, root, "buildings"), read_table(spark, root, "vehicle_samples"),
                               service)


def building_health(spark: SparkSession, root: str) -> DataFrame:
    """Residents, sick and dead per existing building."""
    return SV.building_health(read_table(spark, root, "buildings"), read_table(spark, root, "households"),
                              read_table(spark, root, "citizens"))


def death_series_daily(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per day, zero-filled."""
    return SP.daily_series(city_deaths(spark, root), "deaths")


def sliding_windows(spark: SparkSession, root: str) -> DataFrame:
    """Death samples in their ten-year windows."""
    return SP.sliding_windows(death_samples(spark, root)).select(
        "window_start", "window_end", "seq", "ts", "deaths", "idx")


def detrended_windows(spark: SparkSession, root: str, mode: str = "first") -> DataFrame:
    """Detrended death windows."""
    return SP.detrended_windows(SP.sliding_windows(death_samples(spark, root)), "deaths", mode)


def death_spectrum(spark: SparkSession, root: str, mode: str = "first") -> DataFrame:
    """Spectrum of each detrended ten-year window of deaths."""
    return SP.spectrum(detrended_windows(spark, root, mode))


def death_spectrum_diff(spark: SparkSession, root: str) -> DataFrame:
    """Spectrum over difference-detrended windows."""
    return death_spectrum(spark, root, "diff")


def metric_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Spectra of deaths, births, population and sick counts as keyed series."""
    samples = cut_lineage(IN.city_metric_samples(read_topic(spark, root, "city_feed")), "metric-samples")
    windows = SP.sliding_windows(samples, keys=["metric"])
    detrended = SP.detrended_windows(windows, "value", "first", keys=["metric"])
    return SP.spectrum(detrended, keys=["metric"]).drop("period_days")


def death_wave_alerts(spark: SparkSession, root: str, baseline_days: int = 90, factor: float = 2.0) -> DataFrame:
    """Spells of days on which deaths stand far above their recent level, written as a table."""
    return cut_lineage(death_waves(death_series_daily(spark, root), baseline_days, factor), "death-waves")


def pileup_knock_on(spark: SparkSession, root: str) -> DataFrame:
    """Each garbage pileup with the sickness call and then the death call that came next from its building."""
    offers = cut_lineage(transfers(spark, root), "transfers")
    pairs = SV.correlate_requests(SV.garbage_requests(offers), vehicles(spark, root))
    pileups = SV.service_deficits(pairs).join(offers.select("seq", "ts"), "seq")
    return follow_pileups(pileups, offers)


def abandonment_factors(spark: SparkSession, root: str) -> DataFrame:
    """Which calls and garbage pileups go with buildings being abandoned, per service."""
    offers = cut_lineage(transfers(spark, root).select("seq", "ts", "building", "amount", "priority", "active",
                                                       "reason_code", "reason"), "transfers")
    deficits = SV.service_deficits(SV.correlate_requests(SV.garbage_requests(offers), vehicles(spark, root)))
    return SV.abandonment_factors(read_table(spark, root, "buildings"), offers, deficits)
