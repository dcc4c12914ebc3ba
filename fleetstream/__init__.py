"""fleetstream: fleet and city-service telemetry analytics on Spark.

Keyed JSON messages from ambulances, hospitals, incidents, transfer offers and
service vehicles become typed readings, trips, change histories and silence
tombstones, and from those response times, fleet availability, speed
profiles, trails, unmet garbage demand and spectra of city metrics.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans the work and it runs unchanged from a
laptop to a large cluster.
"""

__all__ = ["session"]
