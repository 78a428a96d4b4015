"""paxdemand: air-travel demand analytics on Spark.

The library turns a raw feed of booking events (one JSON travel-record
snapshot per line) plus an airport reference table into passenger-demand
reports: which destination countries a carrier's flights from a home country
serve, per season and local weekday, and a family of related network,
status and streaming views.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans the whole job and the same code runs on a
laptop session or a cluster.

Packages:

* ``sources``   -- readers for the booking feed, airports and itineraries.
* ``functions`` -- column expressions: strict JSON access, time parsing,
  calendars, distances.
* ``operators`` -- composable DataFrame transformations (ingest, lookups,
  eligibility, legs, metrics, status history, graphs, sketches).
* ``plans``     -- complete jobs (the destination report and its variants,
  network and status analyses) taking ``(spark, data_dir, **params)``.
* ``streaming`` -- Structured Streaming and merge-based incremental jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
