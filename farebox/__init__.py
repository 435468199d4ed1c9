"""farebox: ride-hailing ELT and analytics on Apache Spark.

Raw change-capture extracts of trips, payments, drivers, riders, cities and
driver status events are staged (latest version per key, typed and
cleaned), enriched (payments rolled up to trips, revenue, duration and
fraud flags, lifetime totals) and published as a star schema of one fact
and four dimensions. Data checks, freshness monitoring, audits, analytic
reports, incremental and streaming maintenance sit on top of the same
DataFrame functions.
"""

__version__ = "0.1.0"
