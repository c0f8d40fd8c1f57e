"""cabtrail: trip-record preparation and analytics as composable Spark jobs.

Raw monthly trip deliveries are unioned by column name, cleaned with null and
interquartile-range rules that keep every rejected row with its reason,
enriched with zone and hourly weather lookups through size-checked broadcast
joins, given time, fare and weather features, and summarised as pivoted
heatmaps and long-form reports.  Every operator takes and returns a
``DataFrame``; only the modules under ``sources`` and ``streaming`` touch paths.
"""

__version__ = "0.1.0"
