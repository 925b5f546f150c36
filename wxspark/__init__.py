"""Spark-native collection and summarisation of current-weather observations.

The package turns landed HTTP responses of a current-weather service into a keyed
observation history and publishes per-city summaries, as batch jobs or as a
restartable Structured Streaming refresh.  Every job is a plain
``DataFrame -> DataFrame`` plan, so Catalyst prunes columns, pushes filters to the
Parquet scan and plans partial aggregation before each shuffle.

Sub-packages:

* ``functions`` - ``Column`` helpers: units, zone-less time, JSON field access, geo.
* ``sources``   - readers with declared schemas (Parquet, JDBC) and the HTTP fetcher.
* ``sinks``     - keyed upsert and replace-table writers for Parquet and JDBC.
* ``operators`` - parsing, merging, summaries, quality checks and analytics.
* ``models``    - Spark ML jobs over the history (clusters, forecasts, imputation).
* ``plans``     - end-to-end jobs and the named query catalogue.
* ``streaming`` - Structured Streaming jobs over the landing zone.
"""

__version__ = "0.1.0"
