"""Spark-native analytics for daily stock-index composition snapshots and price captures.

The package turns raw daily index reports, landing deliveries and stored history into
refined, silver and gold snapshot tables, reports day-over-day changes, and turns captured
price-service responses into clean tick records. Everything runs as DataFrame / Spark SQL /
Structured Streaming jobs:

* ``pregao.sources``   -- typed table readers, report-file and notice parsing sources
* ``pregao.functions`` -- column expressions (number/date/label parsing, JSON prices, formats)
* ``pregao.operators`` -- DataFrame -> DataFrame operators (snapshots, reports, quotes, notices)
* ``pregao.sinks``     -- partitioned writers, catalog registration, archives and quarantine
* ``pregao.plans``     -- end-to-end batch jobs (report ingest, layer refresh, full rebuild)
* ``pregao.streaming`` -- streaming jobs (tick stream, report ingest stream, latest prices)
* ``pregao.queries``   -- one function per named query taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
