"""tagpulse: hashtag trends over short-post feeds and robot device-log analytics on Spark.

The package is organised as

* ``sources``   - fixed schemas and readers for landed tables and landed folders (batch or stream);
* ``functions`` - column expressions: hashtag tokens, keyword words, time bins, command routing,
  telemetry decoding;
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (window counts, rankings, sessions,
  ordered per-device scans, approximate summaries);
* ``plans``     - named jobs of ``(spark, root)`` that read the tables under ``root`` and compose
  operators into one result;
* ``streaming`` - Structured Streaming jobs and sinks (trend announcer, command log, decoded
  telemetry, device state, ingestion).
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
