"""eventlens: Spark-native event analytics.

Batch and streaming jobs over taxi ride and fare feeds, telemetry frames,
search and request logs, billing events and a quotation table, written as
DataFrame operators that Catalyst plans and Spark distributes.

Layout:

* ``sources``   -- explicit-schema readers, topic folders, the ride text feed,
  table snapshots.
* ``functions`` -- column expressions: geofence and grid cells, text decoding
  and tokens, JSON codecs, number formatting, time helpers.
* ``operators`` -- DataFrame -> DataFrame building blocks: windows, joins and
  matching, lateness, ordering and dedupe, quotation maintenance, sketches,
  learning.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- the same jobs as Structured Streaming queries with
  checkpoints, and a command-line runner.
"""

__version__ = "0.1.0"
