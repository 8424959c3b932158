"""News-event analytics and alerting on Spark.

The package turns a feed of world events and the articles that mention them
into alerts for subscribers, reports on the event archive, and maintains the
subscriber base. Every job is a plain DataFrame transformation; the same rule
functions serve batch and Structured Streaming jobs.

Layout:

* ``sources``   - readers: landed ZIP feed files, the message log, tables.
* ``functions`` - column expressions shared by the jobs (thresholds, parsing).
* ``operators`` - DataFrame -> DataFrame rules (alerts, reports, lookups,
  subscribers).
* ``sinks``     - idempotent writers for tables and message folders.
* ``streaming`` - Structured Streaming jobs built from the same operators.
* ``plans``     - runnable jobs that read a folder of tables and return a
  result DataFrame.
"""

__version__ = "0.1.0"
