"""sluice: event-stream analytics on Spark.

Batch and Structured Streaming jobs for parsing raw messages, enriching them with
dimensions, keyed and windowed aggregation, late-data handling, event patterns,
change-data-capture and a bronze/silver/gold table pipeline. Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans, prunes and pushes filters for the whole job.
"""

__version__ = "0.1.0"
