"""Crash analytics on Spark.

Cleans a city's police-reported road-crash feed, lays it out as a month-partitioned
warehouse table, models it as a star schema with data tests, and reports where,
when and why crashes happen.  Every step is a DataFrame transformation, so Spark
plans, distributes and optimizes the whole job.
"""

__version__ = "0.1.0"
