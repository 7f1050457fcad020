"""Incident analytics on Spark.

Reads city incident exports (typed snapshots, raw CSV lines and a live report
feed), keeps the current version of every record, and answers the standard
questions about them: category rankings, time-of-day bands, busiest months,
arrest outcomes by place and k-means zones, plus the chart and map datasets
built from those answers. Every operation is a DataFrame transformation that
Spark plans and distributes; only k-row results (such as zone centres) ever
reach the driver.
"""

__version__ = "0.1.0"
