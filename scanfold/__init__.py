"""scanfold: normalise security-scanner reports into findings and compliance tables with Spark.

The library turns uploaded scanner output (CSV rows, JSON and XML documents, bug-bounty API
responses) into two fixed tables, validates them and summarises them. Every job is a chain of
DataFrame operations, so it runs unchanged on a laptop or a large cluster.
"""

__version__ = "0.1.0"
