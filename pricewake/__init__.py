"""pricewake: a PySpark engine for disclosure event studies.

It refines raw filings, hourly price bars, ratio snapshots and model labels
into bronze, silver and gold tables; measures the abnormal price reaction to
each filing; builds point-in-time features; and trains, scores and evaluates
reaction classifiers with Spark MLlib. Every operator is a DataFrame to
DataFrame function, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
