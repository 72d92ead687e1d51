"""ledgerlens: card-transaction scoring and fraud analytics on Apache Spark.

The package reads card transactions from files or a message topic, sets
invalid messages aside, prepares model features, flags likely fraud with a
linear classifier (or any caller-supplied predictor), keeps the latest
version of every transaction in a versioned store, and answers analytic
queries over that store.  Batch and Structured Streaming jobs share the same
DataFrame functions.
"""

__version__ = "0.1.0"
