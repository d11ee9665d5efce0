"""cadence: user-retention analytics on Spark.

Turns a song-listening service's raw event log into per-user behaviour
features and inactivity labels, profiles and audits those tables, splits and
rebalances them, trains and tunes MLlib classifiers, evaluates logged
predictions, scores users in batch or as a stream, and detects the
performance and data drift that calls for retraining.

Every operator is a ``DataFrame -> DataFrame`` function; only bounded
results (one-row summaries, bucket boundaries and counts, the feature
correlation matrix, model parameters) ever reach the Spark driver.
"""

__version__ = "0.1.0"
