"""followcast: a Spark-native engine for ranking the creators a user is most likely to follow.

The package turns a raw client action log, a follower-count dump, post metadata, embedding
exports and recalled candidate lists into:

* daily follow attribution per creator and surface (who was shown whom, who followed after),
* smoothed seven-day follow rates,
* dated creator and user feature snapshots,
* labelled training samples and an encoded training set,
* a logistic-regression follow ranker, and
* each user's top-k candidate list.

Everything is expressed with DataFrame operations and Spark MLlib so that Catalyst plans the
work: filters reach the Parquet scan, aggregations combine map-side before shuffling, and
joins are left to adaptive execution (which also splits skewed partitions).

Sub-packages:

``functions``  column expressions (id parsing, smoothing, log buckets, dot products, tokens)
``sources``    declared schemas, readers for the raw inputs, partition-aware sinks
``operators``  DataFrame -> DataFrame building blocks (attribution, rates, features, model)
``plans``      end-to-end jobs over a folder of input tables
``streaming``  the attribution jobs kept current from a streamed action log
``jobs``       the runnable jobs by name (``python -m followcast --list``)
``session``    the session settings the jobs are designed around
"""

__version__ = "0.1.0"
