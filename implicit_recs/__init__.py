"""Implicit-feedback recommendations on Spark DataFrames.

The package turns raw interaction logs (plays, views, watch time, clips) and
raw catalog exports into typed interaction tables, trains implicit-feedback
ALS models with ``pyspark.ml``, ranks items for users, and evaluates models
with a repeatable holdout split, seeded negative sampling and per-user AUC.

Every function takes and returns DataFrames, so the work stays in Spark's
optimizer and runs distributed; only small per-trial metrics reach the driver.
"""

__version__ = "0.1.0"
