"""End-to-end jobs over the raw tables.

Each public function takes a ``SparkSession`` and the folder holding the
tables, reads what it needs, and returns the result as a lazy DataFrame
(jobs that train a model run the fit eagerly).
"""
