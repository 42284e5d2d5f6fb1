"""Jobs and queries over a folder of stored tables.

Every public function here takes ``(spark, root)``, where ``root`` is the folder
holding the tables (``<root>/<table>.parquet``), and returns a DataFrame.
Optional keyword parameters carry thresholds, seeds and as-of times.
"""
