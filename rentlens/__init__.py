"""rentlens: rental-listing analytics on Spark.

Listings, points of interest, walk scores, market summaries, rent models and
model monitoring, expressed as DataFrame / SQL / MLlib / Structured Streaming
jobs. Every public operator takes and returns DataFrames; jobs under
``rentlens.plans`` read a folder of tables and compose the operators.
"""

__version__ = "0.1.0"
