"""tessera: data preparation, profiling, text sentiment, modelling and forecasting on Spark.

Every operator is a function from DataFrames to a DataFrame built from Spark SQL
expressions, joins, aggregates, windows and MLlib pipelines.  Jobs that read whole
tables from a folder live in :mod:`tessera.plans`; streaming jobs in
:mod:`tessera.streaming`.
"""

__version__ = "0.1.0"
