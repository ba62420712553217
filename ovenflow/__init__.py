"""Sales analytics and demand forecasting on Spark.

The package turns raw order lines of a pizza shop into clean sales frames,
reports, hourly feature tables and demand forecasts.  Every operator takes
and returns Spark DataFrames, so the same code runs on a laptop and on a
cluster:

* ``ovenflow.sources``   - declared-schema readers and writers, CSV export ingest
* ``ovenflow.functions`` - column expressions: date/time parsing, rounding, JSON checks
* ``ovenflow.operators`` - cleaning, reports, profiles and the hourly feature table
* ``ovenflow.modeling``  - time folds, outlier fences, regressors and backtests
* ``ovenflow.streaming`` - Structured Streaming versions of the rollup, ingest and scoring
* ``ovenflow.plans``     - end-to-end jobs over a folder of tables
"""

__version__ = "0.1.0"
