"""faultline: predictive-maintenance analytics on Spark.

From a log of maintenance work orders and an equipment tree the library profiles
failures, costs and repair times; builds a component-by-day panel labelled with
remaining useful life (RUL) and reliability features; turns that panel into
scaled, weighted, time-split training windows; fits and evaluates RUL models as
Spark jobs; forecasts each component's next failure; and folds in new batches of
work orders, in batch or as a stream.

Every operator takes and returns DataFrames and is written with the DataFrame
API, window functions, MLlib or Arrow batches, so Catalyst plans it and the work
is spread over the cluster.
"""

__version__ = "0.1.0"
