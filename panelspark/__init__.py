"""panelspark: event studies and grouped regression on large panel data, on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``panelspark.sources``   -- typed readers and writers for the vendor tables, landing and validation.
* ``panelspark.functions`` -- column expressions: business-day calendar, densities, Student-t tails.
* ``panelspark.operators`` -- reusable table operators: interval joins, rolling products, exact
  distributed quantiles and ranks, descriptive statistics, least squares from sufficient
  statistics, Bayesian regression, posterior-draw diagnostics, cross-validation.
* ``panelspark.plans``     -- the event-study and estimation jobs built from those operators.
* ``panelspark.streaming`` -- incremental versions of the consensus and event-window jobs.
"""

__version__ = "0.1.0"
