"""Card-fraud scoring and alert-cost analytics on Spark.

The package turns a raw, versioned card-transaction ingest log into
profiles, model features, a class-weighted logistic model, ranking metrics
and cost-optimal alert thresholds.  Every operator takes and returns Spark
DataFrames; only small fitted state (vocabulary, scaling statistics,
coefficients) ever reaches the Spark driver.

Layout:

* ``sources``   -- table readers, current-version resolution, CSV parsing and export.
* ``functions`` -- column expressions: features, money and rounding helpers.
* ``operators`` -- profiles, card-history windows, ranking metrics, cost sweeps,
  drift, feature matrix and model fitting.
* ``plans``     -- named jobs that read the tables from a folder and compose operators.
* ``streaming`` -- Structured Streaming jobs over the ingest log and score feed.
"""

__version__ = "0.1.0"
