"""modelcycle: the life of a house-price regression model as Spark jobs.

Cleaning and encoding listings, training and selecting MLlib regressors,
scoring request tables and streams, splitting traffic between a production
and a candidate model, joining predictions to user feedback to promote or
roll back, and reporting drift, latency and error rates.

Sub-packages:

* ``sources``   -- typed readers and writers for the listings, serving logs,
  JSON-line mirrors and the storage key listing.
* ``functions`` -- column expressions (parsing, hashing, time, rounding).
* ``operators`` -- DataFrame-in, DataFrame-out transformations.
* ``plans``     -- jobs that wire operators to tables: ``fn(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the serving jobs.
"""

__version__ = "0.2.0"
