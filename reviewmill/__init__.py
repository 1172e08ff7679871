"""Clean labelled product reviews, then train and serve a sentiment classifier on Spark.

``functions``  column expressions
``operators``  DataFrame transformations, model fitting and metrics
``sources``    CSV files, JSON requests, named tables and the model registry
``plans``      batch jobs that persist their results
``streaming``  streaming versions of the same jobs
``queries``    predefined queries that run the above on a directory of Parquet tables
"""

__version__ = "0.1.0"
