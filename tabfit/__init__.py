"""tabfit: tabular model building on Spark.

Read raw tables, clean and split them, build features, fit linear and
logistic regression, k-means and PCA with Spark MLlib, evaluate and tune
models, and return every result as a DataFrame.

Subpackages
-----------
sources    declared schemas for the input tables and parsers for text
           exports (CSV with header, ragged CSV, LIBSVM), as files or lines.
functions  column expressions: keyed split buckets, time features, vector
           and array helpers.
operators  DataFrame-in, DataFrame-out building blocks: cleaning, splits,
           encoders, scalers, PCA, model fits, metrics, tuning, validation,
           deduplication and upserts.
plans      complete jobs over the input tables, one function per job.
streaming  Structured Streaming jobs: deduplicated ingest, scoring and
           running confusion counts.
"""

__version__ = "0.1.0"
