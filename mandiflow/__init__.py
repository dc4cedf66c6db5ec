"""mandiflow: Spark-native analytics for wholesale crop market prices.

The package cleans and profiles daily market price reports, removes
per-commodity outliers, builds calendar, history and encoded features,
trains and evaluates price models with Spark MLlib, predicts prices in bulk
and answers or applies the marketplace API log (farmers, buyers, produce,
requirements and markets) as batch jobs.

Layout:

- ``functions``: column expressions (text trimming, parsing, hashing, JSON).
- ``sources``: reading the raw tables and writing result tables.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``models``: feature matrices, MLlib training, model bundles, prediction.
- ``streaming``: Structured Streaming jobs over arriving rows.
- ``plans``: end-to-end jobs ``(spark, data_dir) -> DataFrame``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
