"""harborline: Spark-native analytics for US ocean import manifests.

Typed loading of the multi-year manifest feed, cleaning, skew-safe joins of
shipments to their parties and cargo, weight summaries, lead-generation
reports, and publishing to a Parquet lake and SQL tables. See
:mod:`harborline.catalog` for ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
