"""Readers: typed CSV feed files and Parquet datasets."""
from harborline.sources.feed import read_feed
from harborline.sources.parquet import concat_datasets, read_dataset, read_table, read_tables

__all__ = [ "read_feed", "read_dataset",
           "read_table", "read_tables"]
