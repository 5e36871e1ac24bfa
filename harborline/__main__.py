"""Publish the lake from the command line: yearly CSV files in, fourteen datasets out.

    python -m harborline --root s3://lake --run 2020-06 --overrides overrides.parquet \\
        --ams_header header2019.csv header2020.csv --ams_consignee ...

Every feed table needs its list of files. Incomplete arguments end the command with an
error status before anything is written; a failing run ends it with one, too. Each file is
parsed once. Beside the fourteen datasets, the root gets the damaged records of the feed
(``_rejects/<run>``) and a table of the rows read and written (``_reports/<run>``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import SparkSession

from harborline import schemas
from harborline.plans.publish import publish_lake
from harborline.session import RECOMMENDED_CONF
from harborline.sinks.files import write_dataset
from harborline.sources.staging import stage_feed


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="harborline", description="Publish one run of the lake from CSV files.")
    parser.add_argument("--root", required=True, help="folder that holds the lake")
    parser.add_argument("--run", required=True, help="name of the run")
    parser.add_argument("--overrides", required=True, help="Parquet table of company countries")
    for table in schemas.FEED_TABLES:
        parser.add_argument(f"--{table}", nargs="+", required=True, metavar="FILE")
    given = vars(parser.parse_args(arguments))
    spark = SparkSession.builder.appName("harborline").config(map=RECOMMENDED_CONF).getOrCreate()
    feed = stage_feed(spark, {t: given[t] for t in schemas.FEED_TABLES})
    written = publish_lake(spark, feed.tables, spark.read.parquet(given["overrides"]), given["root"], given["run"])
    write_dataset(feed.rejects, given["root"], "_rejects", given["run"])
    read = {schemas.short_name(t): n for t, n in written.read_counts.items()}
    counts = written.collect()
    report = pa.table([[name for name, _ in counts], [read.get(name) for name, _ in counts], [rows for _, rows in counts]],
                      ["table_name", "rows_read", "rows_written"])
    write_dataset(spark.createDataFrame(report).coalesce(1), given["root"], "_reports", given["run"])
    for name, rows in written.read_counts.items():
        print(f"{name}: {rows} rows read")
    print(f"total: {sum(written.read_counts.values())} rows read")
    for name, rows in counts:
        print(f"{name}: {rows} rows written")


if __name__ == "__main__":
    main()
