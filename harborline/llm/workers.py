"""What the operators' Python workers share: the package itself and batches of bounded size."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


def ship(spark: SparkSession) -> None:
    """Make this package importable on every executor of the session."""
    _ship(spark.sparkContext.applicationId)


@cache
def _ship(application: str) -> None:
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{package.name}", "zip",
                                  package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def slices(texts: pa.Array, chars: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow array in runs of about ``chars`` characters; null becomes empty."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
