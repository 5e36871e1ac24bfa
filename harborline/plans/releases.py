"""Keep a lake run up to date delivery by delivery, and let readers see whole releases only.

The feed comes in yearly deliveries. Each delivery becomes a *part*: its rows of the eleven
base datasets, cleaned, and partial weight statistics for the three summaries. A *release*
is one small file that names the parts a run consists of and the folders of its merged
summaries. It is written last, so the fourteen datasets become visible together; until then
readers keep the release before.

    release 1: parts 2019-a, 2020-b     summaries merged from both
    release 2: parts 2019-a, 2020-c     the year 2020 was delivered anew

Replacing a delivery therefore reads nothing of the others but their partial statistics.
Parts and releases are never changed once written. A run that stops leaves only folders that no
release names, and running it again completes it. Going back to an earlier release takes one
file, too.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harborline import schemas
from harborline.operators.summaries import SUMMARY_KEYS, merge_partials, partial_summaries
from harborline.plans.publish import LAKE_DATASETS, lake_frames
from harborline.sinks.files import dataset_path, write_dataset
from harborline.sources.parquet import read_dataset

_BASE = tuple(schemas.short_name(t) for t in schemas.FEED_TABLES)


class BillsInTwoDeliveries(ValueError):
    """Two deliveries of a run cover the same shipment keys, so their summaries can't be merged."""


@dataclass(frozen=True)
class Part:
    """One delivery as it was written: its name, its folders' name, and the shipment keys it covers."""

    delivery: str
    folder: str
    first_key: int | None
    last_key: int | None
    rows: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Release:
    """What a run consists of: its parts, and the name of the folders with its merged summaries."""

    number: int
    parts: tuple[Part, ...]
    summaries: str

    def paths(self, root: str, dataset: str) -> list[str]:
        """The folders that hold a dataset."""
        folders = [self.summaries] if dataset in SUMMARY_KEYS else [p.folder for p in self.parts]
        return [dataset_path(root, dataset, f) for f in folders]


def _releases_folder(spark: SparkSession, root: str, run: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_releases/{run}")
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def releases(spark: SparkSession, root: str, run: str) -> list[int]:
    """The numbers of a run's releases, oldest first."""
    folder, fs = _releases_folder(spark, root, run)
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))


def release(spark: SparkSession, root: str, run: str, number: int | None = None) -> Release:
    """One release of a run, the newest if no number is given."""
    known = releases(spark, root, run)
    if not known or number not in (None, *known):
        raise FileNotFoundError(f"run {run!r} has no release{'' if number is None else f' {number}'} in {root}")
    number = number or known[-1]
    folder, _ = _releases_folder(spark, root, run)
    text = "\n".join(r.value for r in spark.read.text(f"{folder}/{number}.json").collect())
    saved = json.loads(text)
    return Release(number, tuple(Part(**p) for p in saved["parts"]), saved["summaries"])


def _commit(spark: SparkSession, root: str, run: str, parts: tuple[Part, ...], summaries: str, number: int) -> Release:
    """Make a release visible by renaming its finished file; fails if another run took the number meanwhile."""
    jvm = spark.sparkContext._jvm
    folder, fs = _releases_folder(spark, root, run)
    fs.mkdirs(folder)
    hidden = jvm.org.apache.hadoop.fs.Path(folder, f".{number}-{uuid.uuid4().hex}")
    out = fs.create(hidden, False)
    out.write(json.dumps({"parts": [asdict(p) for p in parts], "summaries": summaries}).encode())
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(folder.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context.rename(fs.makeQualified(hidden), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(folder, f"{number}.json")), options)
    return Release(number, parts, summaries)


def read_release(spark: SparkSession, root: str, run: str, number: int | None = None) -> dict[str, DataFrame]:
    """The fourteen datasets of a release, by name; the newest release if no number is given.

    All of them come from the one release that is current at the call, also if another appears later.
    """
    found = release(spark, root, run, number)
    return {name: spark.read.parquet(*found.paths(root, name)) for name in LAKE_DATASETS}


def write_part(spark: SparkSession, tables: Mapping[str, DataFrame], overrides: DataFrame, root: str, run: str,
               delivery: str, parallel_writes: int = 8) -> Part:
    """Clean and write one delivery, invisible to readers until a release names it.

    ``tables`` are the eleven feed tables of this delivery alone.
    """
    folder = f"{run}.{delivery}-{uuid.uuid4().hex[:12]}"
    frames = lake_frames(tables, overrides)
    partials = partial_summaries(*[tables[t] for t in ("ams_header", "ams_consignee", "ams_cargodesc", "ams_shipper")])
    work = [(name, frames[name], name) for name in _BASE] + [(name, df, f"_partial_{name}") for name, df in partials.items()]

    def write(item: tuple[str, DataFrame, str]) -> tuple[str, int, int | None, int | None]:
        name, df, place = item
        seen = Observation(f"{place}_{folder}")
        key = F.col("identifier") if name in _BASE else F.lit(None).cast("bigint")
        write_dataset(df.observe(seen, F.count(F.lit(1)).alias("rows"), F.min(key).alias("first"), F.max(key).alias("last")),
                      root, place, folder)
        return place, int(seen.get["rows"]), seen.get["first"], seen.get["last"]

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        written = list(pool.map(write, work))
    first, last = [w[2] for w in written if w[2] is not None], [w[3] for w in written if w[3] is not None]
    return Part(delivery, folder, min(first, default=None), max(last, default=None), {w[0]: w[1] for w in written if w[0] in _BASE})


def _check_apart(parts: tuple[Part, ...]) -> None:
    """Bills must not be spread over deliveries: the consignee summary joins the rows of a bill."""
    keyed = sorted((p for p in parts if p.first_key is not None), key=lambda p: p.first_key)
    for a, b in zip(keyed, keyed[1:], strict=False):
        if b.first_key <= a.last_key:
            raise BillsInTwoDeliveries(f"deliveries {a.delivery!r} and {b.delivery!r} both cover keys from {b.first_key} to "
                                       f"{min(a.last_key, b.last_key)}; deliver them as one")


def publish_release(spark: SparkSession, deliveries: Mapping[str, Mapping[str, DataFrame]], overrides: DataFrame,
                    root: str, run: str, keep_others: bool = False) -> Release:
    """Publish a run from deliveries (name to feed tables), visible all at once.

    With ``keep_others`` the newest release's other deliveries stay, as they were written, and
    only those given here are read, written and replaced. Publishing the same rows again gives an
    equal release, whether or not an earlier attempt was stopped.
    """
    known = releases(spark, root, run)
    number = known[-1] + 1 if known else 1
    kept = [p for p in release(spark, root, run).parts if p.delivery not in deliveries] if keep_others and known else []
    new = [write_part(spark, tables, overrides, root, run, name) for name, tables in deliveries.items()]
    parts = tuple(sorted(kept + new, key=lambda p: p.delivery))
    _check_apart(parts)
    merged = f"{run}.release-{uuid.uuid4().hex[:12]}"

    def merge(name: str) -> None:
        partials = [read_dataset(spark, dataset_path(root, f"_partial_{name}", p.folder)) for p in parts]
        write_dataset(merge_partials(reduce(DataFrame.unionByName, partials), SUMMARY_KEYS[name]), root, name, merged)

    with ThreadPoolExecutor(max_workers=len(SUMMARY_KEYS)) as pool:
        list(pool.map(merge, SUMMARY_KEYS))
    return _commit(spark, root, run, parts, merged, number)


def replace_delivery(spark: SparkSession, delivery: str, tables: Mapping[str, DataFrame], overrides: DataFrame,
                     root: str, run: str) -> Release:
    """Bring a run up to date when one delivery, such as a year of the feed, arrives anew or for the first time."""
    return publish_release(spark, {delivery: tables}, overrides, root, run, keep_others=True)


def return_to(spark: SparkSession, root: str, run: str, number: int) -> Release:
    """Make an earlier release current again, without reading or writing any of its rows."""
    old = release(spark, root, run, number)
    return _commit(spark, root, run, old.parts, old.summaries, releases(spark, root, run)[-1] + 1)
