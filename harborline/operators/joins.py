"""Full outer joins of the manifest tables on the shipment key.

Semantics: for every identifier value k the result holds every combination of
one row with k from each input that has k (an input without k contributes one
all-NULL side), so a key's row count is the product of its row counts. Rows with
a NULL identifier never match and each appears once, padded with NULLs. The key
is one merged column.

Shape of the plan. A single bill may hold a large share of all cargo lines, and
adaptive execution cannot split a skewed partition of a full outer join, whose
sort-merge form also holds both sides of a key in memory. The product is
therefore built from joins that stay linear and splittable:

* a *spine* of the distinct keys of all inputs, counting each key's rows in every
  input (a partial aggregate combines a hot key map-side);
* one left join per input onto the spine. A key with more rows in an input than a
  threshold is *hot*: its rows there get a hash salt in ``[0, S)`` and its chain
  rows are repeated S times, so S tasks share it and each pair still meets exactly
  once. A salted repeat that meets nothing is dropped;
* rows without a key match nothing, so they skip the joins and are added at the end.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.session import checkpoint_root

KEY = "identifier"

#: Rows of one key above which the key is split, each part about this large.
HOT_KEY_ROWS = 100_000
#: Most keys that are split: few enough small rows to broadcast. Beyond 10 billion
#: rows the largest keys come first, which leaves none with over 1/MAX_HOT_KEYS of an input.
MAX_HOT_KEYS = 100_000

def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _row_hash(df: DataFrame) -> F.Column:
    """A hash that a row keeps when it is computed again.

    Fractions are left out: the last digits of a sum depend on the order in which rows arrive.
    """
    stable = [c for c, kind in df.dtypes if not re.search("float|double|map<", kind)]
    return F.xxhash64(*[F.col(c) for c in stable])


def hot_keys(df: DataFrame | None, on: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS,
             counts: DataFrame | None = None) -> DataFrame | None:
    """Keys of ``df`` with more rows than the hot threshold, each with a salt count; None if none.

    The threshold is ``hot_key_rows`` or 1/MAX_HOT_KEYS of all rows, whichever is
    larger, so at most MAX_HOT_KEYS keys qualify: a proven bound that makes the
    result safe to bring to the driver and broadcast. ``counts`` (columns ``on``
    and ``_rows``) may be given instead of ``df`` when row counts per key exist.
    """
    if counts is None:
        counts = df.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    total, largest = counts.agg(F.sum("_rows"), F.max("_rows")).first()
    return _hot_table(counts, on, total, largest, hot_key_rows)


def _hot_table(counts: DataFrame, on: Sequence[str], total, largest, hot_key_rows: int) -> DataFrame | None:
    threshold = max(hot_key_rows, -(-(total or 0) // MAX_HOT_KEYS))
    if (largest or 0) <= threshold:
        return None
    hot = counts.where(F.col("_rows") > threshold).select(
        *on, F.ceil(F.col("_rows") / F.lit(hot_key_rows)).cast("int").alias("_salts"))
    return counts.sparkSession.createDataFrame(hot.collect(), hot.schema)


def _salted_left(chain: DataFrame, df: DataFrame, on: Sequence[str], hot: DataFrame | None) -> DataFrame:
    """``chain LEFT JOIN df`` that splits the hot keys of ``df`` over several tasks.

    A hot key's chain rows are repeated once per salt and its ``df`` rows each
    get one salt. A repeat that meets nothing is dropped: a hot key has rows in
    ``df``, so such padding would be spurious.
    """
    if hot is None:
        return chain.join(df, list(on), "left")
    row_hash = _row_hash(df)
    salted_df = (df.join(F.broadcast(hot), list(on), "left")
                 .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                             .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
                 .drop("_salts").withColumn("_present", F.lit(True)))
    salted_chain = (chain.join(F.broadcast(hot), list(on), "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))))
    joined = salted_chain.join(salted_df, [*on, "_salt"], "left")
    return (joined.where(F.col("_salts").isNull() | F.col("_present").isNotNull())
            .drop("_salt", "_salts", "_present"))


def skew_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
              hot: DataFrame | None = None) -> DataFrame:
    """Equi-join on ``on`` that splits the hot keys of ``big`` over several tasks.

    ``hot`` comes from :func:`hot_keys` over ``big``. A hot key's rows in ``big``
    get a hash salt in ``[0, _salts)`` and its rows in ``small`` are repeated
    once per salt, so each pair of rows still meets exactly once. ``how`` is
    ``inner`` or ``left`` (every row of ``big`` kept). Columns as in
    ``big.join(small, on, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join keeps big's rows: use 'inner' or 'left'")
    if hot is None:
        return big.join(small, list(on), how)
    row_hash = _row_hash(big)
    salted_big = (big.join(F.broadcast(hot), list(on), "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0))
                              .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
                  .drop("_salts"))
    salted_small = (small.join(F.broadcast(hot), list(on), "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)))
                    .drop("_salts"))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")


def outer_product(inputs: Sequence[DataFrame], key: str = KEY, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Full outer equi-join of several inputs on ``key``, as a product per key value.

    Put the input with the most rows per key last, so that earlier joins stay small.
    Hot keys of every input are salted. Non-key column names must not repeat across
    inputs. The key spine, with each key's row count per input, is checkpointed to the
    session's shared checkpoint folder. Columns: ``key``, then the inputs' other
    columns in input order.
    """
    seen: set[str] = set()
    for df in inputs:
        clash = (set(df.columns) - {key}) & seen
        if clash:
            raise ValueError(f"columns in more than one input: {sorted(clash)}")
        seen |= set(df.columns) - {key}
    checkpoint_root(inputs[0].sparkSession)
    keyed = [df.where(F.col(key).isNotNull()) for df in inputs]
    rows = [f"_rows{j}" for j in range(len(inputs))]
    spine = (_union([df.select(key, *[F.lit(int(j == i)).alias(r) for j, r in enumerate(rows)])
                     for i, df in enumerate(keyed)])
             .groupBy(key).agg(*[F.sum(r).alias(r) for r in rows])
             .checkpoint())
    stats = spine.agg(*[F.sum(r) for r in rows], *[F.max(r) for r in rows]).first()
    chain = spine.select(key)
    for j, df in enumerate(keyed):
        hot = _hot_table(spine.select(key, F.col(rows[j]).alias("_rows")), [key], stats[j], stats[len(rows) + j],
                         hot_key_rows)
        chain = _salted_left(chain, df, [key], hot)
    columns = [key, *[c for df in inputs for c in df.columns if c != key]]
    return _union([chain.select(*columns), *[df.where(F.col(key).isNull()) for df in inputs]]).select(*columns)


def join_header_consignee(header: DataFrame, consignee: DataFrame) -> DataFrame:
    """Attach consignees to shipments, keeping unmatched rows of both sides.

    Columns: the header's, then the consignee's other than ``identifier``.
    """
    out = outer_product([header, consignee])
    return out.select(*header.columns, *[c for c in consignee.columns if c != KEY])


def join_cargo_description(header: DataFrame, consignee: DataFrame, cargodesc: DataFrame) -> DataFrame:
    """Add cargo description lines to the shipment-consignee join, keeping all unmatched rows.

    Cargo lines are the large, skewed input, so they are the streamed side.
    """
    out = outer_product([header, consignee, cargodesc])
    return out.select(*header.columns, *[c for c in consignee.columns if c != KEY],
                      *[c for c in cargodesc.columns if c != KEY])


#: Shipper columns whose names clash with consignee columns in the four-table join.
SHIPPER_CLASHING = ("city", "state_province", "zip_code", "country_code", "contact_name",
                    "comm_number_qualifier", "comm_number")


def join_shipper(header: DataFrame, consignee: DataFrame, cargodesc: DataFrame,
                 shipper: DataFrame) -> DataFrame:
    """The four-table join: shipments, consignees, cargo lines and shippers.

    The shipper's ``notify_party_*`` columns keep their names (they describe the
    shipper); its seven columns that clash with the consignee's are prefixed
    ``shipper_``.
    """
    renamed = shipper.withColumnsRenamed({c: f"shipper_{c}" for c in SHIPPER_CLASHING})
    out = outer_product([header, consignee, renamed, cargodesc])
    return out.select(*header.columns, *[c for df in (consignee, cargodesc, renamed)
                                         for c in df.columns if c != KEY])
