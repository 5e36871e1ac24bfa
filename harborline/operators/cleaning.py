"""Row-level cleaning of the feed tables.

Every step is a projection or a filter made of built-in expressions, so it runs
inside generated code and is pushed into the scans by the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harborline.functions.dates import as_date, strict_date
from harborline.functions.recode import recode
from harborline.functions.units import to_kilograms

#: Known aliases of the place of receipt and the names they resolve to.
PLACE_ALIASES = {"SHANGHAI": "SHANGHAI,CHINA", "CNTAO": "QINGDAO"}

#: Country given to a consignee whose country is missing and whose name is not in the lookup.
DEFAULT_COUNTRY = "US"


def header_weight_kg(header: DataFrame) -> DataFrame:
    """Header weights in kilograms where the unit is exactly ``Pounds``; unit relabelled."""
    return to_kilograms(header, "weight", "weight_unit")


def tariff_weight_kg(tariff: DataFrame) -> DataFrame:
    """Tariff-line weights in kilograms where the unit is exactly ``Pounds``; unit relabelled."""
    return to_kilograms(tariff, "harmonized_weight", "harmonized_weight_unit")


def parse_dates(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Make columns dates: DATE input is kept, text is parsed strictly as ``yyyy-MM-dd``.

    Unparseable text becomes NULL; the job never fails on a bad date.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: as_date(types[c], c) for c in cols})


def canonicalize_places(header: DataFrame, aliases: Mapping[str, str] = PLACE_ALIASES) -> DataFrame:
    """Resolve exact aliases of ``place_of_receipt``; every other value, and NULL, stays."""
    return header.withColumn("place_of_receipt",
                             recode("place_of_receipt", aliases, F.col("place_of_receipt")))


def with_arrival_delay(header: DataFrame) -> DataFrame:
    """Append ``date_diff``: actual minus estimated arrival in days (positive is late)."""
    return header.withColumn("date_diff", F.datediff("actual_arrival_date", "estimated_arrival_date"))


def fill_country(consignee: DataFrame, overrides: DataFrame | None = None,
                 default: str = DEFAULT_COUNTRY) -> DataFrame:
    """Fill a NULL consignee ``country_code``; an existing code always wins.

    With ``overrides`` (columns ``consignee_name``, ``country_code``, names
    unique), a missing country takes the code of the exactly equal company name,
    else ``default``. Without it every missing country becomes ``default``.

    The lookup is joined, not collected: a broadcast hash join when the table is
    small enough for the session's broadcast threshold, a shuffled join otherwise.
    """
    if overrides is None:
        return consignee.withColumn("country_code", F.coalesce("country_code", F.lit(default)))
    cols = consignee.columns
    lookup = overrides.select(F.col("consignee_name").alias("_override_name"),
                              F.col("country_code").alias("_override_code"))
    joined = consignee.join(lookup, consignee["consignee_name"] == lookup["_override_name"], "left")
    filled = F.coalesce(F.col("country_code"), F.col("_override_code"), F.lit(default))
    return joined.select(*[filled.alias(c) if c == "country_code" else F.col(c) for c in cols])


def drop_unkeyed(df: DataFrame, key: str = "identifier") -> DataFrame:
    """Remove rows without the shipment key; nothing else is removed."""
    return df.where(F.col(key).isNotNull())


def clean_header(header: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """The published header: kilograms, strict dates, place aliases, ``date_diff``.

    Columns stay in input order with ``date_diff`` last. Rows without an
    identifier are dropped unless ``keep_unkeyed``.
    """
    df = header_weight_kg(header)
    df = parse_dates(df, ["estimated_arrival_date", "actual_arrival_date"])
    df = canonicalize_places(df)
    df = with_arrival_delay(df)
    return df if keep_unkeyed else drop_unkeyed(df)


def clean_consignee(consignee: DataFrame, overrides: DataFrame | None,
                    keep_unkeyed: bool = False) -> DataFrame:
    """The published consignee: missing countries filled by exact company name, else US."""
    df = fill_country(consignee, overrides)
    return df if keep_unkeyed else drop_unkeyed(df)


def clean_tariff(tariff: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """The published tariff: harmonized weights in kilograms where pounds."""
    df = tariff_weight_kg(tariff)
    return df if keep_unkeyed else drop_unkeyed(df)


def clean_billgen(billgen: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """The published bills of lading: both text dates parsed strictly as ``yyyy-MM-dd``."""
    df = billgen.withColumns({"trade_update_date": strict_date("trade_update_date"),
                              "run_date": strict_date("run_date")})
    return df if keep_unkeyed else drop_unkeyed(df)
