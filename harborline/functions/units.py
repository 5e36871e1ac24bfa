"""Weight unit conversion.

The feed reports weights in several units. Only the exact label ``Pounds`` is
converted: other spellings (``POUNDS``, ``Pounds ``) and other units pass
through unchanged, so summaries add them as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pounds per kilogram, rounded as the published weights use it.
POUNDS_PER_KILOGRAM = 2.2046
#: The one unit label that is converted, and the label it becomes.
POUNDS_LABEL = "Pounds"
KILOGRAMS_LABEL = "Kilograms"


def kilograms(weight: str | Column, unit: str | Column) -> Column:
    """Weight as a double in kilograms where the unit is exactly ``Pounds``, else as given."""
    weight, unit = _col(weight), _col(unit)
    return (F.when(unit == F.lit(POUNDS_LABEL), weight / F.lit(POUNDS_PER_KILOGRAM))
            .otherwise(weight.cast("double")))


def kilograms_label(unit: str | Column) -> Column:
    """The unit after :func:`kilograms`: ``Kilograms`` where it was exactly ``Pounds``."""
    unit = _col(unit)
    return F.when(unit == F.lit(POUNDS_LABEL), F.lit(KILOGRAMS_LABEL)).otherwise(unit)


def to_kilograms(df: DataFrame, weight: str, unit: str) -> DataFrame:
    """Convert a weight column and relabel its unit in one projection.

    Both new values are computed from the original unit, so the relabelling
    cannot hide the conversion. Applying it twice equals applying it once.
    """
    return df.withColumns({weight: kilograms(weight, unit), unit: kilograms_label(unit)})


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
