"""Event descriptions, flare class parts and the aurora visibility level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type tags of the three feeds.
EVENT_TYPES = ("FLR", "CME", "GST")

# Kp thresholds of the aurora visibility levels (inclusive).
KP_HIGH = 7.0
KP_MODERATE = 5.0

# A number as text; the cast alone would also take type suffixes and words such as NaN.
DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flare_letter(class_type: Column | str) -> Column:
    """First character of a class such as ``M2.3``; NULL stays NULL."""
    return F.substring(_col(class_type), 1, 1)


def flare_magnitude(class_type: Column | str) -> Column:
    """The rest of the class read as a decimal number: ``M2.3`` gives 2.3; ``M``, ``M2.3f`` and ``MNaN`` give NULL."""
    rest = F.substr(_col(class_type), F.lit(2))
    return F.when(rest.rlike(DECIMAL), rest.try_cast("double"))


def describe_flare(class_type: Column | str) -> Column:
    """``Class <class> solar flare``; a NULL class gives NULL."""
    return F.concat(F.lit("Class "), _col(class_type), F.lit(" solar flare"))


def describe_cme(source_location: Column | str) -> Column:
    """``Coronal mass ejection``, plus `` from <location>`` when it is known."""
    loc = _col(source_location)
    suffix = F.when(loc != "", F.concat(F.lit(" from "), loc)).otherwise(F.lit(""))
    return F.concat(F.lit("Coronal mass ejection"), suffix)


def describe_storm() -> Column:
    return F.lit("Geomagnetic storm")


def aurora_level(kp: Column | str) -> Column:
    """``high`` from Kp 7, ``moderate`` from Kp 5, else ``low`` (NULL too)."""
    kp = _col(kp)
    return (
        F.when(kp >= KP_HIGH, F.lit("high"))
        .when(kp >= KP_MODERATE, F.lit("moderate"))
        .otherwise(F.lit("low"))
    )
