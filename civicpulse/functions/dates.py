"""Day expressions: reading a calendar day from text and the model's day feature."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_day(raw: Column) -> Column:
    """The calendar day in the first ten characters of ``raw`` (``yyyy-MM-dd``).

    Anything else (null, empty, ``24.03.2021``, ``2021-3-4``, ``2021-02-30``)
    gives null.  The rest of the string, clock time and zone included, is
    ignored, so no time-zone conversion can move a post to another day.
    """
    head = F.substring(raw, 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def day_feature(day: Column) -> Column:
    """Days since 1970-01-01 divided by 1000, as a double (2021-03-24 is 18.71)."""
    return F.unix_date(day).cast("double") / F.lit(1000.0)


def iso_day(day: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(day, "yyyy-MM-dd")
