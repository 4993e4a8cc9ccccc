"""Transaction dates of the two systems as DATE values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def a_date(text: Column) -> Column:
    """A dates are YYMMDD in the 2000s; blank or impossible dates give NULL."""
    return F.when(text.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("20"), text), "yyyyMMdd"))


def b_date(text: Column) -> Column:
    """B dates are YYYY-MM-DD; anything else gives NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
