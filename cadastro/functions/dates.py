"""Age derivation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AsOf = dt.date | str | Column | None


def as_of_column(as_of: AsOf) -> Column:
    """The reference date as a Column: today when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def age_in_years(born: Column | str, as_of: AsOf = None) -> Column:
    """Whole 365-day years from ``born`` to ``as_of``, as an int.

    Years are counted as 365 days, so the age ticks over about one day early
    per four years of life, and a birth date up to 365 days in the future
    gives -1. Null in, null out.
    """
    born = F.col(born) if isinstance(born, str) else born
    return F.floor(F.datediff(as_of_column(as_of), born) / 365).cast("int")
