"""States over time, one line of events per key.

Events are sorted key by key. Keys with very many events work within days first and join the
days up afterwards (``daily``), which moves the events several times but never sorts a whole
key in one task. ``by_key_size`` tells the two kinds apart. Events without a time come
before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cadastro.operators.lineage import cut_lineage

#: Events from which a key's are worked on day by day.
LARGE_KEY = 500_000
_DAY = "_day"


def by_key_size(events: DataFrame, key: str, work: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """``work(events, daily)`` for the keys with few events and, with ``daily`` true, for those with ``LARGE_KEY`` or more."""
    counts = events.groupBy(key).agg(F.count("*").alias("_n"))
    large = cut_lineage(counts.where(F.col("_n") >= LARGE_KEY).select(key))
    if large.isEmpty():
        return work(events, False)
    few, many = (events.join(F.broadcast(large), key, how) for how in ("left_anti", "left_semi"))
    return work(few, False).unionByName(work(many, True))


def running_max(events: DataFrame, keys: Sequence[str], at: str, names: Sequence[str], daily: bool = True) -> DataFrame:
    """``events``, one for each key and time, with the greatest value so far in each of the columns ``names``; nulls don't count."""
    if not daily:
        so_far = _in_order(keys, at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return events.withColumns({n: F.max(n).over(so_far) for n in names})
    events = events.withColumn(_DAY, F.date_trunc("day", at))
    in_day, over_days = _windows(keys, at)
    earlier = over_days.rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*keys, _DAY).agg(*(F.max(n).alias(n) for n in names))
    days = days.select(*keys, _DAY, *(F.max(n).over(earlier).alias(f"_before_{n}") for n in names))
    so_far = {n: F.greatest(F.max(n).over(in_day), F.col(f"_before_{n}")) for n in names}
    return _by_day(events, days, keys).withColumns(so_far).drop(_DAY, *(f"_before_{n}" for n in names))


def periods(states: DataFrame, keys: Sequence[str], at: str, value: str, daily: bool = True) -> DataFrame:
    """Of ``states``, one for each key and time, those that differ from the one before, with ``valid_until``.

    ``value`` must not be null itself; use a struct for several values or values that can
    be. ``valid_until`` is the time of the next difference, null for the last.
    """
    if not daily:
        line = _in_order(keys, at)
        changes = states.withColumn("_earlier", F.lag(value).over(line)).where(f"_earlier is null or _earlier <> {value}")
        return changes.drop("_earlier").withColumn("valid_until", F.lead(at).over(line))
    states = states.withColumn(_DAY, F.date_trunc("day", at))
    in_day, over_days = _windows(keys, at)
    ends = states.groupBy(*keys, _DAY).agg(F.max(F.struct(at, value))[value].alias("_last"))
    ends = ends.withColumn("_before", F.lag("_last").over(over_days)).drop("_last")
    earlier = F.coalesce(F.lag(value).over(in_day), F.col("_before"))
    changes = _by_day(states, ends, keys).withColumn("_earlier", earlier).where(f"_earlier is null or _earlier <> {value}")
    changes = changes.drop("_earlier", "_before")
    starts = changes.groupBy(*keys, _DAY).agg(F.min(at).alias("_first"))
    starts = starts.withColumn("_after", F.lead("_first").over(over_days)).drop("_first")
    until = F.coalesce(F.lead(at).over(in_day), F.col("_after"))
    return _by_day(changes, starts, keys).withColumn("valid_until", until).drop(_DAY, "_after")


def periods_of_each(states: DataFrame, key: str, at: str, names: Sequence[str]) -> DataFrame:
    """``states``, one for each key and time, with the periods of several values that change on their own.

    Each of the columns ``names`` becomes a struct ``(value, valid_until)`` where it differs from
    its last known value, and null elsewhere. All of them share one sort of ``states``.
    """
    line = _in_order([key], at)
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    known = {n: F.when(~F.col(n).eqNullSafe(F.last(n, ignorenulls=True).over(earlier)), F.col(n)) for n in names}

    def until(name: str) -> Column:
        change = f"case when {name} is not null then {at} end"
        return F.expr(f"lead({change}) ignore nulls over (partition by {key} order by {at} asc nulls first)")

    changes = states.withColumns(known).withColumns({f"_until_{n}": until(n) for n in names})
    both = {n: F.when(F.col(n).isNotNull(), F.struct(F.col(n).alias("value"), F.col(f"_until_{n}").alias("valid_until"))) for n in names}
    return changes.withColumns(both).drop(*(f"_until_{n}" for n in names))


def _in_order(keys: Sequence[str], at: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.col(at).asc_nulls_first())


def _windows(keys: Sequence[str], at: str) -> tuple[WindowSpec, WindowSpec]:
    return _in_order([*keys, _DAY], at), _in_order(keys, _DAY)


def _by_day(rows: DataFrame, days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with what ``days`` holds for their key and day."""
    names = [*keys, _DAY]
    days = days.withColumnsRenamed({name: f"_own_{name}" for name in names})
    same = [F.col(name).eqNullSafe(F.col(f"_own_{name}")) for name in names]
    return rows.join(days, same).drop(*(f"_own_{name}" for name in names))
