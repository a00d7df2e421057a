"""How each load of an extract differs from the one before, judged from stored counts of values.

``count_values`` reduces an extract to how often each load holds each value. These counts
are kept; the next delivery adds its own and is compared with them, so that no earlier
extract has to be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOAD = "id_carga"
_FIELD = ["table_name", "column_name"]


def count_values(rows: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """``(table_name, id_carga, column_name, value, n)``: the rows of each load by each column's value, as text."""
    fields = F.array(*(F.struct(F.lit(n).alias("column_name"), F.col(n).cast("string").alias("value")) for n in columns))
    return (
        rows.select(F.lit(table_name).alias("table_name"), LOAD, F.inline(fields))
        .groupBy("table_name", LOAD, "column_name", "value")
        .agg(F.count("*").alias("n"))
    )


def load_drift(counts: DataFrame) -> DataFrame:
    """Per load and column: rows, nulls, values that no earlier load had, and how far shares moved since the last load.

    ``shift`` is half the sum of the differences between each value's share of the rows in
    both loads: 0 for equal shares, 1 for no common value, null for a table's first load. It is
    summed up in whole numbers, so that it doesn't depend on the order of rows.
    """
    in_order = Window.partitionBy(*_FIELD).orderBy(LOAD)
    loads = counts.groupBy(*_FIELD, LOAD).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null")
    )
    loads = loads.withColumns({"before": F.lag("n_rows").over(in_order), "next_load": F.lead(LOAD).over(in_order)})
    first = counts.where("value is not null").groupBy(*_FIELD, "value").agg(F.min(LOAD).alias(LOAD))
    new = first.groupBy(*_FIELD, LOAD).agg(F.count("*").alias("n_new_values"))

    none = F.lit(0).cast("bigint")
    following = counts.join(loads.select(*_FIELD, LOAD, "next_load"), [*_FIELD, LOAD]).where("next_load is not null")
    both = counts.select(*_FIELD, LOAD, "value", "n", none.alias("n_before")).unionAll(
        following.select(*_FIELD, "next_load", "value", none, "n")
    )
    sides = both.groupBy(*_FIELD, LOAD, "value").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before"))
    sizes = loads.select(*_FIELD, LOAD, "n_rows", F.col("before").cast("decimal(19,0)").alias("before"))
    apart = F.abs(F.col("n") * F.col("before") - F.col("n_before") * F.col("n_rows").cast("decimal(19,0)"))
    moved = sides.join(sizes, [*_FIELD, LOAD]).groupBy(*_FIELD, LOAD).agg(F.sum(apart).cast("double").alias("moved"))
    shift = F.col("moved") / (2.0 * F.col("n_rows") * F.col("before"))
    return (
        loads.join(new, [*_FIELD, LOAD], "left")
        .join(moved, [*_FIELD, LOAD], "left")
        .select("table_name", LOAD, "column_name", "n_rows", "n_null", F.coalesce("n_new_values", none).alias("n_new_values"), shift.alias("shift"))
    )
