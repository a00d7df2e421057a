"""Counts of reachable customers for publication, without groups that point at persons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.operators.lineage import cut_lineage

#: What customers are grouped by; too small groups give up the last one first.
ATTRIBUTES = (c.UF, "age_from", c.SEXO)
_COUNTS = {"n_call": c.FLAG_LGPD_CALL, "n_sms": c.FLAG_LGPD_SMS, "n_email": c.FLAG_LGPD_EMAIL, "n_push": c.FLAG_LGPD_PUSH}


def reachable_segments(records: DataFrame, min_size: int) -> DataFrame:
    """Customers and those who opted in, per state, ten years of age and sex, each customer in one group at most.

    Members of groups under ``min_size`` are grouped again among themselves by fewer
    attributes, the others then being null, and at last all together. Groups share no
    customer, so no group that is left out follows from the others; fewer than ``min_size``
    customers are left out in all.

    ``records`` has one row per customer. It is read once; the rest works on its counts.
    """
    age = F.when(F.col(c.IDADE) < 0, -1).otherwise(F.col(c.IDADE) - F.col(c.IDADE) % 10).cast("int")
    opted_in = [F.count_if(F.col(flag) == 1).alias(name) for name, flag in _COUNTS.items()]
    rest = cut_lineage(records.withColumn("age_from", age).groupBy(*ATTRIBUTES).agg(F.count("*").alias("n_customers"), *opted_in))
    columns, published = rest.columns, []
    for kept in range(len(ATTRIBUTES), -1, -1):
        if kept < len(ATTRIBUTES):
            sums = [F.sum(n).alias(n) for n in ("n_customers", *_COUNTS)]
            missing = {n: F.lit(None).cast(records_type) for n, records_type in rest.dtypes if n in ATTRIBUTES[kept:]}
            rest = rest.groupBy(*ATTRIBUTES[:kept]).agg(*sums).withColumns(missing).select(columns)
        published.append(rest.where(F.col("n_customers") >= min_size))
        rest = rest.where(F.col("n_customers") < min_size)
    return reduce(DataFrame.unionAll, published)
