"""Each customer's settled record for every period in which it held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastro import columns as c
from cadastro.functions.text import strip_spaces
from cadastro.operators.timelines import by_key_size, periods, running_max
from cadastro.plans.current import CHANNELS

_LOADED = "dt_carga"
_PLACE = f"struct<{_LOADED}: timestamp, {c.CIDADE}: string, {c.UF}: string>"
_FLAG = "struct<at: timestamp, refused: boolean>"


def record_periods(customers: DataFrame, addresses: DataFrame, statements: DataFrame) -> DataFrame:
    """Per code, the periods in which its settled record stayed the same, the current one marked.

    At any time the record is what :func:`cadastro.plans.current.golden_records` makes of the
    records loaded and the consents stated until then, without the age. Every attribute is the
    greatest of what came so far, ordered by time and value, so all of them are running
    maxima over one line of events. A code has no record before its first customer record.
    """

    def known(column: str) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(_LOADED, column)).alias(column)

    flags = {flag: F.when(F.col("channel") == name, F.struct(F.col("valid_from").alias("at"), (F.col("opt_in") == 0).alias("refused"))) for name, _, flag in CHANNELS}
    place = F.struct(_LOADED, strip_spaces(F.col(c.V_LCL)).alias(c.CIDADE), strip_spaces(F.col(c.V_UF)).alias(c.UF))
    people = customers.where(F.col(c.V_ID_CLI).isNotNull()).select(
        F.col(c.V_ID_CLI).alias(c.CODIGO_CLIENTE),
        F.col(_LOADED).alias("valid_from"),
        F.lit(True).alias("is_customer"),
        *(known(n) for n in (c.D_DT_NASC, c.V_SX_CLI, c.N_EST_CVL)),
    )
    places = addresses.where(F.col(c.V_ID_CLI).isNotNull()).select(
        F.col(c.V_ID_CLI).alias(c.CODIGO_CLIENTE), F.col(_LOADED).alias("valid_from"), place.cast(_PLACE).alias("place")
    )
    consents = statements.select(c.CODIGO_CLIENTE, "valid_from", *(state.cast(_FLAG).alias(flag) for flag, state in flags.items()))
    events = people.unionByName(places, allowMissingColumns=True).unionByName(consents, allowMissingColumns=True)
    parts = [n for n in events.columns if n not in (c.CODIGO_CLIENTE, "valid_from")]

    unknown, no_row, no_flag = F.lit(c.SOURCE_NULL_TEXT), F.lit(c.NO_MATCH_TEXT), F.lit(c.NO_MATCH_NUMBER)

    def of_place(name: str) -> Column:
        return F.when(F.col("place").isNull(), no_row).otherwise(F.coalesce(F.col("place")[name], unknown)).alias(name)

    def flag(name: str) -> Column:
        return F.when(F.col(name).isNull(), no_flag).when(F.col(name)["refused"], 0).otherwise(1).alias(name)

    record = F.struct(
        F.col(c.D_DT_NASC)[c.D_DT_NASC].alias(c.DATA_NASCIMENTO),
        F.coalesce(F.col(c.V_SX_CLI)[c.V_SX_CLI], unknown).alias(c.SEXO),
        of_place(c.UF),
        of_place(c.CIDADE),
        F.coalesce(F.col(c.N_EST_CVL)[c.N_EST_CVL].cast("string"), unknown).alias(c.ESTADO_CIVIL),
        *(flag(n) for n in (c.FLAG_LGPD_CALL, c.FLAG_LGPD_SMS, c.FLAG_LGPD_EMAIL, c.FLAG_LGPD_PUSH)),
    )

    def changes(events: DataFrame, daily: bool) -> DataFrame:
        moments = events.groupBy(c.CODIGO_CLIENTE, "valid_from").agg(*(F.max(n).alias(n) for n in parts))
        states = running_max(moments, [c.CODIGO_CLIENTE], "valid_from", parts, daily).where("is_customer")
        records = states.select(c.CODIGO_CLIENTE, "valid_from", record.alias("record"))
        return periods(records, [c.CODIGO_CLIENTE], "valid_from", "record", daily)

    held = by_key_size(events, c.CODIGO_CLIENTE, changes)
    return held.select(c.CODIGO_CLIENTE, "valid_from", "valid_until", F.col("valid_until").isNull().alias("is_current"), "record.*")
