"""Column names, source-to-profile mappings and sentinel codes.

These names are the data contract of the customer profile: the raw extracts
arrive with the source systems' column names, and every working table and the
profile itself use the profile names below.
"""

from __future__ import annotations

# Profile column names, in the order in which the profile emits them.
CODIGO_CLIENTE = "codigo_cliente"
DATA_NASCIMENTO = "data_nascimento"
IDADE = "idade"
SEXO = "sexo"
UF = "uf"
CIDADE = "cidade"
ESTADO_CIVIL = "estado_civil"
FLAG_LGPD_CALL = "flag_lgpd_call"
FLAG_LGPD_SMS = "flag_lgpd_sms"
FLAG_LGPD_EMAIL = "flag_lgpd_email"
FLAG_LGPD_PUSH = "flag_lgpd_push"

PROFILE_COLUMNS = (
    CODIGO_CLIENTE,
    DATA_NASCIMENTO,
    IDADE,
    SEXO,
    UF,
    CIDADE,
    ESTADO_CIVIL,
    FLAG_LGPD_CALL,
    FLAG_LGPD_SMS,
    FLAG_LGPD_EMAIL,
    FLAG_LGPD_PUSH,
)

# Raw column names of the source extracts.
V_ID_CLI = "v_id_cli"
D_DT_NASC = "d_dt_nasc"
V_SX_CLI = "v_sx_cli"
N_EST_CVL = "n_est_cvl"
NM_CLI = "nm_cli"
B_PUSH = "b_push"
B_SMS = "b_sms"
B_EMAIL = "b_email"
B_CALL = "b_call"
V_LCL = "v_lcl"
V_UF = "v_uf"

# Consent-file columns of the consent_lines table.
NM_ARQUIVO = "nm_arquivo"
NR_LINHA = "nr_linha"
DT_RECEB = "dt_receb"
TX_LINHA = "tx_linha"

# Raw JSON fields of a consent record, in file order.
CONSENT_FIELDS = (V_ID_CLI, B_PUSH, B_SMS, B_EMAIL, B_CALL)

# Working-table projections: (raw column, profile column, Spark type).
CUSTOMER_MAPPING = (
    (V_ID_CLI, CODIGO_CLIENTE, "string"),
    (D_DT_NASC, DATA_NASCIMENTO, "date"),
    (V_SX_CLI, SEXO, "string"),
    (N_EST_CVL, ESTADO_CIVIL, "string"),
)

# The source feeds flag_lgpd_call from b_push and flag_lgpd_push from b_call.
# That crossing is kept as the default because downstream consumers were built
# on it; STRAIGHT_CONSENT_MAPPING takes each flag from its own channel.
CROSSED_CONSENT_MAPPING = (
    (V_ID_CLI, CODIGO_CLIENTE, "string"),
    (B_PUSH, FLAG_LGPD_CALL, "string"),
    (B_SMS, FLAG_LGPD_SMS, "string"),
    (B_EMAIL, FLAG_LGPD_EMAIL, "string"),
    (B_CALL, FLAG_LGPD_PUSH, "string"),
)
STRAIGHT_CONSENT_MAPPING = (
    (V_ID_CLI, CODIGO_CLIENTE, "string"),
    (B_CALL, FLAG_LGPD_CALL, "string"),
    (B_SMS, FLAG_LGPD_SMS, "string"),
    (B_EMAIL, FLAG_LGPD_EMAIL, "string"),
    (B_PUSH, FLAG_LGPD_PUSH, "string"),
)

ADDRESS_MAPPING = (
    (V_ID_CLI, CODIGO_CLIENTE, "string"),
    (V_LCL, CIDADE, "string"),
    (V_UF, UF, "string"),
)

FLAG_COLUMNS = (FLAG_LGPD_CALL, FLAG_LGPD_SMS, FLAG_LGPD_EMAIL, FLAG_LGPD_PUSH)
CUSTOMER_TEXT_COLUMNS = (SEXO, ESTADO_CIVIL)
ADDRESS_TEXT_COLUMNS = (CIDADE, UF)
PROFILE_TEXT_COLUMNS = (SEXO, ESTADO_CIVIL, CIDADE, UF)
PROFILE_NUMBER_COLUMNS = (IDADE,) + FLAG_COLUMNS

# Sentinel codes. "-2": the source row exists but held null (filled before the
# joins). "-1": no source row matched (filled after the joins); for flags also
# a null or unrecognised opt-in.
SOURCE_NULL_TEXT = "-2"
SOURCE_NULL_NUMBER = -2
NO_MATCH_TEXT = "-1"
NO_MATCH_NUMBER = -1
