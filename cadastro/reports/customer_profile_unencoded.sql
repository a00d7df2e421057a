-- Draft profile: deduplicated inputs, text nulls as -2, left-joined, opt-ins as raw text.
WITH conformed_customers AS (
    SELECT v_id_cli AS codigo_cliente, d_dt_nasc AS data_nascimento, v_sx_cli AS sexo,
           CAST(n_est_cvl AS VARCHAR) AS estado_civil
    FROM customer_records
),
consent_values AS (
    SELECT CASE WHEN json_valid(tx_linha) THEN CAST(tx_linha AS JSON) END AS v
    FROM consent_lines
    WHERE trim(tx_linha, ' ' || chr(9) || chr(10) || chr(13)) <> ''
),
consent_objects AS (
    SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM consent_values
),
conformed_consents AS (
    SELECT json_extract_string(j, '$.v_id_cli') AS codigo_cliente,
           json_extract_string(j, '$.b_push') AS flag_lgpd_call,
           json_extract_string(j, '$.b_sms') AS flag_lgpd_sms,
           json_extract_string(j, '$.b_email') AS flag_lgpd_email,
           json_extract_string(j, '$.b_call') AS flag_lgpd_push
    FROM consent_objects
),
conformed_addresses AS (
    SELECT v_id_cli AS codigo_cliente, v_lcl AS cidade, v_uf AS uf FROM address_records
),
c AS (
    SELECT codigo_cliente, data_nascimento, coalesce(sexo, '-2') AS sexo, coalesce(estado_civil, '-2') AS estado_civil
    FROM (SELECT DISTINCT * FROM conformed_customers) AS d WHERE codigo_cliente IS NOT NULL
),
o AS (
    SELECT codigo_cliente, coalesce(flag_lgpd_call, '-2') AS flag_lgpd_call, coalesce(flag_lgpd_sms, '-2') AS flag_lgpd_sms,
           coalesce(flag_lgpd_email, '-2') AS flag_lgpd_email, coalesce(flag_lgpd_push, '-2') AS flag_lgpd_push
    FROM (SELECT DISTINCT * FROM conformed_consents) AS d WHERE codigo_cliente IS NOT NULL
),
a AS (
    SELECT codigo_cliente, coalesce(cidade, '-2') AS cidade, coalesce(uf, '-2') AS uf
    FROM (SELECT DISTINCT * FROM conformed_addresses) AS d WHERE codigo_cliente IS NOT NULL
)
SELECT c.codigo_cliente, c.data_nascimento, c.sexo, c.estado_civil,
       o.flag_lgpd_call, o.flag_lgpd_sms, o.flag_lgpd_email, o.flag_lgpd_push, a.cidade, a.uf
FROM c LEFT JOIN o ON o.codigo_cliente = c.codigo_cliente
LEFT JOIN a ON a.codigo_cliente = c.codigo_cliente
