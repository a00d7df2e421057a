-- Customer profile as of 2025-01-01.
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
clean_customers AS (
    SELECT codigo_cliente, data_nascimento, coalesce(sexo, '-2') AS sexo,
           coalesce(estado_civil, '-2') AS estado_civil
    FROM (SELECT DISTINCT * FROM conformed_customers) AS d
    WHERE codigo_cliente IS NOT NULL
),
clean_consents AS (
    SELECT codigo_cliente,
           CASE flag_lgpd_call WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag_lgpd_call,
           CASE flag_lgpd_sms WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag_lgpd_sms,
           CASE flag_lgpd_email WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag_lgpd_email,
           CASE flag_lgpd_push WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag_lgpd_push
    FROM (SELECT DISTINCT * FROM conformed_consents) AS d
    WHERE codigo_cliente IS NOT NULL
),
clean_addresses AS (
    SELECT codigo_cliente, coalesce(trim(cidade, ' '), '-2') AS cidade, coalesce(trim(uf, ' '), '-2') AS uf
    FROM (SELECT DISTINCT * FROM conformed_addresses) AS d
    WHERE codigo_cliente IS NOT NULL
),
joined AS (
    SELECT c.codigo_cliente, c.data_nascimento, c.sexo, c.estado_civil,
           o.flag_lgpd_call, o.flag_lgpd_sms, o.flag_lgpd_email, o.flag_lgpd_push, a.cidade, a.uf
    FROM clean_customers AS c
    LEFT JOIN clean_consents AS o ON o.codigo_cliente = c.codigo_cliente
    LEFT JOIN clean_addresses AS a ON a.codigo_cliente = c.codigo_cliente
),
filled AS (
    SELECT codigo_cliente, data_nascimento,
           coalesce(CAST(floor((DATE '2025-01-01' - data_nascimento) / 365) AS INTEGER), -1) AS idade,
           coalesce(sexo, '-1') AS sexo, coalesce(uf, '-1') AS uf, coalesce(cidade, '-1') AS cidade,
           coalesce(estado_civil, '-1') AS estado_civil,
           coalesce(flag_lgpd_call, -1) AS flag_lgpd_call, coalesce(flag_lgpd_sms, -1) AS flag_lgpd_sms,
           coalesce(flag_lgpd_email, -1) AS flag_lgpd_email, coalesce(flag_lgpd_push, -1) AS flag_lgpd_push
    FROM joined
),
profile AS (
    SELECT * FROM filled
    WHERE data_nascimento IS NOT NULL
)
SELECT codigo_cliente, data_nascimento, idade, sexo, uf, cidade, estado_civil, flag_lgpd_call, flag_lgpd_sms, flag_lgpd_email, flag_lgpd_push FROM profile
