-- Cities spelled in several ways in the address staging table, grouped ignoring case, accents and outer white space.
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
per_spelling AS (
    SELECT cidade, count(*) AS n FROM clean_addresses GROUP BY cidade
),
keyed AS (
    SELECT cidade, n, lower(strip_accents(nfc_normalize(trim(cidade, ' ' || chr(9) || chr(10) || chr(13))))) AS city_key FROM per_spelling
),
groups AS (
    SELECT city_key, max({'n': n, 'cidade': cidade}) AS main, count(*) AS n_spellings, sum(n) AS n_rows
    FROM keyed GROUP BY city_key
)
SELECT main.cidade AS cidade, n_spellings, n_rows, main.n AS n_rows_main FROM groups WHERE n_spellings >= 2 AND city_key <> ''
