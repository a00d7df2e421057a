-- Raw opt-in values other than exactly true/false, per raw field, over records with a code.
WITH consent_values AS (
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
raw AS (
    SELECT codigo_cliente, flag_lgpd_call AS b_push, flag_lgpd_sms AS b_sms, flag_lgpd_email AS b_email,
           flag_lgpd_push AS b_call
    FROM conformed_consents WHERE codigo_cliente IS NOT NULL
),
pairs AS (
    SELECT 'b_push' AS field, b_push AS value FROM raw
    UNION ALL SELECT 'b_sms', b_sms FROM raw
    UNION ALL SELECT 'b_email', b_email FROM raw
    UNION ALL SELECT 'b_call', b_call FROM raw
)
SELECT field, value, count(*) AS n_rows FROM pairs
WHERE value IS NULL OR value NOT IN ('true', 'false')
GROUP BY field, value
