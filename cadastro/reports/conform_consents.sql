-- Consent lines parsed into a code and four opt-in texts, call and push crossed.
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
)
SELECT * FROM conformed_consents
