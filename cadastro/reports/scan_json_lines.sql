-- Consent files read as JSON Lines: one record per non-blank line, fields as text, malformed lines as nulls.
WITH consent_values AS (
    SELECT CASE WHEN json_valid(tx_linha) THEN CAST(tx_linha AS JSON) END AS v
    FROM consent_lines
    WHERE trim(tx_linha, ' ' || chr(9) || chr(10) || chr(13)) <> ''
),
consent_objects AS (
    SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM consent_values
)
SELECT json_extract_string(j, '$.v_id_cli') AS v_id_cli, json_extract_string(j, '$.b_push') AS b_push,
       json_extract_string(j, '$.b_sms') AS b_sms, json_extract_string(j, '$.b_email') AS b_email,
       json_extract_string(j, '$.b_call') AS b_call
FROM consent_objects
