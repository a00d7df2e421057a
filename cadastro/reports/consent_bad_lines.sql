-- Consent lines that are not one JSON object, or objects without a customer code.
WITH classified AS (
    SELECT nm_arquivo, nr_linha, dt_receb, tx_linha,
           CASE WHEN trim(tx_linha, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'blank'
                WHEN NOT json_valid(tx_linha) THEN 'malformed'
                WHEN json_type(CAST(tx_linha AS JSON)) <> 'OBJECT' THEN 'malformed'
                WHEN json_extract_string(CAST(tx_linha AS JSON), '$.v_id_cli') IS NULL THEN 'no_code'
                ELSE 'ok' END AS outcome
    FROM consent_lines
)
SELECT nm_arquivo, nr_linha, dt_receb, tx_linha, outcome AS reason
FROM classified WHERE outcome IN ('malformed', 'no_code')
