-- Per consent file, its lines counted by outcome.
WITH classified AS (
    SELECT nm_arquivo, nr_linha, dt_receb, tx_linha,
           CASE WHEN trim(tx_linha, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'blank'
                WHEN NOT json_valid(tx_linha) THEN 'malformed'
                WHEN json_type(CAST(tx_linha AS JSON)) <> 'OBJECT' THEN 'malformed'
                WHEN json_extract_string(CAST(tx_linha AS JSON), '$.v_id_cli') IS NULL THEN 'no_code'
                ELSE 'ok' END AS outcome
    FROM consent_lines
)
SELECT nm_arquivo, min(dt_receb) AS dt_receb, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome = 'blank') AS n_blank,
       count(*) FILTER (WHERE outcome = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE outcome = 'no_code') AS n_no_code,
       count(*) FILTER (WHERE outcome = 'ok') AS n_ok
FROM classified GROUP BY nm_arquivo
