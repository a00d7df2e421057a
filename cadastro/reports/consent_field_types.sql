-- JSON kinds of the consent fields over lines holding one JSON object.
WITH objects AS (
    SELECT CAST(tx_linha AS JSON) AS j FROM consent_lines
    WHERE trim(tx_linha, ' ' || chr(9) || chr(10) || chr(13)) <> '' AND json_valid(tx_linha) AND json_type(CAST(tx_linha AS JSON)) = 'OBJECT'
),
kinds AS (
SELECT 'v_id_cli' AS field,
       CASE json_type(j, '$.v_id_cli') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE coalesce(json_type(j, '$.v_id_cli'), 'absent') END AS kind
FROM objects
UNION ALL
SELECT 'b_push' AS field,
       CASE json_type(j, '$.b_push') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE coalesce(json_type(j, '$.b_push'), 'absent') END AS kind
FROM objects
UNION ALL
SELECT 'b_sms' AS field,
       CASE json_type(j, '$.b_sms') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE coalesce(json_type(j, '$.b_sms'), 'absent') END AS kind
FROM objects
UNION ALL
SELECT 'b_email' AS field,
       CASE json_type(j, '$.b_email') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE coalesce(json_type(j, '$.b_email'), 'absent') END AS kind
FROM objects
UNION ALL
SELECT 'b_call' AS field,
       CASE json_type(j, '$.b_call') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
            WHEN 'DOUBLE' THEN 'number' ELSE coalesce(json_type(j, '$.b_call'), 'absent') END AS kind
FROM objects
)
SELECT field, kind, count(*) AS n_lines FROM kinds GROUP BY field, kind
