-- The log of customers not seen since 2024-01-01.
WITH lines AS (
    SELECT dt_receb, CASE WHEN json_valid(tx_linha) THEN CAST(tx_linha AS JSON) END AS v FROM consent_lines
),
seen AS (
    SELECT v_id_cli AS code, dt_carga AS moment, 1 AS n_customer_rows, 0 AS n_consent_lines, 0 AS n_address_rows FROM customer_records
    UNION ALL SELECT v_id_cli, dt_carga, 0, 0, 1 FROM address_records
    UNION ALL SELECT CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.v_id_cli') END, dt_receb, 0, 1, 0 FROM lines
),
owned AS (SELECT nullif(trim(code, ' '), '') AS codigo_cliente, * EXCLUDE (code) FROM seen)
SELECT codigo_cliente, max(moment) AS last_seen, sum(n_customer_rows) AS n_customer_rows,
       sum(n_consent_lines) AS n_consent_lines, sum(n_address_rows) AS n_address_rows
FROM owned
WHERE codigo_cliente IS NOT NULL OR moment < TIMESTAMPTZ '2024-01-01 00:00:00Z'
GROUP BY codigo_cliente HAVING max(moment) < TIMESTAMPTZ '2024-01-01 00:00:00Z'
