-- Reachable customers per state, age group and sex on 2025-01-01, groups of at least ten.
WITH parsed AS (
    SELECT dt_receb, CASE WHEN json_valid(tx_linha) THEN CAST(tx_linha AS JSON) END AS v FROM consent_lines
),
objects AS (
    SELECT dt_receb, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM parsed
),
statements AS (
    SELECT json_extract_string(j, '$.v_id_cli') AS codigo_cliente, channel, dt_receb,
           CASE json_extract_string(j, field) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS opt_in,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.dt_atualizacao'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN try_cast(json_extract_string(j, '$.dt_atualizacao') || 'Z' AS TIMESTAMPTZ) END AS valid_from
    FROM objects
    CROSS JOIN (VALUES ('push', '$.b_push'), ('sms', '$.b_sms'), ('email', '$.b_email'), ('call', '$.b_call')) AS c(channel, field)
    WHERE json_extract_string(j, '$.v_id_cli') IS NOT NULL
),
known AS (
    SELECT codigo_cliente, channel, arg_min(opt_in, (-epoch_us(coalesce(valid_from, TIMESTAMPTZ '0001-01-01 00:00:00Z')), opt_in)) AS opt_in
    FROM statements WHERE opt_in IS NOT NULL GROUP BY ALL
),
people AS (
    SELECT v_id_cli AS codigo_cliente,
           arg_max(d_dt_nasc, (dt_carga, d_dt_nasc)) FILTER (WHERE d_dt_nasc IS NOT NULL) AS born,
           coalesce(arg_max(v_sx_cli, (dt_carga, v_sx_cli)) FILTER (WHERE v_sx_cli IS NOT NULL), '-2') AS sexo
    FROM customer_records WHERE v_id_cli IS NOT NULL GROUP BY v_id_cli
),
placed AS (
    SELECT v_id_cli AS codigo_cliente, row_number() OVER (
               PARTITION BY v_id_cli ORDER BY dt_carga DESC, trim(v_lcl, ' ') DESC NULLS LAST, trim(v_uf, ' ') DESC NULLS LAST) AS place,
           coalesce(trim(v_uf, ' '), '-2') AS uf
    FROM address_records
),
customers AS (
    SELECT coalesce(uf, '-1') AS uf, sexo,
           CASE WHEN born IS NULL OR born > DATE '2025-01-01' THEN -1
                ELSE (date_diff('day', born, DATE '2025-01-01') // 365) // 10 * 10 END AS age_from,
           coalesce((SELECT opt_in FROM known AS k WHERE k.codigo_cliente = p.codigo_cliente AND channel = 'call'), 0) AS n_call,
           coalesce((SELECT opt_in FROM known AS k WHERE k.codigo_cliente = p.codigo_cliente AND channel = 'sms'), 0) AS n_sms,
           coalesce((SELECT opt_in FROM known AS k WHERE k.codigo_cliente = p.codigo_cliente AND channel = 'email'), 0) AS n_email,
           coalesce((SELECT opt_in FROM known AS k WHERE k.codigo_cliente = p.codigo_cliente AND channel = 'push'), 0) AS n_push
    FROM people AS p LEFT JOIN (SELECT * FROM placed WHERE place = 1) AS a USING (codigo_cliente)
),
by_three AS (SELECT *, count(*) OVER (PARTITION BY uf, age_from, sexo) AS n3 FROM customers),
by_two AS (SELECT *, CASE WHEN n3 < 10 THEN count(*) OVER (PARTITION BY n3 < 10, uf, age_from) END AS n2 FROM by_three),
by_one AS (SELECT *, CASE WHEN n2 < 10 THEN count(*) OVER (PARTITION BY n2 < 10, uf) END AS n1 FROM by_two),
levels AS (SELECT *, CASE WHEN n3 >= 10 THEN 3 WHEN n2 >= 10 THEN 2 WHEN n1 >= 10 THEN 1 ELSE 0 END AS kept FROM by_one)
SELECT CASE WHEN kept >= 1 THEN uf END AS uf, CAST(CASE WHEN kept >= 2 THEN age_from END AS INTEGER) AS age_from,
       CASE WHEN kept = 3 THEN sexo END AS sexo, count(*) AS n_customers,
       sum(n_call) AS n_call, sum(n_sms) AS n_sms, sum(n_email) AS n_email, sum(n_push) AS n_push
FROM levels GROUP BY kept, 1, 2, 3 HAVING count(*) >= 10
