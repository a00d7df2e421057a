-- Per load and column, rows, nulls, new values and the shift of shares since the load before.
WITH fields AS (
    SELECT 'customer_records' AS table_name, id_carga, column_name, value
    FROM (SELECT id_carga, unnest(['v_id_cli', 'd_dt_nasc', 'v_sx_cli', 'n_est_cvl']) AS column_name,
                 unnest([v_id_cli, CAST(d_dt_nasc AS VARCHAR), v_sx_cli, CAST(n_est_cvl AS VARCHAR)]) AS value FROM customer_records)
    UNION ALL
    SELECT 'address_records', id_carga, column_name, value
    FROM (SELECT id_carga, unnest(['v_id_cli', 'v_lcl', 'v_uf']) AS column_name, unnest([v_id_cli, v_lcl, v_uf]) AS value FROM address_records)
),
loads AS (
    SELECT table_name, column_name, id_carga, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
           lag(id_carga) OVER (PARTITION BY table_name, column_name ORDER BY id_carga) AS before
    FROM fields GROUP BY table_name, column_name, id_carga
),
counts AS (SELECT table_name, column_name, id_carga, value, count(*) AS n FROM fields GROUP BY ALL),
pairs AS (
    SELECT l.table_name, l.column_name, l.id_carga, c.value,
           sum(CASE WHEN c.id_carga = l.id_carga THEN c.n ELSE 0 END) AS n,
           sum(CASE WHEN c.id_carga = l.before THEN c.n ELSE 0 END) AS n_before
    FROM loads AS l
    JOIN counts AS c ON c.table_name = l.table_name AND c.column_name = l.column_name AND c.id_carga IN (l.id_carga, l.before)
    WHERE l.before IS NOT NULL
    GROUP BY l.table_name, l.column_name, l.id_carga, c.value
),
shifts AS (
    SELECT p.table_name, p.column_name, p.id_carga,
           CAST(sum(abs(p.n * b.n_rows - p.n_before * l.n_rows)) AS DOUBLE) / (2.0 * any_value(l.n_rows) * any_value(b.n_rows)) AS shift
    FROM pairs AS p
    JOIN loads AS l USING (table_name, column_name, id_carga)
    JOIN loads AS b ON b.table_name = l.table_name AND b.column_name = l.column_name AND b.id_carga = l.before
    GROUP BY ALL
),
firsts AS (
    SELECT table_name, column_name, id_carga, count(*) AS n_new_values
    FROM (SELECT table_name, column_name, value, min(id_carga) AS id_carga FROM fields WHERE value IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT table_name, id_carga, column_name, n_rows, n_null, coalesce(n_new_values, 0) AS n_new_values, shift
FROM loads LEFT JOIN firsts USING (table_name, column_name, id_carga) LEFT JOIN shifts USING (table_name, column_name, id_carga)
