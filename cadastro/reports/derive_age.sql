-- Conformed customers with age in 365-day years as of 2025-01-01.
WITH conformed_customers AS (
    SELECT v_id_cli AS codigo_cliente, d_dt_nasc AS data_nascimento, v_sx_cli AS sexo,
           CAST(n_est_cvl AS VARCHAR) AS estado_civil
    FROM customer_records
)
SELECT *, CAST(floor((DATE '2025-01-01' - data_nascimento) / 365) AS INTEGER) AS idade FROM conformed_customers
