-- Customer master projected onto the working columns; every row kept.
WITH conformed_customers AS (
    SELECT v_id_cli AS codigo_cliente, d_dt_nasc AS data_nascimento, v_sx_cli AS sexo,
           CAST(n_est_cvl AS VARCHAR) AS estado_civil
    FROM customer_records
)
SELECT * FROM conformed_customers
