-- Address records projected onto code, city and state; every row kept.
WITH conformed_addresses AS (
    SELECT v_id_cli AS codigo_cliente, v_lcl AS cidade, v_uf AS uf FROM address_records
)
SELECT * FROM conformed_addresses
