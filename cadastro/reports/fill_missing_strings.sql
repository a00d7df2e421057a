-- Conformed addresses with null city and state as -2.
WITH conformed_addresses AS (
    SELECT v_id_cli AS codigo_cliente, v_lcl AS cidade, v_uf AS uf FROM address_records
)
SELECT codigo_cliente, coalesce(cidade, '-2') AS cidade, coalesce(uf, '-2') AS uf FROM conformed_addresses
