-- Conformed addresses with city and state stripped of U+0020 padding.
WITH conformed_addresses AS (
    SELECT v_id_cli AS codigo_cliente, v_lcl AS cidade, v_uf AS uf FROM address_records
)
SELECT codigo_cliente, trim(cidade, ' ') AS cidade, trim(uf, ' ') AS uf FROM conformed_addresses
