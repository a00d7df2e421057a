-- All pairs of customer codes with one birth date whose names are at most two edits apart.
WITH people AS (
    SELECT DISTINCT trim(v_id_cli, ' ') AS code, d_dt_nasc AS born,
           trim(regexp_replace(strip_accents(lower(nm_cli)), '[\s\p{Z}]+', ' ', 'g'), ' ') AS name
    FROM customer_records
)
SELECT a.code AS code_a, b.code AS code_b, CAST(min(levenshtein(a.name, b.name)) AS INTEGER) AS distance
FROM people AS a
JOIN people AS b ON a.born = b.born AND a.code < b.code AND levenshtein(a.name, b.name) <= 2
WHERE a.code NOT IN ('', '00000000000') AND b.code NOT IN ('', '00000000000') AND a.name <> '' AND b.name <> ''
  AND a.born NOT IN (DATE '0001-01-01', DATE '1900-01-01')
GROUP BY ALL
