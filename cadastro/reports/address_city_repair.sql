-- A suggested spelling for each spelling of a city in one state that isn't the main one, from all pairs of names.
WITH staging AS (
    SELECT trim(v_lcl, ' ') AS cidade, upper(trim(regexp_replace(v_uf, '[\s\p{Z}]+', ' ', 'g'), ' ')) AS uf
    FROM (SELECT DISTINCT v_id_cli, v_lcl, v_uf FROM address_records WHERE v_id_cli IS NOT NULL) AS d
    WHERE v_lcl IS NOT NULL AND v_uf IS NOT NULL
),
spellings AS (
    SELECT uf, cidade, count(*) AS n_rows,
           trim(regexp_replace(strip_accents(lower(cidade)), '[\s\p{Z}]+', ' ', 'g'), ' ') AS name
    FROM staging
    GROUP BY uf, cidade
    HAVING uf <> '' AND name <> ''
),
names AS (
    SELECT uf, name, sum(n_rows) AS n, max({'n': n_rows, 'cidade': cidade}).cidade AS main FROM spellings GROUP BY uf, name
),
stands_for AS (
    SELECT a.uf, a.name, b.name AS other, b.n AS n_other, b.main, levenshtein(a.name, b.name) AS distance
    FROM names AS a JOIN names AS b ON a.uf = b.uf AND a.name <> b.name AND b.n >= 20 * a.n
    WHERE levenshtein(a.name, b.name) <= least(2, length(a.name) // 7)
),
ranked AS (
    SELECT *, sum(n_other) OVER (PARTITION BY uf, name) AS n_near,
           row_number() OVER (PARTITION BY uf, name ORDER BY distance, n_other DESC, other) AS place
    FROM stands_for WHERE (uf, other) NOT IN (SELECT (uf, name) FROM stands_for)
)
SELECT s.uf, s.cidade, s.n_rows, coalesce(r.main, n.main) AS suggested, CAST(coalesce(r.distance, 0) AS INTEGER) AS distance,
       round(coalesce(r.n_other / (n.n + r.n_near), 1.0), 4) AS confidence
FROM spellings AS s
JOIN names AS n ON s.uf = n.uf AND s.name = n.name
LEFT JOIN ranked AS r ON s.uf = r.uf AND s.name = r.name AND r.place = 1
WHERE s.cidade <> coalesce(r.main, n.main)
