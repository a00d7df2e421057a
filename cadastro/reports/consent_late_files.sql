-- Per series and day, when the consent file came and how many of the day's updates came later.
WITH named AS (
    SELECT regexp_extract(nm_arquivo, '^(.*)(\d{8})\.jsonl$', 1) AS series,
           try_cast(regexp_replace(regexp_extract(nm_arquivo, '^(.*)(\d{8})\.jsonl$', 2), '(....)(..)(..)', '\1-\2-\3') AS DATE) AS file_day,
           dt_receb, CASE WHEN json_valid(tx_linha) THEN CAST(tx_linha AS JSON) END AS v
    FROM consent_lines
),
dated AS (
    SELECT series, file_day, dt_receb, CASE WHEN json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.dt_atualizacao') END AS updated
    FROM named WHERE file_day IS NOT NULL
),
lines AS (
    SELECT series, file_day, dt_receb,
           CASE WHEN regexp_full_match(updated, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                THEN CAST(try_cast(updated AS TIMESTAMP) AS DATE) END AS update_day
    FROM dated
),
owed AS (
    SELECT series, CAST(unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY)) AS DATE) AS file_day FROM lines GROUP BY series
),
files AS (SELECT series, file_day, min(dt_receb) AS dt_receb, count(*) AS n_lines FROM lines GROUP BY ALL)
SELECT series, file_day,
       CASE WHEN dt_receb IS NULL THEN 'missing'
            WHEN dt_receb <= CAST(file_day AS TIMESTAMPTZ) + INTERVAL 36 HOUR THEN 'on_time' ELSE 'late' END AS status,
       dt_receb, coalesce(n_lines, 0) AS n_lines,
       (SELECT count(*) FROM lines AS l WHERE l.series = o.series AND l.update_day = o.file_day AND l.file_day > o.file_day) AS n_late_updates
FROM owed AS o LEFT JOIN files USING (series, file_day)
