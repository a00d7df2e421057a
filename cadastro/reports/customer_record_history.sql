-- Each customer's settled record at every moment at which it could change, equal neighbours joined.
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
early AS (
    SELECT * REPLACE (coalesce(valid_from, TIMESTAMPTZ '0001-01-01 00:00:00Z') AS valid_from) FROM statements WHERE opt_in IS NOT NULL
),
moments AS (
    SELECT DISTINCT code, moment FROM (
        SELECT v_id_cli AS code, dt_carga AS moment FROM customer_records UNION ALL SELECT v_id_cli, dt_carga FROM address_records
        UNION ALL SELECT codigo_cliente, valid_from FROM early)
    WHERE moment >= (SELECT min(dt_carga) FROM customer_records WHERE v_id_cli = code)
),
people AS (
    SELECT m.code, m.moment,
           arg_max(d_dt_nasc, (dt_carga, d_dt_nasc)) FILTER (WHERE d_dt_nasc IS NOT NULL) AS data_nascimento,
           coalesce(arg_max(v_sx_cli, (dt_carga, v_sx_cli)) FILTER (WHERE v_sx_cli IS NOT NULL), '-2') AS sexo,
           coalesce(CAST(arg_max(n_est_cvl, (dt_carga, n_est_cvl)) FILTER (WHERE n_est_cvl IS NOT NULL) AS VARCHAR), '-2') AS estado_civil
    FROM moments AS m JOIN customer_records AS r ON r.v_id_cli = m.code AND r.dt_carga <= m.moment GROUP BY m.code, m.moment
),
places AS (
    SELECT m.code, m.moment, coalesce(trim(v_uf, ' '), '-2') AS uf, coalesce(trim(v_lcl, ' '), '-2') AS cidade,
           row_number() OVER (PARTITION BY m.code, m.moment
                              ORDER BY dt_carga DESC, trim(v_lcl, ' ') DESC NULLS LAST, trim(v_uf, ' ') DESC NULLS LAST) AS place
    FROM moments AS m JOIN address_records AS r ON r.v_id_cli = m.code AND r.dt_carga <= m.moment
),
consents AS (
    SELECT m.code, m.moment, channel, arg_min(opt_in, (-epoch_us(valid_from), opt_in)) AS opt_in
    FROM moments AS m JOIN early AS s ON s.codigo_cliente = m.code AND s.valid_from <= m.moment GROUP BY ALL
),
flags AS (
    SELECT code, moment, max(opt_in) FILTER (WHERE channel = 'call') AS call, max(opt_in) FILTER (WHERE channel = 'sms') AS sms,
           max(opt_in) FILTER (WHERE channel = 'email') AS email, max(opt_in) FILTER (WHERE channel = 'push') AS push
    FROM consents GROUP BY ALL
),
records AS (
    SELECT code, moment, {'data_nascimento': data_nascimento, 'sexo': sexo, 'uf': coalesce(uf, '-1'), 'cidade': coalesce(cidade, '-1'),
            'estado_civil': estado_civil, 'flag_lgpd_call': coalesce(call, -1), 'flag_lgpd_sms': coalesce(sms, -1),
            'flag_lgpd_email': coalesce(email, -1), 'flag_lgpd_push': coalesce(push, -1)} AS record
    FROM people LEFT JOIN (SELECT * FROM places WHERE place = 1) AS p USING (code, moment) LEFT JOIN flags USING (code, moment)
),
compared AS (SELECT *, lag(record) OVER (PARTITION BY code ORDER BY moment) AS earlier FROM records),
changes AS (
    SELECT code, moment, record, lead(moment) OVER (PARTITION BY code ORDER BY moment) AS valid_until
    FROM compared WHERE record IS DISTINCT FROM earlier
)
SELECT code AS codigo_cliente, moment AS valid_from, valid_until, valid_until IS NULL AS is_current, unnest(record) FROM changes
