-- Customer master with stored dates read in the hybrid Julian/Gregorian calendar.
SELECT v_id_cli, CASE WHEN (d_dt_nasc) < DATE '1582-10-15' THEN CAST(make_date(CAST((((4 * ((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) + 3) // 1461) - 4800 + ((5 * (((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) - (1461 * ((4 * ((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) + 3) // 1461)) // 4) + 2) // 153) // 10) AS INTEGER), CAST((((5 * (((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) - (1461 * ((4 * ((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) + 3) // 1461)) // 4) + 2) // 153) + 3 - 12 * (((5 * (((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) - (1461 * ((4 * ((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) + 3) // 1461)) // 4) + 2) // 153) // 10)) AS INTEGER), 1) + CAST(((((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) - (1461 * ((4 * ((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) + 3) // 1461)) // 4) - (153 * ((5 * (((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) - (1461 * ((4 * ((d_dt_nasc) - DATE '1970-01-01' + 2440588 + 32082) + 3) // 1461)) // 4) + 2) // 153) + 2) // 5 + 1) - 1 AS INTEGER) AS DATE) ELSE (d_dt_nasc) END AS d_dt_nasc,
       v_sx_cli, n_est_cvl, nm_cli, cd_loja, id_carga, dt_carga
FROM customer_records
