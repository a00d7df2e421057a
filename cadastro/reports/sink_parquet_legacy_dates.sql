-- A hybrid-calendar round trip returns the customer master unchanged.
SELECT v_id_cli, d_dt_nasc, v_sx_cli, n_est_cvl, nm_cli, cd_loja, id_carga, dt_carga FROM customer_records
