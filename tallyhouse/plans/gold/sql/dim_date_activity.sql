SELECT *, (SELECT count(*) FROM silver_transaction WHERE tx_date = full_date) AS n_tx FROM dim_date
