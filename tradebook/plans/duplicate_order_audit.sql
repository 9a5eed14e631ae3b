SELECT order_id, max(account_id) AS account_id, count(*) AS n_rows,
  count(DISTINCT (date_utc, pair, side, order_price, order_amount, avg_trading_price, filled, total, status)) AS n_versions,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
  arg_min(status, (exported_at, source_file, row_number)) AS first_status,
  arg_max(status, (exported_at, source_file, row_number)) AS last_status
FROM order_history GROUP BY order_id HAVING count(*) > 1
