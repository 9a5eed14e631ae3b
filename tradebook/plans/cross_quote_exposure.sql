SELECT account_id, coin, count(*) AS n_legs,
  coalesce(sum(qty) FILTER (WHERE side = 'BUY'), 0) AS received_qty,
  coalesce(sum(qty) FILTER (WHERE side = 'SELL'), 0) AS spent_qty,
  coalesce(sum(usd_amount) FILTER (WHERE side = 'BUY'), 0) AS received_usd,
  coalesce(sum(usd_amount) FILTER (WHERE side = 'SELL'), 0) AS spent_usd,
  count(*) FILTER (WHERE usd_amount IS NULL) AS n_unpriced
FROM legs WHERE is_synthetic GROUP BY 1, 2
