SELECT coin, CAST(ts AS DATE) AS day, count(*) AS n_legs,
  coalesce(sum(qty) FILTER (WHERE side = 'BUY'), 0) AS bought_qty,
  coalesce(sum(qty) FILTER (WHERE side = 'SELL'), 0) AS sold_qty,
  coalesce(sum(qty) FILTER (WHERE side = 'BUY'), 0) - coalesce(sum(qty) FILTER (WHERE side = 'SELL'), 0) AS net_qty,
  coalesce(sum(usd_amount) FILTER (WHERE side = 'BUY'), 0) AS bought_usd,
  coalesce(sum(usd_amount) FILTER (WHERE side = 'SELL'), 0) AS sold_usd
FROM legs GROUP BY 1, 2
