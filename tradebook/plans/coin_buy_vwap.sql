SELECT coin, count(*) FILTER (WHERE side = 'BUY') AS n_buy_legs, count(*) FILTER (WHERE side = 'SELL') AS n_sell_legs,
  sum(usd_amount) FILTER (WHERE side = 'BUY') / nullif(sum(qty) FILTER (WHERE side = 'BUY'), 0) AS buy_vwap,
  sum(usd_amount) FILTER (WHERE side = 'SELL') / nullif(sum(qty) FILTER (WHERE side = 'SELL'), 0) AS sell_vwap
FROM legs WHERE qty IS NOT NULL AND usd_amount IS NOT NULL GROUP BY coin
