SELECT account_id, seq, ts, pair, side, qty, price, coin, quote,
  CASE WHEN quote IN ('USDT', 'USD') THEN price
       ELSE price * (SELECT r.usd_rate FROM rates r WHERE r.ts = o.ts AND r.quote = o.quote) END AS usd_price,
  qty * CASE WHEN quote IN ('USDT', 'USD') THEN price
       ELSE price * (SELECT r.usd_rate FROM rates r WHERE r.ts = o.ts AND r.quote = o.quote) END AS usd_amount
FROM current_orders o WHERE ts IS NOT NULL AND (coin IS NULL OR coin <> 'EUR')
