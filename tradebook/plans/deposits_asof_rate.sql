SELECT d.deposit_id, d.account_id, d.ts, d.eur_amount,
  (SELECT s.fetched_at FROM spot s WHERE s.symbol = 'EURUSDT' AND s.price IS NOT NULL AND s.fetched_at <= d.ts
   ORDER BY s.fetched_at DESC, s.response_id DESC LIMIT 1) AS quote_at,
  d.eur_amount * (SELECT s.price FROM spot s WHERE s.symbol = 'EURUSDT' AND s.price IS NOT NULL AND s.fetched_at <= d.ts
   ORDER BY s.fetched_at DESC, s.response_id DESC LIMIT 1) AS usdt_amount
FROM deposits d WHERE d.ts IS NOT NULL
