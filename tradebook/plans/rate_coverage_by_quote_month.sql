SELECT quote, date_trunc('month', ts)::DATE AS month, count(*) AS n_trades,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rates r WHERE r.ts = e.ts AND r.quote = e.quote AND r.usd_rate IS NOT NULL)) AS n_exact,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rates r WHERE r.ts = e.ts - INTERVAL 1 SECOND AND r.quote = e.quote AND r.usd_rate IS NOT NULL)) AS n_prev_second,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM rates r WHERE r.ts = e.ts AND r.quote = e.quote AND r.usd_rate IS NOT NULL)) / count(*) AS coverage
FROM executed e
WHERE (coin IS NULL OR coin <> 'EUR') AND quote IS NOT NULL AND quote NOT IN ('USDT', 'USD')
GROUP BY 1, 2
