SELECT k.ts, k.quote, r.ts AS rate_ts, r.usd_rate
FROM cross_keys k ASOF LEFT JOIN (SELECT * FROM rates WHERE usd_rate IS NOT NULL) r
  ON k.quote = r.quote AND k.ts >= r.ts
