SELECT r.account_id, r.seq, r.ts, r.coin, r.quote, r.usd_amount AS real_usd, s.usd_amount AS synthetic_usd,
  s.usd_amount - r.usd_amount AS gap, 100 * (s.usd_amount - r.usd_amount) / nullif(r.usd_amount, 0) AS gap_pct
FROM legs r JOIN legs s ON r.account_id = s.account_id AND r.seq = s.seq AND s.is_synthetic
WHERE NOT r.is_synthetic AND r.leg_rank = 1 AND r.usd_amount IS NOT NULL AND s.usd_amount IS NOT NULL
