SELECT a.account_id, a.seq, a.is_synthetic, a.ts, a.coin,
  sum(b.usd_amount) AS usd_amount_roll_sum, min(b.usd_amount) AS usd_amount_roll_min, max(b.usd_amount) AS usd_amount_roll_max
FROM legs a JOIN legs b
  ON a.account_id = b.account_id AND a.coin = b.coin
 AND b.ts > a.ts - INTERVAL 360 DAY
 AND (b.ts < a.ts OR (b.ts = a.ts AND (b.leg_rank < a.leg_rank OR (b.leg_rank = a.leg_rank AND b.seq <= a.seq))))
GROUP BY a.account_id, a.seq, a.is_synthetic, a.ts, a.coin
