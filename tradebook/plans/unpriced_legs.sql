SELECT account_id, seq, is_synthetic, ts, coin, quote, qty,
  CASE WHEN leg_rank >= 1 AND (SELECT r.usd_rate FROM rates r
        WHERE r.ts = CASE WHEN l.is_synthetic THEN l.ts ELSE l.ts END
          AND r.quote = CASE WHEN l.is_synthetic THEN l.coin ELSE l.quote END) IS NULL
       THEN 'no_rate' ELSE 'no_price' END AS reason
FROM legs l WHERE usd_price IS NULL
