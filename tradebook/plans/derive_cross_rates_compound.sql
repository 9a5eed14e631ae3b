SELECT pair, coin, quote, last_price, change_24h_pct, false AS derived FROM latest_snapshot
UNION ALL
SELECT b.coin || 'USDT', b.coin, 'USDT', l1.last_price * l2.last_price,
  100 * ((1 + l1.change_24h_pct / 100) * (1 + l2.change_24h_pct / 100) - 1), true
FROM bridge_routes b
JOIN latest_snapshot l1 ON l1.pair = b.coin || b.via
JOIN latest_snapshot l2 ON l2.pair = b.via || 'USDT'
WHERE b.coin || 'USDT' NOT IN (SELECT pair FROM latest_snapshot WHERE pair IS NOT NULL)
