SELECT response_id, direction, CAST(rank AS INTEGER) AS rank, fetched_at, pair, change_24h_pct FROM (
  SELECT response_id, 'up' AS direction, fetched_at, pair, change_24h_pct,
    row_number() OVER (PARTITION BY response_id ORDER BY change_24h_pct DESC, pair) AS rank
  FROM ticker WHERE quote = 'USDT' AND change_24h_pct IS NOT NULL
  UNION ALL
  SELECT response_id, 'down', fetched_at, pair, change_24h_pct,
    row_number() OVER (PARTITION BY response_id ORDER BY change_24h_pct, pair)
  FROM ticker WHERE quote = 'USDT' AND change_24h_pct IS NOT NULL
) WHERE rank <= 5
