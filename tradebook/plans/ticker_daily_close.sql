SELECT pair, CAST(fetched_at AS DATE) AS day, count(*) AS n_snapshots,
  arg_max(last_price, (fetched_at, response_id)) AS close_price, min(last_price) AS low_price, max(last_price) AS high_price
FROM ticker WHERE last_price IS NOT NULL GROUP BY 1, 2
