SELECT pair, arg_max(fetched_at, (fetched_at, response_id)) AS fetched_at,
  arg_max(last_price, (fetched_at, response_id)) AS last_price,
  arg_max(change_24h_pct, (fetched_at, response_id)) AS change_24h_pct
FROM ticker WHERE last_price IS NOT NULL GROUP BY pair
