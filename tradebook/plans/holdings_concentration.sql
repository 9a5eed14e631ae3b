SELECT account_id, count(*) AS n_positive, sum(market_value) AS total_value,
  arg_min(coin, (-market_value, coin)) AS top_coin, max(market_value) AS top_value,
  max(market_value) / sum(market_value) AS top_share
FROM summary WHERE market_value > 0 GROUP BY account_id
