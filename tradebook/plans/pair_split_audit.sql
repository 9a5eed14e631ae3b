SELECT pair, count(*) AS n_rows,
  CASE WHEN regexp_full_match(pair, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') THEN regexp_extract(pair, '^(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)$', 1) END AS coin,
  CASE WHEN regexp_full_match(pair, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') THEN regexp_extract(pair, '^(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)$', 2) END AS quote,
  regexp_full_match(pair, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') AS matched
FROM order_history WHERE pair IS NOT NULL GROUP BY pair
