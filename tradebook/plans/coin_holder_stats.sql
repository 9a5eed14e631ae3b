SELECT coin, count(*) AS n_accounts, count(*) FILTER (WHERE held_qty > 0) AS n_holders,
  sum(held_qty) FILTER (WHERE held_qty > 0) AS total_held_qty, sum(market_value) AS total_market_value
FROM summary GROUP BY coin
