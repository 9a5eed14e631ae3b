SELECT account_id, count(*) AS n_coins, count(last_price) AS n_priced, sum(market_value) AS total_market_value,
  sum(cost_basis) AS total_cost_basis, sum(unrealized_pnl) AS total_unrealized_pnl, sum(realized_pnl) AS total_realized_pnl
FROM summary GROUP BY account_id
