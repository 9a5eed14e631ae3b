SELECT coalesce(d.account_id, t.account_id) AS account_id, d.deposited_eur, d.deposited_usdt,
  t.total_market_value, t.total_realized_pnl
FROM (SELECT account_id, sum(eur_amount) AS deposited_eur, sum(usdt_amount) AS deposited_usdt FROM deposits GROUP BY 1) d
FULL OUTER JOIN (SELECT account_id, sum(market_value) AS total_market_value, sum(realized_pnl) AS total_realized_pnl
                 FROM summary GROUP BY 1) t ON d.account_id = t.account_id
