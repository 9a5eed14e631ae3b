SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_unrealized_pnl DESC, account_id) AS INTEGER) AS rank,
    account_id, total_unrealized_pnl, total_market_value
  FROM (SELECT account_id, sum(unrealized_pnl) AS total_unrealized_pnl, sum(market_value) AS total_market_value
        FROM summary GROUP BY account_id)
  WHERE total_unrealized_pnl IS NOT NULL
) WHERE rank <= 100
