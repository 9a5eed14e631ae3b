SELECT account_id, coin,
  row_number() OVER (PARTITION BY account_id ORDER BY market_value DESC, coin) AS rank,
  unrealized_pnl, unrealized_pct, realized_pnl, last_price, change_24h_pct, avg_buy_price, avg_sell_price,
  held_qty, n_buys, n_sells, first_ts, last_ts, market_value
FROM summary WHERE market_value >= 1.0
