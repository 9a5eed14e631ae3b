SELECT account_id, coin, ts AS as_of_ts, held_qty, cum_buy_qty, cum_sell_qty, avg_buy_price, realized_pnl, n_buys, n_sells
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, coin ORDER BY ts DESC, leg_rank DESC, seq DESC) AS back_rank
  FROM ledger WHERE ts <= TIMESTAMP '2021-06-30 23:59:59'
) WHERE back_rank = 1
