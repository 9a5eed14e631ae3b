SELECT account_id, coin, day, n_legs, held_qty, avg_buy_price, realized_pnl FROM (
  SELECT *, CAST(ts AS DATE) AS day,
    count(*) OVER (PARTITION BY account_id, coin, CAST(ts AS DATE)) AS n_legs,
    row_number() OVER (PARTITION BY account_id, coin, CAST(ts AS DATE) ORDER BY ts DESC, leg_rank DESC, seq DESC) AS back_rank
  FROM ledger
) WHERE back_rank = 1
