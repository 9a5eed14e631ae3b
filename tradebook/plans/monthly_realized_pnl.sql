SELECT account_id, coin, month,
  realized_pnl - coalesce(lag(realized_pnl) OVER (PARTITION BY account_id, coin ORDER BY month), 0) AS realized_in_month,
  n_sells_in_month
FROM (
  SELECT *, date_trunc('month', ts)::DATE AS month,
    count(*) FILTER (WHERE side = 'SELL') OVER (PARTITION BY account_id, coin, date_trunc('month', ts)) AS n_sells_in_month,
    row_number() OVER (PARTITION BY account_id, coin, date_trunc('month', ts) ORDER BY ts DESC, leg_rank DESC, seq DESC) AS back_rank
  FROM ledger
) WHERE back_rank = 1
