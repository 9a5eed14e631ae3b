SELECT coin, date_trunc('month', ts)::DATE AS month, count(*) AS n_new_buyers FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, coin ORDER BY ts, leg_rank, seq) AS buy_rank
  FROM ledger WHERE side = 'BUY'
) WHERE buy_rank = 1 GROUP BY 1, 2
