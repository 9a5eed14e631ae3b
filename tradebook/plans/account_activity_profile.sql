SELECT account_id, count(*) AS n_trades, count(DISTINCT pair) AS n_pairs, count(DISTINCT CAST(ts AS DATE)) AS active_days,
  min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (WHERE side = 'BUY') / count(*) AS buy_share
FROM executed GROUP BY account_id
