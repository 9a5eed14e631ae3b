SELECT source_file, max(account_id) AS account_id, max(exported_at) AS exported_at, count(DISTINCT row_number) AS n_rows,
  min(ts) AS first_ts, max(ts) AS last_ts,
  CAST(floor(epoch(max(exported_at)) / 86400 - epoch(min(ts)) / 86400) AS BIGINT) AS max_lag_days,
  count(*) FILTER (WHERE ts IS NULL) AS n_undated
FROM (
  SELECT DISTINCT ON (source_file, row_number) source_file, row_number, account_id, exported_at,
    CASE WHEN regexp_full_match(date_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_cast(date_utc AS TIMESTAMP) END AS ts
  FROM order_history
) GROUP BY source_file
