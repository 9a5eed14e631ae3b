SELECT ts, quote, count(*) AS n_rows, count(*) FILTER (WHERE p IS NULL) AS n_blank, count(DISTINCT p) AS n_distinct,
  min(p) AS min_price, max(p) AS max_price
FROM (
  SELECT CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_cast(rate_date AS TIMESTAMP) END AS ts, quote,
         CASE WHEN regexp_full_match(usd_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(usd_price AS DOUBLE) END AS p
  FROM usd_rates
) WHERE ts IS NOT NULL GROUP BY ts, quote HAVING count(*) > 1
