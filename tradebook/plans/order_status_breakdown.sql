SELECT account_id, status, count(*) AS n_orders, count(ts) AS n_dated, count(*) FILTER (WHERE filled > 0) AS n_with_fill,
  sum(qty) AS ordered_qty, sum(filled) AS filled_qty
FROM current_orders GROUP BY account_id, status
