SELECT m.seq AS entry_seq, o.seq AS order_seq, m.account_id, m.pair, m.ts, coalesce(o.qty = m.qty, false) AS qty_equal
FROM manual m JOIN current_orders o
  ON o.account_id = m.account_id AND o.pair = m.pair AND o.side = m.side AND o.ts = m.ts
WHERE o.ts IS NOT NULL
