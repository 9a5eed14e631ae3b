month_snaps AS (
  SELECT date_trunc('month', fetched_at)::DATE AS month,
    arg_max(fetched_at, (fetched_at, response_id)) AS snapshot_at, arg_max(response_id, (fetched_at, response_id)) AS response_id
  FROM (SELECT DISTINCT response_id, fetched_at FROM ticker) GROUP BY 1
),
held_at AS (
  SELECT account_id, coin, month, snapshot_at, response_id, held_qty FROM (
    SELECT l.account_id, l.coin, m.month, m.snapshot_at, m.response_id, l.held_qty,
      row_number() OVER (PARTITION BY l.account_id, l.coin, m.month ORDER BY l.ts DESC, l.leg_rank DESC, l.seq DESC) AS back_rank
    FROM ledger l JOIN month_snaps m ON l.ts <= m.snapshot_at
  ) WHERE back_rank = 1
)
-- final
SELECT h.account_id, h.month, h.snapshot_at, sum(h.held_qty * t.last_price) AS portfolio_value,
  count(h.held_qty * t.last_price) AS n_priced, count(*) - count(h.held_qty * t.last_price) AS n_unpriced
FROM held_at h LEFT JOIN ticker t ON t.response_id = h.response_id AND t.pair = h.coin || 'USDT'
GROUP BY 1, 2, 3
