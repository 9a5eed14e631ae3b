interim_trades AS (
  SELECT * FROM current_orders
  WHERE ts IS NOT NULL AND (filled IS NULL OR filled <> 0) AND (coin IS NULL OR coin <> 'EUR')
),
interim_legs AS (
  SELECT *, qty * usd_price AS usd_amount FROM (
    SELECT account_id, seq, CASE WHEN quote IN ('USDT', 'USD') THEN 0 ELSE 1 END AS leg_rank, ts, coin, side, qty,
      CASE WHEN quote IN ('USDT', 'USD') THEN price
           ELSE price * (SELECT r.usd_rate FROM rates r WHERE r.ts = t.ts AND r.quote = t.quote) END AS usd_price
    FROM interim_trades t WHERE coin IS NOT NULL
    UNION ALL
    SELECT account_id, seq, 2, ts - INTERVAL 1 SECOND, quote, 'SELL', total,
      (SELECT r.usd_rate FROM rates r WHERE r.ts = t.ts - INTERVAL 1 SECOND AND r.quote = t.quote)
    FROM interim_trades t WHERE quote IS NOT NULL AND quote <> 'USDT'
  ) WHERE coin NOT IN ('OST', 'ONT')
),
interim_run AS (
  SELECT *,
    count(*) FILTER (WHERE side = 'BUY') OVER w AS n_buys, count(*) FILTER (WHERE side = 'SELL') OVER w AS n_sells,
    sum(CASE WHEN side = 'BUY' THEN qty END) OVER w AS cum_buy_qty,
    coalesce(sum(CASE WHEN side = 'BUY' THEN usd_amount END) OVER w, 0) AS cum_buy_amount,
    coalesce(sum(CASE WHEN side = 'SELL' THEN qty END) OVER w, 0) AS cum_sell_qty,
    coalesce(sum(CASE WHEN side = 'SELL' THEN usd_amount END) OVER w, 0) AS cum_sell_amount
  FROM interim_legs
  WINDOW w AS (PARTITION BY account_id, coin ORDER BY ts, leg_rank, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
interim_avg AS (
  SELECT *, cum_buy_amount / nullif(cum_buy_qty, 0) AS avg_buy_price, cum_sell_amount / nullif(cum_sell_qty, 0) AS avg_sell_price,
    cum_buy_qty - cum_sell_qty AS held_qty
  FROM interim_run
),
interim_ledger AS (
  SELECT *, coalesce(sum(CASE WHEN side = 'SELL' THEN (usd_price - avg_buy_price) * qty END) OVER (
    PARTITION BY account_id, coin ORDER BY ts, leg_rank, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS realized_pnl
  FROM interim_avg
),
interim_closing AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, coin ORDER BY ts DESC, leg_rank DESC, seq DESC) AS back_rank
    FROM interim_ledger
  ) WHERE back_rank = 1
),
interim_valued AS (
  SELECT c.account_id, c.coin, c.realized_pnl, s.last_price, s.change_24h_pct, c.avg_buy_price, c.avg_sell_price,
    c.held_qty, c.n_buys, c.n_sells, c.held_qty * s.last_price AS market_value, c.held_qty * c.avg_buy_price AS cost_basis
  FROM interim_closing c JOIN latest_snapshot s ON s.pair = c.coin || 'USDT'
)
-- final
SELECT account_id, coin,
  CAST(row_number() OVER (PARTITION BY account_id ORDER BY market_value - cost_basis DESC NULLS LAST, coin) AS INTEGER) AS rank,
  market_value - cost_basis AS unrealized_pnl, 100 * (market_value - cost_basis) / nullif(cost_basis, 0) AS unrealized_pct,
  realized_pnl, last_price, change_24h_pct, avg_buy_price, avg_sell_price, held_qty, n_buys, n_sells, market_value
FROM interim_valued
