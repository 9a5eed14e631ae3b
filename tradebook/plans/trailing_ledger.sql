trailing_trades AS (
  SELECT * FROM current_orders
  WHERE ts IS NOT NULL AND (filled IS NULL OR filled <> 0) AND (coin IS NULL OR coin <> 'EUR')
),
trailing_legs AS (
  SELECT account_id, seq, false AS is_synthetic, ts, pair, side, coin, qty, price, quote,
    CASE WHEN quote IN ('USDT', 'USD') THEN 0 ELSE 2 END AS leg_rank,
    CASE WHEN quote IN ('USDT', 'USD') THEN price
         ELSE price * (SELECT r.usd_rate FROM rates r WHERE r.ts = t.ts AND r.quote = t.quote) END AS usd_price
  FROM trailing_trades t WHERE coin IS NOT NULL
  UNION ALL
  SELECT account_id, seq, true, ts - INTERVAL 1 SECOND, quote || 'USDT', 'SELL', quote, total, CAST(NULL AS DOUBLE),
    'USDT', 1, CAST(NULL AS DOUBLE)
  FROM trailing_trades WHERE quote IS NOT NULL AND quote <> 'USDT'
),
trailing_valued AS (SELECT *, qty * usd_price AS usd_amount FROM trailing_legs),
trailing_stats AS (
  SELECT a.account_id, a.seq, a.is_synthetic, any_value(a.ts) AS ts, any_value(a.pair) AS pair, any_value(a.side) AS side,
    any_value(a.coin) AS coin, any_value(a.qty) AS qty, any_value(a.price) AS price, any_value(a.quote) AS quote,
    any_value(a.usd_price) AS usd_price, any_value(a.usd_amount) AS usd_amount, any_value(a.leg_rank) AS leg_rank,
    sum(b.usd_amount) / nullif(sum(b.qty), 0) AS roll_price, sum(b.qty) AS roll_qty, min(b.ts) AS first_ts, max(b.ts) AS last_ts
  FROM trailing_valued a JOIN trailing_valued b
    ON a.account_id = b.account_id AND a.coin = b.coin AND a.side = b.side
   AND b.ts > a.ts - INTERVAL 360 DAY
   AND (b.ts < a.ts OR (b.ts = a.ts AND (b.leg_rank < a.leg_rank OR (b.leg_rank = a.leg_rank AND b.seq <= a.seq))))
  GROUP BY a.account_id, a.seq, a.is_synthetic
),
trailing_sided AS (
  SELECT *,
    CASE WHEN side = 'BUY' THEN roll_price END AS roll_buy_price, CASE WHEN side = 'BUY' THEN roll_qty END AS roll_buy_qty,
    CASE WHEN side = 'BUY' THEN first_ts END AS first_buy_ts, CASE WHEN side = 'BUY' THEN last_ts END AS last_buy_ts,
    CASE WHEN side = 'SELL' THEN roll_price END AS roll_sell_price, CASE WHEN side = 'SELL' THEN roll_qty END AS roll_sell_qty,
    CASE WHEN side = 'SELL' THEN first_ts END AS first_sell_ts, CASE WHEN side = 'SELL' THEN last_ts END AS last_sell_ts,
    CASE WHEN side = 'BUY' THEN 0 ELSE 1 END AS side_order
  FROM trailing_stats
),
trailing_filled AS (
  SELECT account_id, seq, is_synthetic, ts, leg_rank, side_order,
    last_value(pair IGNORE NULLS) OVER w AS pair, last_value(side IGNORE NULLS) OVER w AS side,
    last_value(coin IGNORE NULLS) OVER w AS coin, last_value(qty IGNORE NULLS) OVER w AS qty,
    last_value(price IGNORE NULLS) OVER w AS price, last_value(quote IGNORE NULLS) OVER w AS quote,
    last_value(usd_price IGNORE NULLS) OVER w AS usd_price, last_value(usd_amount IGNORE NULLS) OVER w AS usd_amount,
    last_value(roll_buy_price IGNORE NULLS) OVER w AS roll_buy_price, last_value(roll_buy_qty IGNORE NULLS) OVER w AS roll_buy_qty,
    last_value(first_buy_ts IGNORE NULLS) OVER w AS first_buy_ts, last_value(last_buy_ts IGNORE NULLS) OVER w AS last_buy_ts,
    last_value(roll_sell_price IGNORE NULLS) OVER w AS roll_sell_price, last_value(roll_sell_qty IGNORE NULLS) OVER w AS roll_sell_qty,
    last_value(first_sell_ts IGNORE NULLS) OVER w AS first_sell_ts, last_value(last_sell_ts IGNORE NULLS) OVER w AS last_sell_ts
  FROM trailing_sided
  WINDOW w AS (PARTITION BY account_id, coin ORDER BY ts, side_order, leg_rank, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
-- final
SELECT account_id, seq, is_synthetic, ts, pair, side, coin, qty, price, quote, usd_price, usd_amount,
  roll_buy_price, roll_buy_qty, first_buy_ts, last_buy_ts, roll_sell_price, roll_sell_qty, first_sell_ts, last_sell_ts
FROM trailing_filled
