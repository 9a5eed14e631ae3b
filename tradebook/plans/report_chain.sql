-- The current report's shared steps, as DuckDB common table expressions over the raw
-- tables: current orders, rates, manual trades, redenominated trades, valued legs,
-- the running ledger and the market table. Written independently of the Spark jobs
-- (window dedup, correlated rate lookups, unsplit running windows) to test them.
current_orders AS (
  SELECT order_id AS seq, account_id, source_file, exported_at,
    CASE WHEN regexp_full_match(date_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_cast(date_utc AS TIMESTAMP) END AS ts,
    pair, side,
    CASE WHEN regexp_full_match(order_amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(order_amount AS DOUBLE) END AS qty,
    CASE WHEN regexp_full_match(avg_trading_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(avg_trading_price AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(filled, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(filled AS DOUBLE) END AS filled,
    CASE WHEN regexp_full_match(total, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(total AS DOUBLE) END AS total,
    status,
    CASE WHEN regexp_full_match(pair, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') THEN regexp_extract(pair, '^(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)$', 1) END AS coin,
    CASE WHEN regexp_full_match(pair, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') THEN regexp_extract(pair, '^(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)$', 2) END AS quote
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, source_file DESC, row_number DESC) AS version_rank
    FROM order_history
  ) WHERE version_rank = 1
),
rates AS (
  SELECT ts, quote, max(p) AS usd_rate FROM (
    SELECT CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_cast(rate_date AS TIMESTAMP) END AS ts,
           quote,
           CASE WHEN regexp_full_match(usd_price, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(usd_price AS DOUBLE) END AS p
    FROM usd_rates
  ) WHERE ts IS NOT NULL GROUP BY ts, quote
),
manual AS (
  SELECT entry_id AS seq, account_id, ts, pair, side, qty,
    CASE WHEN price IS NOT NULL THEN price ELSE total / nullif(qty, 0) END AS price,
    qty AS filled,
    CASE WHEN price IS NOT NULL THEN round_even(qty * price, 5) ELSE total END AS total,
    coin, quote
  FROM (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(date_text, '%d/%m/%Y %H:%M:%S') END AS ts
    FROM (SELECT DISTINCT * FROM manual_trades)
  ) WHERE ts IS NOT NULL AND NOT (price IS NULL AND total IS NULL)
),
report_trades AS (
  SELECT t.account_id, t.seq, t.ts, t.side, t.total,
    CASE WHEN r.old_coin IS NOT NULL THEN r.new_coin || t.quote ELSE t.pair END AS pair,
    CASE WHEN r.old_coin IS NOT NULL THEN t.qty / r.ratio ELSE t.qty END AS qty,
    CASE WHEN r.old_coin IS NOT NULL THEN t.price * r.ratio ELSE t.price END AS price,
    CASE WHEN r.old_coin IS NOT NULL THEN r.new_coin ELSE t.coin END AS coin,
    t.quote
  FROM (
    SELECT account_id, seq, ts, pair, side, qty, price, total, coin, quote FROM current_orders
    WHERE ts IS NOT NULL AND status = 'Filled' AND (filled IS NULL OR filled <> 0) AND (coin IS NULL OR coin <> 'EUR')
    UNION ALL
    SELECT account_id, seq, ts, pair, side, qty, price, total, coin, quote FROM manual
  ) t LEFT JOIN token_rules r ON t.coin = r.old_coin
),
legs AS (
  SELECT *, qty * usd_price AS usd_amount FROM (
    SELECT account_id, seq, CASE WHEN quote IN ('USDT', 'USD') THEN 0 ELSE 1 END AS leg_rank, false AS is_synthetic,
      ts, coin, quote, pair, side, qty, price,
      CASE WHEN quote IN ('USDT', 'USD') THEN price
           ELSE price * (SELECT r.usd_rate FROM rates r WHERE r.ts = t.ts AND r.quote = t.quote) END AS usd_price
    FROM report_trades t WHERE coin IS NOT NULL
    UNION ALL
    SELECT account_id, seq, 2, true, ts - INTERVAL 1 SECOND, quote, 'USDT', quote || 'USDT',
      CASE WHEN side = 'SELL' THEN 'BUY' ELSE 'SELL' END, total, CAST(NULL AS DOUBLE),
      (SELECT r.usd_rate FROM rates r WHERE r.ts = t.ts - INTERVAL 1 SECOND AND r.quote = t.quote)
    FROM report_trades t WHERE quote IS NOT NULL AND quote <> 'USDT'
  )
),
ledger_sided AS (
  SELECT *,
    CASE WHEN side = 'BUY' THEN qty END AS buy_qty, CASE WHEN side = 'BUY' THEN usd_price END AS buy_price,
    CASE WHEN side = 'BUY' THEN usd_amount END AS buy_amount,
    CASE WHEN side = 'SELL' THEN qty END AS sell_qty, CASE WHEN side = 'SELL' THEN usd_price END AS sell_price,
    CASE WHEN side = 'SELL' THEN usd_amount END AS sell_amount
  FROM legs
),
ledger_run AS (
  SELECT *,
    count(*) FILTER (WHERE side = 'BUY') OVER w AS n_buys,
    count(*) FILTER (WHERE side = 'SELL') OVER w AS n_sells,
    sum(buy_qty) OVER w AS cum_buy_qty,
    coalesce(sum(buy_amount) OVER w, 0) AS cum_buy_amount,
    coalesce(sum(sell_qty) OVER w, 0) AS cum_sell_qty,
    coalesce(sum(sell_amount) OVER w, 0) AS cum_sell_amount
  FROM ledger_sided
  WINDOW w AS (PARTITION BY account_id, coin ORDER BY ts, leg_rank, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ledger_avg AS (
  SELECT *, cum_buy_amount / nullif(cum_buy_qty, 0) AS avg_buy_price,
    cum_sell_amount / nullif(cum_sell_qty, 0) AS avg_sell_price,
    cum_buy_qty - cum_sell_qty AS held_qty
  FROM ledger_run
),
ledger AS (
  SELECT *,
    coalesce(sum((sell_price - avg_buy_price) * sell_qty) OVER (PARTITION BY account_id, coin ORDER BY ts, leg_rank, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS realized_pnl,
    row_number() OVER (PARTITION BY account_id ORDER BY ts, coin, leg_rank, seq) AS position
  FROM ledger_avg
),
ticker AS (
  SELECT response_id, fetched_at, e.symbol AS pair,
    CASE WHEN regexp_full_match(e.lastPrice, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(e.lastPrice AS DOUBLE) END AS last_price,
    CASE WHEN regexp_full_match(e.priceChangePercent, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(e.priceChangePercent AS DOUBLE) END AS change_24h_pct,
    CASE WHEN regexp_full_match(e.symbol, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') THEN regexp_extract(e.symbol, '^(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)$', 1) END AS coin,
    CASE WHEN regexp_full_match(e.symbol, '(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)') THEN regexp_extract(e.symbol, '^(.*?)(USDT|USDC|EUR|USD|BTC|ETH|BNB)$', 2) END AS quote
  FROM (
    SELECT response_id, fetched_at,
      unnest(from_json(body, '[{"symbol":"VARCHAR","lastPrice":"VARCHAR","priceChangePercent":"VARCHAR"}]')) AS e
    FROM api_responses
    WHERE endpoint = '/api/v3/ticker/24hr' AND http_status = 200 AND body IS NOT NULL
      AND json_valid(body) AND json_type(body) = 'ARRAY'
  )
),
latest_snapshot AS (
  SELECT * FROM ticker WHERE response_id = (
    SELECT response_id FROM (SELECT DISTINCT response_id, fetched_at FROM ticker)
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
),
market AS (
  SELECT pair, coin, quote, last_price, change_24h_pct, false AS derived FROM latest_snapshot
  UNION ALL
  SELECT b.coin || 'USDT', b.coin, 'USDT', l1.last_price * l2.last_price, l1.change_24h_pct * l2.change_24h_pct, true
  FROM bridge_routes b
  JOIN latest_snapshot l1 ON l1.pair = b.coin || b.via
  JOIN latest_snapshot l2 ON l2.pair = b.via || 'USDT'
  WHERE b.coin || 'USDT' NOT IN (SELECT pair FROM latest_snapshot WHERE pair IS NOT NULL)
),
summary_closing AS (
  SELECT account_id, coin, held_qty, realized_pnl, avg_buy_price, avg_sell_price, n_buys, n_sells, first_ts, last_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, coin ORDER BY ts DESC, leg_rank DESC, seq DESC) AS back_rank,
      min(ts) OVER (PARTITION BY account_id, coin) AS first_ts, max(ts) OVER (PARTITION BY account_id, coin) AS last_ts
    FROM ledger
  ) WHERE back_rank = 1
),
summary_valued AS (
  SELECT c.account_id, c.coin, c.first_ts, c.last_ts,
    CASE WHEN m.pair IS NOT NULL THEN c.held_qty END AS held_qty,
    CASE WHEN m.pair IS NOT NULL THEN c.realized_pnl END AS realized_pnl,
    CASE WHEN m.pair IS NOT NULL THEN c.avg_buy_price END AS avg_buy_price,
    CASE WHEN m.pair IS NOT NULL THEN c.avg_sell_price END AS avg_sell_price,
    CASE WHEN m.pair IS NOT NULL THEN c.n_buys END AS n_buys,
    CASE WHEN m.pair IS NOT NULL THEN c.n_sells END AS n_sells,
    m.last_price, m.change_24h_pct
  FROM summary_closing c LEFT JOIN market m ON m.pair = c.coin || 'USDT'
),
summary AS (
  SELECT *, market_value - cost_basis AS unrealized_pnl,
    100 * (market_value - cost_basis) / nullif(cost_basis, 0) AS unrealized_pct,
    row_number() OVER (PARTITION BY account_id ORDER BY market_value DESC NULLS LAST, coin) AS rank
  FROM (SELECT *, held_qty * last_price AS market_value, held_qty * avg_buy_price AS cost_basis FROM summary_valued)
),
spot AS (
  SELECT response_id, fetched_at, json_extract_string(body, '$.symbol') AS symbol,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.price'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      THEN try_cast(json_extract_string(body, '$.price') AS DOUBLE) END AS price
  FROM api_responses
  WHERE endpoint = '/api/v3/ticker/price' AND http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_extract_string(body, '$.symbol') IS NOT NULL
    AND json_extract_string(body, '$.price') IS NOT NULL
),
deposits AS (
  SELECT deposit_id, account_id,
    CASE WHEN regexp_full_match(date_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_cast(date_utc AS TIMESTAMP) END AS ts,
    amount AS eur_amount,
    amount * (SELECT price FROM spot WHERE symbol = 'EURUSDT' ORDER BY fetched_at DESC, response_id DESC LIMIT 1) AS usdt_amount
  FROM (SELECT DISTINCT * FROM deposit_history)
),
executed AS (
  SELECT * FROM current_orders
  WHERE ts IS NOT NULL AND status = 'Filled' AND (filled IS NULL OR filled <> 0)
),
cross_keys AS (
  SELECT DISTINCT ts, quote FROM executed
  WHERE (coin IS NULL OR coin <> 'EUR') AND quote IS NOT NULL AND quote NOT IN ('USD', 'USDT')
)

