"""The ledger's results stated as plain SQL, for checking the Spark jobs.

Each constant is a DuckDB query over the landed tables registered as views
under their own names (fill_records, fill_pages, wallet_snapshots,
price_ticks, ledger_grid). They use whole-history windows instead of the
bucketed scans of the Spark jobs, so they state the same results
independently. Times are UTC; the as-of time is the last wallet snapshot.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2024-04-01 00:00:00'"
# A decimal number with an optional exponent.
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WS = "' \t\n\r\f\v'"


def _num(col: str) -> str:
    text = f"trim({col}, {_WS})"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({text}, '{_DECIMAL_RE}') AND isfinite({value}) "
            f"THEN {value} END)")


def _fields(src: str) -> str:
    return (f"{src}tradeId AS trade_id, {src}orderId AS order_id, "
            f"make_timestamp({src}createdAt * 1000) AS created_at, {src}symbol AS symbol, "
            f"{src}side AS side, {src}type AS order_type, {src}liquidity AS liquidity, "
            f"{_num(src + 'price')} AS price, {_num(src + 'size')} AS size, "
            f"{_num(src + 'funds')} AS funds, {_num(src + 'fee')} AS fee, "
            f"{src}feeCurrency AS fee_currency")


RECORD_FILLS_CTE = f"""
rec_rows AS (
  SELECT account_id, seq, timezone('UTC', landed_at) AS landed_at, {_fields('')},
         row_number() OVER (PARTITION BY account_id, tradeId ORDER BY landed_at) AS _rn
  FROM fill_records
), rec AS (
  SELECT account_id, trade_id, seq, order_id, created_at, symbol, side, order_type, liquidity,
         price, size, funds, fee, fee_currency, landed_at
  FROM rec_rows WHERE _rn = 1
)"""

PAGE_FILLS_CTE = f"""
page_items AS (
  SELECT account_id, timezone('UTC', window_start) AS window_start, page, page_size,
         unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos
  FROM fill_pages
), page_rows AS (
  SELECT account_id, window_start, page, pos,
         -((page - 1) * page_size + pos)::BIGINT AS seq, {_fields('item.')}
  FROM page_items
), pag AS (
  SELECT account_id, trade_id, window_start, seq, order_id, created_at, symbol, side,
         order_type, liquidity, price, size, funds, fee, fee_currency
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id, trade_id
                                     ORDER BY window_start, page, pos) AS _rn FROM page_rows)
  WHERE _rn = 1
)"""

TYPED_FILLS_CTE = f"""{RECORD_FILLS_CTE},{PAGE_FILLS_CTE},
fills AS (
  SELECT account_id, trade_id, seq, order_id, created_at, symbol, side, order_type, liquidity,
         price, size, funds, fee, fee_currency FROM rec
  UNION ALL
  SELECT account_id, trade_id, seq, order_id, created_at, symbol, side, order_type, liquidity,
         price, size, funds, fee, fee_currency FROM pag
  WHERE NOT EXISTS (SELECT 1 FROM rec WHERE rec.account_id = pag.account_id
                                        AND rec.trade_id = pag.trade_id)
)"""

BALANCES_CTE = f"""
wallets AS (
  SELECT account_id, snapshot_at, wallet_id, currency, wallet_type, balance, available, holds
  FROM (SELECT account_id, timezone('UTC', snapshot_at) AS snapshot_at, id AS wallet_id,
               currency, type AS wallet_type, {_num('balance')} AS balance,
               {_num('available')} AS available, {_num('holds')} AS holds,
               row_number() OVER (PARTITION BY snapshot_at, id) AS _rn
        FROM wallet_snapshots)
  WHERE _rn = 1
), totals AS (
  SELECT account_id, snapshot_at, currency, coalesce(sum(balance), 0.0) AS balance,
         count(*) AS wallets
  FROM wallets GROUP BY ALL
), bal AS (
  SELECT account_id, currency, balance FROM totals WHERE snapshot_at = {AS_OF}
)"""

PRICES_CTE = f"""
entries AS (
  SELECT timezone('UTC', snapshot_at) AS snapshot_at, timezone('UTC', landed_at) AS landed_at,
         unnest(map_keys(prices)) AS currency, unnest(map_values(prices)) AS _text
  FROM price_ticks
), price_rows AS (
  SELECT snapshot_at, currency, {_num('_text')} AS usd_price, landed_at FROM entries
), px AS (
  SELECT currency, arg_max(usd_price, snapshot_at) AS usd_price, max(snapshot_at) AS priced_at
  FROM price_rows WHERE snapshot_at <= {AS_OF} AND usd_price IS NOT NULL GROUP BY currency
)"""

ORDER = "ORDER BY t_ms, seq, trade_id"

PRICED_CTE = f"""
f0 AS (
  SELECT *, string_split(symbol, '-') AS _parts, epoch_ms(created_at) AS t_ms
  FROM fills WHERE created_at < {AS_OF}
), f1 AS (
  SELECT * EXCLUDE (_parts), _parts[1] AS coin,
         CASE WHEN len(_parts) = 2 THEN _parts[2] END AS quote,
         CASE WHEN side = 'buy' THEN size ELSE -size END AS qty
  FROM f0
), f2 AS (
  SELECT *, CASE WHEN quote IS NOT NULL AND quote NOT IN ('USDT', 'USDC') THEN quote
                 ELSE coin END AS _rate_key,
         CASE WHEN quote = 'USDT' THEN price END AS _obs
  FROM f1
), f3 AS (
  SELECT *,
    CASE WHEN quote IS NOT NULL AND quote NOT IN ('USDT', 'USDC') THEN
      last_value(_obs IGNORE NULLS) OVER (PARTITION BY account_id, _rate_key {ORDER}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS prev_rate,
    CASE WHEN quote IS NOT NULL AND quote NOT IN ('USDT', 'USDC') THEN
      first_value(_obs IGNORE NULLS) OVER (PARTITION BY account_id, _rate_key {ORDER}
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) END AS next_rate
  FROM f2
), f4 AS (
  SELECT *, CASE WHEN quote IN ('USDT', 'USDC') THEN price
                 WHEN quote IS NOT NULL THEN
                   price * CASE WHEN side = 'buy' THEN prev_rate ELSE next_rate END
            END AS price_usd
  FROM f3
)"""


def _cut_cte(src: str) -> str:
    """Positions, trades, valuation and report order over the priced fills ``src``."""
    return f"""
f5 AS (
  SELECT f4.*, -qty * price_usd AS cash_flow,
    CASE WHEN qty IS NOT NULL THEN sum(qty) OVER (PARTITION BY f4.account_id, coin {ORDER}
      ROWS UNBOUNDED PRECEDING) END AS running_qty,
    sum(qty) OVER (PARTITION BY f4.account_id, coin) AS final_qty,
    bal.balance
  FROM {src} AS f4 LEFT JOIN bal ON bal.account_id = f4.account_id AND bal.currency = f4.coin
), f6 AS (
  SELECT *, running_qty + (balance - final_qty) AS position FROM f5
), f7 AS (
  SELECT *, coalesce(abs(position * price_usd) < 1.0, false) AS is_close FROM f6
), f8 AS (
  SELECT *, coalesce(lag(is_close) OVER (PARTITION BY account_id, coin {ORDER}), true) AS is_open
  FROM f7
), f9 AS (
  SELECT *, sum(is_open::INT) OVER (PARTITION BY account_id, coin {ORDER}
                                    ROWS UNBOUNDED PRECEDING)::BIGINT AS trade_no
  FROM f8
), detail AS (
  SELECT *,
    CASE WHEN cash_flow IS NOT NULL THEN sum(cash_flow) OVER (
      PARTITION BY account_id, coin, trade_no {ORDER} ROWS UNBOUNDED PRECEDING) END AS trade_cash,
    CASE WHEN qty IS NOT NULL THEN sum(qty) OVER (
      PARTITION BY account_id, coin, trade_no {ORDER} ROWS UNBOUNDED PRECEDING) END AS trade_qty,
    greatest(coalesce(lead(t_ms) OVER (PARTITION BY account_id, coin, trade_no {ORDER}) - t_ms,
                      0), 1)::BIGINT AS hold_ms
  FROM f9
), quotes AS (
  SELECT DISTINCT account_id, quote FROM f1 WHERE quote IS NOT NULL
), summary AS (
  SELECT account_id, coin, trade_no,
         coalesce(sum(-trade_cash * hold_ms), 0) / sum(hold_ms) AS investment,
         coalesce(sum(cash_flow), 0) AS net_cash,
         min(created_at) AS open_time,
         first(seq {ORDER}) AS open_seq,
         CASE WHEN bool_or(is_close) THEN max(created_at) END AS close_time,
         count(*) AS fills,
         count(*) FILTER (WHERE cash_flow IS NULL) AS unpriced_fills
  FROM detail GROUP BY account_id, coin, trade_no
), kept AS (
  SELECT * FROM summary s
  WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.account_id = s.account_id
                                              AND q.quote = s.coin)
), holdings AS (
  SELECT c.account_id, c.coin, px.usd_price, bal.balance, px.usd_price * bal.balance AS current_value
  FROM (SELECT DISTINCT account_id, coin FROM kept WHERE close_time IS NULL) c
  LEFT JOIN px ON px.currency = c.coin
  LEFT JOIN bal ON bal.account_id = c.account_id AND bal.currency = c.coin
), marked AS (
  SELECT k.*, CASE WHEN k.close_time IS NULL THEN k.net_cash + h.current_value
                   ELSE k.net_cash END AS pnl
  FROM kept k LEFT JOIN holdings h ON h.account_id = k.account_id AND h.coin = k.coin
), ledger AS (
  SELECT account_id, coin, trade_no, open_time, open_seq, close_time, investment, pnl, fills,
         unpriced_fills,
         row_number() OVER (PARTITION BY account_id ORDER BY close_time ASC NULLS LAST,
                            open_time, coin, open_seq) AS report_no
  FROM marked
)"""


DETAIL_CTE = PRICED_CTE + "," + _cut_cte("f4")


ALL_CTES = f"WITH {TYPED_FILLS_CTE},{BALANCES_CTE},{PRICES_CTE},{DETAIL_CTE}\n"

FILL_INGEST_SQL = f"WITH {RECORD_FILLS_CTE}\nSELECT * FROM rec"
FILL_PAGE_INGEST_SQL = f"WITH {PAGE_FILLS_CTE}\nSELECT * FROM pag"
WALLET_INGEST_SQL = f"WITH {BALANCES_CTE}\nSELECT * FROM wallets"
TOTAL_BALANCES_SQL = f"WITH {BALANCES_CTE}\nSELECT * FROM totals"
PRICE_INGEST_SQL = (f"WITH {PRICES_CTE}\nSELECT snapshot_at, currency, "
                    "arg_min(usd_price, landed_at) AS usd_price, min(landed_at) AS landed_at "
                    "FROM price_rows GROUP BY snapshot_at, currency")
PRICE_ASOF_SQL = f"WITH {PRICES_CTE}\nSELECT * FROM px"
SPLIT_SYMBOL_SQL = (f"WITH {TYPED_FILLS_CTE}\nSELECT account_id, trade_id, symbol, "
                    "string_split(symbol, '-')[1] AS coin, CASE WHEN len(string_split(symbol, '-'))"
                    " = 2 THEN string_split(symbol, '-')[2] END AS quote FROM fills")
SIGNED_QUANTITY_SQL = (f"WITH {TYPED_FILLS_CTE}\nSELECT account_id, trade_id, side, size, "
                       "CASE WHEN side = 'buy' THEN size ELSE -size END AS qty FROM fills")
RUNNING_QUANTITY_SQL = (ALL_CTES + "SELECT account_id, trade_id, coin, created_at, seq, qty, "
                        "running_qty FROM detail")
FINAL_QUANTITY_SQL = (ALL_CTES + "SELECT account_id, coin, sum(qty) AS final_qty, count(*) AS fills "
                      "FROM f1 GROUP BY account_id, coin")
POSITION_RECONCILIATION_SQL = (ALL_CTES + """SELECT coalesce(f.account_id, b.account_id) AS account_id,
    coalesce(f.coin, b.currency) AS coin, final_qty AS fill_qty, balance, balance - final_qty AS "offset",
    f.account_id IS NOT NULL AS has_fills, b.account_id IS NOT NULL AS has_wallet
FROM (SELECT account_id, coin, sum(qty) AS final_qty FROM f1 GROUP BY account_id, coin) f
FULL JOIN bal b ON f.account_id = b.account_id AND f.coin = b.currency""")
ANCHOR_POSITIONS_SQL = (ALL_CTES + "SELECT account_id, trade_id, coin, running_qty, balance, position "
                        "FROM detail")
QUOTE_CURRENCIES_SQL = ALL_CTES + "SELECT * FROM quotes"
INTERMEDIARIES_SQL = (ALL_CTES + "SELECT account_id, quote AS currency FROM quotes "
                      "WHERE quote NOT IN ('USDT', 'USDC')")
PREVIOUS_RATE_SQL = (ALL_CTES + "SELECT account_id, trade_id, quote, prev_rate FROM f3 "
                     "WHERE quote IS NOT NULL AND quote NOT IN ('USDT', 'USDC')")
NEXT_RATE_SQL = (ALL_CTES + "SELECT account_id, trade_id, quote, next_rate FROM f3 "
                 "WHERE quote IS NOT NULL AND quote NOT IN ('USDT', 'USDC')")
PRICE_IN_USD_SQL = ALL_CTES + "SELECT account_id, trade_id, quote, side, price, price_usd FROM f4"
CASH_FLOW_SQL = ALL_CTES + "SELECT account_id, trade_id, qty, price_usd, cash_flow FROM detail"
UNPRICED_FILLS_SQL = (ALL_CTES + "SELECT account_id, coin, CASE WHEN size IS NULL THEN 'size' "
                      "WHEN price IS NULL THEN 'price' WHEN quote IS NULL THEN 'symbol' "
                      "ELSE 'rate' END AS cause, count(*) AS fills FROM detail "
                      "WHERE cash_flow IS NULL GROUP BY ALL")
FLAG_CLOSES_SQL = ALL_CTES + "SELECT account_id, trade_id, position, price_usd, is_close FROM detail"
FLAG_OPENS_SQL = ALL_CTES + "SELECT account_id, trade_id, coin, is_close, is_open FROM detail"
NUMBER_TRADES_SQL = ALL_CTES + "SELECT account_id, trade_id, coin, trade_no FROM detail"
TRADE_RUNNING_TOTALS_SQL = (ALL_CTES + "SELECT account_id, trade_id, coin, trade_no, trade_cash, "
                            "trade_qty FROM detail")
HOLDING_TIME_SQL = ALL_CTES + "SELECT account_id, trade_id, trade_no, hold_ms FROM detail"
TRADE_NET_CASH_SQL = ALL_CTES + "SELECT account_id, coin, trade_no, net_cash FROM summary"
TIME_WEIGHTED_INVESTMENT_SQL = ALL_CTES + "SELECT account_id, coin, trade_no, investment FROM summary"
TRADE_TIMES_SQL = (ALL_CTES + "SELECT account_id, coin, trade_no, open_time, open_seq, close_time "
                   "FROM summary")
SUMMARIZE_TRADES_SQL = (ALL_CTES + "SELECT account_id, coin, trade_no, investment, net_cash, open_time,"
                        " open_seq, close_time, fills, unpriced_fills FROM summary")
DROP_QUOTE_COINS_SQL = (ALL_CTES + "SELECT account_id, coin, trade_no, investment, net_cash, "
                        "open_time, open_seq, close_time, fills, unpriced_fills FROM kept")
VALUE_HOLDINGS_SQL = ALL_CTES + "SELECT * FROM holdings"
MARK_TO_MARKET_SQL = ALL_CTES + "SELECT account_id, coin, trade_no, close_time, net_cash, pnl FROM marked"
TRADE_LEDGER_SQL = ALL_CTES + "SELECT * FROM ledger"
OPEN_TRADES_SQL = (ALL_CTES + "SELECT account_id, coin, trade_no, open_time, open_seq, investment, pnl,"
                   " unpriced_fills FROM ledger WHERE close_time IS NULL")
SORT_TRADES_SQL = (ALL_CTES + "SELECT account_id, coin, trade_no, close_time, open_time, open_seq, "
                   "report_no FROM ledger")
TRADE_FILL_DETAIL_SQL = (ALL_CTES + "SELECT d.account_id, d.trade_id, d.coin, d.quote, d.trade_no, "
                         "d.created_at, d.seq, d.qty, d.position, d.price_usd, d.cash_flow, "
                         "d.is_close, d.is_open, d.hold_ms FROM detail d JOIN ledger l "
                         "ON l.account_id = d.account_id AND l.coin = d.coin "
                         "AND l.trade_no = d.trade_no")
LEDGER_TOTALS_SQL = (ALL_CTES + """SELECT account_id, count(*) AS trades,
  count(close_time) AS closed, count(*) FILTER (WHERE close_time IS NULL) AS open,
  coalesce(sum(pnl) FILTER (WHERE close_time IS NOT NULL), 0) AS realized_pnl,
  coalesce(sum(pnl) FILTER (WHERE close_time IS NULL), 0) AS unrealized_pnl,
  count(*) FILTER (WHERE close_time IS NULL AND pnl IS NULL) AS unvalued,
  coalesce(sum(investment) FILTER (WHERE close_time IS NULL), 0) AS open_investment
FROM ledger GROUP BY account_id""")
COIN_PNL_ROLLUP_SQL = (ALL_CTES + """SELECT coin, count(DISTINCT account_id) AS accounts,
  count(*) AS trades, count(close_time) AS closed,
  count(*) FILTER (WHERE close_time IS NOT NULL AND pnl > 0) AS wins,
  coalesce(sum(pnl) FILTER (WHERE close_time IS NOT NULL), 0) AS realized_pnl,
  coalesce(sum(pnl) FILTER (WHERE close_time IS NULL), 0) AS unrealized_pnl,
  coalesce(sum(investment), 0) AS invested
FROM ledger GROUP BY coin""")
DAILY_REALIZED_PNL_SQL = (ALL_CTES + """SELECT account_id, CAST(close_time AS DATE) AS close_date,
  count(*) AS trades, sum(pnl) AS pnl, sum(investment) AS investment
FROM ledger WHERE close_time IS NOT NULL GROUP BY ALL""")
OPEN_EXPOSURE_SQL = (ALL_CTES + """SELECT coin, count(*) AS accounts, count(current_value) AS valued,
  coalesce(sum(balance), 0) AS balance, max(usd_price) AS usd_price,
  coalesce(sum(current_value), 0) AS current_value
FROM holdings GROUP BY coin""")

_MONEY_TEXT = "replace({c}, '$', '')"


def _sheet_time(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{6}}') "
            f"THEN try_strptime({col}, '%m/%d/%Y %H:%M:%S.%f') "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} "
            f"[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


IMPORT_CTE = f"""
grid_rows AS (
  SELECT g.* FROM ledger_grid g
  JOIN (SELECT account_id, min(sheet_row) AS _template FROM ledger_grid GROUP BY account_id) t
    ON t.account_id = g.account_id AND g.sheet_row <> t._template
), imp AS (
  SELECT account_id, sheet_row, coin,
         {_num(_MONEY_TEXT.format(c='investment'))} AS investment,
         {_num(_MONEY_TEXT.format(c='pnl'))} AS pnl,
         {_sheet_time('open_time')} AS open_time, CAST(NULL AS BIGINT) AS open_seq,
         {_sheet_time('close_time')} AS close_time, return_pct, days_held, notes
  FROM grid_rows
), marks AS (
  SELECT account_id, max(close_time) AS latest_close,
         min(open_time) FILTER (WHERE close_time IS NULL) AS first_open,
         CASE WHEN max(close_time) IS NULL THEN min(open_time) FILTER (WHERE close_time IS NULL)
              WHEN min(open_time) FILTER (WHERE close_time IS NULL) IS NULL THEN max(close_time)
              ELSE least(max(close_time), min(open_time) FILTER (WHERE close_time IS NULL))
         END AS resume_at
  FROM imp GROUP BY account_id
)"""

LEDGER_IMPORT_SQL = f"WITH {IMPORT_CTE}\nSELECT * FROM imp"
RESUME_POINT_SQL = f"WITH {IMPORT_CTE}\nSELECT * FROM marks"

LEDGER_GRID_QUALITY_SQL = f"""WITH {IMPORT_CTE}
SELECT g.account_id, count(*) AS rows,
  count(*) FILTER (WHERE (g.investment <> '' AND i.investment IS NULL)
                      OR (g.pnl <> '' AND i.pnl IS NULL)) AS bad_money,
  count(*) FILTER (WHERE i.open_time IS NULL) AS bad_open,
  count(*) FILTER (WHERE g.close_time <> '' AND i.close_time IS NULL) AS bad_close,
  count(*) FILTER (WHERE i.close_time IS NULL) AS open
FROM grid_rows g JOIN imp i ON i.account_id = g.account_id AND i.sheet_row = g.sheet_row
GROUP BY g.account_id"""

HISTORY_START_SQL = f"""WITH {TYPED_FILLS_CTE},
weeks AS (
  SELECT account_id,
         floor((epoch_ms({AS_OF}) - epoch_ms(created_at) - 1) / 604800000)::BIGINT AS k,
         min(created_at) AS first_at
  FROM fills WHERE created_at < {AS_OF} GROUP BY ALL
), ranked AS (
  SELECT *, k = row_number() OVER (PARTITION BY account_id ORDER BY k) - 1 AS in_run FROM weeks
)
SELECT account_id, coalesce(min(first_at) FILTER (WHERE in_run), {AS_OF}) AS start,
       count(*) FILTER (WHERE in_run)::INT AS weeks
FROM ranked GROUP BY account_id"""

FILL_SCAN_SQL = f"""WITH {TYPED_FILLS_CTE},
weeks AS (
  SELECT account_id,
         floor((epoch_ms({AS_OF}) - epoch_ms(created_at) - 1) / 604800000)::BIGINT AS k,
         min(created_at) AS first_at
  FROM fills WHERE created_at < {AS_OF} GROUP BY ALL
), ranked AS (
  SELECT *, k = row_number() OVER (PARTITION BY account_id ORDER BY k) - 1 AS in_run FROM weeks
), starts AS (
  SELECT account_id, coalesce(min(first_at) FILTER (WHERE in_run), {AS_OF}) AS start
  FROM ranked GROUP BY account_id
)
SELECT f.account_id, f.trade_id, f.seq, f.created_at, f.symbol, f.side, f.price, f.size
FROM fills f JOIN starts s ON s.account_id = f.account_id
WHERE f.created_at >= s.start AND f.created_at < {AS_OF}"""

PRICE_FEED_QUALITY_SQL = f"""WITH {PRICES_CTE},
ingested AS (
  SELECT snapshot_at, currency, arg_min(usd_price, landed_at) AS usd_price
  FROM price_rows GROUP BY snapshot_at, currency
), feed AS (
  SELECT count(DISTINCT snapshot_at) AS snapshots, count(*) - count(DISTINCT snapshot_at) AS repeated
  FROM price_ticks
)
SELECT currency, feed.snapshots, count(*) AS listed, count(usd_price) AS readable,
       min(snapshot_at) FILTER (WHERE usd_price IS NOT NULL) AS first_priced,
       max(snapshot_at) FILTER (WHERE usd_price IS NOT NULL) AS last_priced, feed.repeated
FROM ingested, feed GROUP BY currency, feed.snapshots, feed.repeated"""

DUPLICATE_FILLS_SQL = """
SELECT account_id, tradeId AS trade_id, count(*) AS copies,
       timezone('UTC', min(landed_at)) AS first_landed,
       timezone('UTC', max(landed_at)) AS last_landed,
       count(DISTINCT fill_records) = 1 AS identical
FROM fill_records GROUP BY account_id, tradeId HAVING count(*) > 1"""

LATE_FILLS_CTE = f"""{RECORD_FILLS_CTE},
snaps AS (SELECT DISTINCT timezone('UTC', snapshot_at) AS snapshot_at FROM wallet_snapshots),
late AS (
  SELECT account_id, trade_id, created_at, landed_at, missed_at,
         epoch_ms(landed_at) - epoch_ms(created_at) AS delay_ms
  FROM (SELECT r.*, (SELECT min(snapshot_at) FROM snaps WHERE snapshot_at > r.created_at)
               AS missed_at FROM rec r)
  WHERE landed_at > missed_at
)"""

LATE_FILLS_SQL = f"WITH {LATE_FILLS_CTE}\nSELECT * FROM late"

FILL_QUALITY_REPORT_SQL = f"""WITH {LATE_FILLS_CTE},
raw AS (SELECT account_id, count(*) AS n FROM fill_records GROUP BY account_id),
per AS (
  SELECT account_id, count(*) AS fills,
    count(*) FILTER (WHERE coalesce(price <= 0, true)) AS bad_price,
    count(*) FILTER (WHERE coalesce(size <= 0, true)) AS bad_size,
    count(*) FILTER (WHERE NOT coalesce(side IN ('buy', 'sell'), false)) AS bad_side,
    count(*) FILTER (WHERE len(string_split(symbol, '-')) <> 2 OR symbol <> upper(symbol))
      AS bad_symbol
  FROM rec GROUP BY account_id
)
SELECT per.account_id, fills, bad_price, bad_size, bad_side, bad_symbol,
       raw.n - fills AS repeated, coalesce(l.late, 0) AS late
FROM per JOIN raw USING (account_id)
LEFT JOIN (SELECT account_id, count(*) AS late FROM late GROUP BY account_id) l USING (account_id)"""

_RECOMPUTED = ("account_id, coin, trade_no, open_time, open_seq, close_time, investment, pnl, "
               "unpriced_fills")
_LEDGER_ROW = ("account_id, coin, open_time, open_seq, close_time, investment, pnl, "
               "CAST(unpriced_fills AS BIGINT) AS unpriced_fills")
_IMPORT_ROW = ("account_id, coin, open_time, open_seq, close_time, investment, pnl, "
               "CAST(NULL AS BIGINT) AS unpriced_fills")

AFTER_WATERMARK_SQL = (f"WITH {TYPED_FILLS_CTE},{BALANCES_CTE},{PRICES_CTE},{DETAIL_CTE},"
                       f"{IMPORT_CTE}\n"
                       f"SELECT {', '.join('l.' + c.strip() for c in _RECOMPUTED.split(','))} "
                       "FROM ledger l LEFT JOIN marks m USING (account_id) "
                       "WHERE l.close_time IS NULL OR m.latest_close IS NULL "
                       "OR l.close_time > m.latest_close")

MERGE_LEDGER_SQL = (f"WITH {TYPED_FILLS_CTE},{BALANCES_CTE},{PRICES_CTE},{DETAIL_CTE},"
                    f"{IMPORT_CTE},\n"
                    "fresh AS (SELECT l.* FROM ledger l LEFT JOIN marks m USING (account_id) "
                    "WHERE l.close_time IS NULL OR m.latest_close IS NULL "
                    "OR l.close_time > m.latest_close)\n"
                    f"SELECT {_IMPORT_ROW}, notes, 'kept' AS origin FROM imp "
                    "WHERE account_id NOT IN (SELECT account_id FROM fresh) "
                    "OR close_time IS NOT NULL\n"
                    f"UNION ALL SELECT {_LEDGER_ROW}, CAST(NULL AS VARCHAR) AS notes, "
                    "'new' AS origin FROM fresh")

LEDGER_REFRESH_SQL = (f"WITH {TYPED_FILLS_CTE},{BALANCES_CTE},{PRICES_CTE},{PRICED_CTE},"
                      f"{IMPORT_CTE},\n"
                      "f4_window AS (SELECT f4.* FROM f4 LEFT JOIN marks m USING (account_id) "
                      "WHERE m.resume_at IS NULL OR f4.created_at >= m.resume_at),"
                      + _cut_cte("f4_window") + """,
refreshed AS (SELECT DISTINCT account_id FROM f4_window),
open_from AS (SELECT account_id, coin, min(open_time) AS open_from FROM imp
              WHERE close_time IS NULL AND open_time IS NOT NULL GROUP BY ALL),
fresh AS (
  SELECT l.* FROM ledger l LEFT JOIN marks m USING (account_id)
  LEFT JOIN open_from o ON o.account_id = l.account_id AND o.coin = l.coin
  WHERE l.close_time IS NULL OR m.latest_close IS NULL OR l.close_time > m.latest_close
     OR (o.open_from IS NOT NULL AND l.open_time >= o.open_from)
)
""" + f"SELECT {_IMPORT_ROW}, notes, 'kept' AS origin FROM imp "
                      "WHERE account_id NOT IN (SELECT account_id FROM refreshed) "
                      "OR close_time IS NOT NULL\n"
                      f"UNION ALL SELECT {_LEDGER_ROW}, CAST(NULL AS VARCHAR) AS notes, "
                      "'new' AS origin FROM fresh")

LEDGER_REBUILD_SQL = (f"WITH {TYPED_FILLS_CTE},{BALANCES_CTE},{PRICES_CTE},{DETAIL_CTE},"
                      f"{IMPORT_CTE}\n"
                      f"SELECT {_IMPORT_ROW}, notes, 'kept' AS origin FROM imp "
                      "WHERE account_id NOT IN (SELECT account_id FROM f1)\n"
                      f"UNION ALL SELECT {_LEDGER_ROW}, CAST(NULL AS VARCHAR) AS notes, "
                      "'new' AS origin FROM ledger")

# Every cell below the header row, as text; empty cells are NULL.
SHEET_RANGE_SQL = """
SELECT account_id, sheet_row, nullif(coin, '') AS coin, nullif(investment, '') AS investment, nullif(pnl, '') AS pnl,
       nullif(open_time, '') AS open_time, nullif(close_time, '') AS close_time, nullif(return_pct, '') AS return_pct,
       nullif(days_held, '') AS days_held, nullif(notes, '') AS notes
FROM ledger_grid
"""
