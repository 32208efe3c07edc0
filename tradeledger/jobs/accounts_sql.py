"""Plain SQL for the results of ``tradeledger.jobs.accounts``, to check the Spark jobs with DuckDB."""

from __future__ import annotations

from tradeledger.jobs.ledger_sql import ALL_CTES, AS_OF

_BASE = f"""{ALL_CTES.rstrip()},
rates AS (SELECT DISTINCT snapshot_at, currency, usd_price FROM price_rows WHERE usd_price IS NOT NULL),
charged AS (
  SELECT l.account_id, l.coin, l.trade_no, l.close_time, l.pnl,
         f.fee * CASE WHEN f.fee_currency IN ('USDT', 'USDC') THEN 1.0 ELSE r.usd_price END AS fee_usd
  FROM ledger l JOIN detail d USING (account_id, coin, trade_no)
  JOIN fills f ON f.account_id = d.account_id AND f.trade_id = d.trade_id
  ASOF LEFT JOIN rates r ON f.fee_currency = r.currency AND f.created_at >= r.snapshot_at
), fees AS (
  SELECT account_id, coin, trade_no, any_value(close_time) AS close_time, any_value(pnl) AS gross_pnl,
         count(*) AS fills, coalesce(sum(fee_usd), 0.0) AS fees_usd,
         count(*) - count(fee_usd) AS unknown_fees
  FROM charged GROUP BY 1, 2, 3
), spans AS (
  SELECT account_id, snapshot_at AS from_at,
         lead(snapshot_at) OVER (PARTITION BY account_id ORDER BY snapshot_at) AS to_at
  FROM (SELECT DISTINCT account_id, snapshot_at FROM wallets)
), cases AS (
  SELECT s.account_id, s.from_at, s.to_at, w.currency,
         coalesce(sum(w.balance) FILTER (w.snapshot_at = s.to_at), 0.0)
           - coalesce(sum(w.balance) FILTER (w.snapshot_at = s.from_at), 0.0) AS change,
         bool_or(w.balance IS NULL) AS bad
  FROM spans s JOIN wallets w ON w.account_id = s.account_id AND w.snapshot_at IN (s.from_at, s.to_at)
  WHERE s.to_at IS NOT NULL GROUP BY ALL
), moves AS (
  SELECT *, CASE WHEN side = 'buy' THEN -funds ELSE funds END AS paid,
         CASE WHEN side = 'buy' THEN size ELSE -size END AS amount,
         split_part(symbol, '-', 1) AS base, CASE WHEN len(string_split(symbol, '-')) = 2 THEN split_part(symbol, '-', 2) END AS quoted
  FROM fills
), explained AS (
  SELECT c.account_id, c.currency, c.to_at,
         sum(CASE WHEN base = currency THEN coalesce(amount, 0) ELSE 0 END
             + CASE WHEN quoted = currency THEN coalesce(paid, 0) ELSE 0 END
             - CASE WHEN fee_currency = currency THEN coalesce(fee, 0) ELSE 0 END) AS qty,
         count(*) FILTER ((base = currency AND amount IS NULL) OR (quoted = currency AND paid IS NULL)
                          OR (fee_currency = currency AND fee IS NULL)) AS unclear
  FROM cases c JOIN moves m ON m.account_id = c.account_id AND m.created_at >= c.from_at
    AND m.created_at < c.to_at AND (base = currency OR quoted = currency OR fee_currency = currency)
  GROUP BY ALL
), sized AS (
  SELECT c.account_id, c.currency, c.from_at, c.to_at, coalesce(e.unclear, 0) AS unclear_fills,
         CASE WHEN NOT c.bad THEN c.change - coalesce(e.qty, 0) END AS amount
  FROM cases c LEFT JOIN explained e USING (account_id, currency, to_at)
), transfers AS (
  SELECT s.account_id, s.currency, s.from_at, s.to_at, s.amount,
         s.amount * CASE WHEN s.currency IN ('USDT', 'USDC') THEN 1.0 ELSE r.usd_price END AS usd_value,
         s.unclear_fills, s.currency IN ('USDT', 'USDC') OR r.usd_price IS NOT NULL AS has_price
  FROM sized s ASOF LEFT JOIN rates r ON s.currency = r.currency AND s.to_at >= r.snapshot_at
), moved AS (
  SELECT * EXCLUDE (has_price) FROM transfers
  WHERE amount IS NULL OR CASE WHEN has_price THEN abs(usd_value) >= 1 ELSE abs(amount) > 0.000001 END
), worth AS (
  SELECT w.account_id, w.snapshot_at, w.balance,
         CASE WHEN w.currency IN ('USDT', 'USDC') THEN 1.0 ELSE r.usd_price END AS price
  FROM wallets w ASOF LEFT JOIN rates r ON w.currency = r.currency AND w.snapshot_at >= r.snapshot_at
), equity AS (
  SELECT account_id, snapshot_at, coalesce(sum(balance * price), 0.0) AS equity_usd,
         count(*) FILTER (balance IS NULL OR (balance <> 0 AND price IS NULL)) AS unvalued,
         bool_or(balance IS NULL) AS bad
  FROM worth GROUP BY ALL
)
"""
TRADE_FEES_SQL = _BASE + "SELECT account_id, coin, trade_no, fills, fees_usd, unknown_fees FROM fees"
FEE_ADJUSTED_PNL_SQL = _BASE + """SELECT account_id, coin, trade_no, close_time, gross_pnl, fees_usd,
  gross_pnl - fees_usd AS net_pnl, unknown_fees FROM fees"""
WALLET_TRANSFERS_SQL = _BASE + "SELECT * FROM moved"
ACCOUNT_PERFORMANCE_SQL = _BASE + """SELECT account_id, snapshot_at, equity_usd, unvalued, transfers_usd,
  CASE WHEN NOT bad AND NOT bad_before THEN round(equity_usd - before - transfers_usd, 2) END AS profit_usd
FROM (SELECT e.*, lag(equity_usd) OVER w AS before, lag(bad) OVER w AS bad_before,
             CASE WHEN lag(equity_usd) OVER w IS NOT NULL THEN coalesce(m.usd, 0.0) END AS transfers_usd
      FROM equity e LEFT JOIN (SELECT account_id, to_at, sum(usd_value) AS usd FROM moved GROUP BY ALL) m
        ON m.account_id = e.account_id AND m.to_at = e.snapshot_at
      WINDOW w AS (PARTITION BY e.account_id ORDER BY e.snapshot_at))"""

PROFIT_CURVE_SQL = f"""{ALL_CTES.rstrip()},
rates AS (SELECT DISTINCT snapshot_at, currency, usd_price FROM price_rows WHERE usd_price IS NOT NULL),
days AS (
  SELECT account_id, CAST(unnest(generate_series(date_trunc('day', min(open_time)), {AS_OF} - INTERVAL 1 MICROSECOND,
                                                 INTERVAL 1 DAY)) AS TIMESTAMP) AS d
  FROM ledger GROUP BY 1
), trade_days AS (
  SELECT l.account_id, d.d, d.d + INTERVAL 1 DAY AS e, l.coin, l.trade_no,
         coalesce(l.close_time < d.d + INTERVAL 1 DAY, false) AS closed
  FROM days d JOIN ledger l ON l.account_id = d.account_id AND l.open_time < d.d + INTERVAL 1 DAY
), cash AS (
  SELECT t.account_id, t.d, t.e, t.coin, t.closed,
         coalesce(sum(f.cash_flow) FILTER (f.trade_no = t.trade_no), 0.0) AS cash,
         arg_max(f.position, (f.t_ms, f.seq, f.trade_id)) FILTER (f.position IS NOT NULL) AS position
  FROM trade_days t JOIN detail f ON f.account_id = t.account_id AND f.coin = t.coin AND f.created_at < t.e
  GROUP BY t.account_id, t.d, t.e, t.coin, t.closed, t.trade_no
), valued AS (
  SELECT c.account_id, c.d, CASE WHEN c.closed THEN c.cash ELSE c.cash + c.position * r.usd_price END AS pnl
  FROM cash c ASOF LEFT JOIN rates r ON c.coin = r.currency AND c.e >= r.snapshot_at
), day_totals AS (
  SELECT account_id, CAST(d AS DATE) AS day, round(coalesce(sum(pnl), 0.0), 2) AS total_pnl,
         count(*) - count(pnl) AS unvalued
  FROM valued GROUP BY ALL
), peaks AS (SELECT *, greatest(0.0, max(total_pnl) OVER (PARTITION BY account_id ORDER BY day)) AS peak_pnl FROM day_totals)
SELECT *, peak_pnl - total_pnl AS drawdown FROM peaks"""
