"""Reference SQL (DuckDB dialect) stating what each job returns, used by the tests to check the jobs.

Each statement runs over the input tables registered as views under their own names (``listings``,
``landed_files``, ``landed_bars``, ``stored_bars``, ``wide_downloads``).  They are written independently of
the Spark plans: window functions and sorts instead of struct minima, integers instead of decimals.
Exact rounding uses scaled integers: ``num / den`` rounded half away from zero is
``sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den)))``.
"""

from __future__ import annotations

LOAD_TIME = "TIMESTAMP '2025-01-01 00:00:00'"


def _rdiv(num: str, den: str) -> str:
    return f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"


_FILES = """files AS (
  SELECT *, row_number() OVER (ORDER BY modified_at, file_name, file_id) AS file_order FROM landed_files)"""

_NUM = "CASE WHEN NOT isnan({c}) THEN {c} END"

_CONFORMED = f"""conformed AS (
  SELECT b.*, f.file_order,
    CASE WHEN regexp_full_match(b.bar_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(b.bar_date, '%Y-%m-%d') AS DATE) END AS trade_date,
    TRY_CAST({_NUM.format(c='b.open')} AS DECIMAL(12,2)) AS open_cents,
    TRY_CAST({_NUM.format(c='b.high')} AS DECIMAL(12,2)) AS high_cents,
    TRY_CAST({_NUM.format(c='b.low')} AS DECIMAL(12,2)) AS low_cents,
    TRY_CAST({_NUM.format(c='b.close')} AS DECIMAL(12,2)) AS close_cents,
    TRY_CAST(round({_NUM.format(c='b.volume')}) AS BIGINT) AS volume_n,
    TRY_CAST({_NUM.format(c='b.dividends')} AS DECIMAL(10,4)) AS dividends_n,
    TRY_CAST({_NUM.format(c='b.stock_splits')} AS DECIMAL(10,4)) AS stock_splits_n,
    {LOAD_TIME} AS ingested_at
  FROM landed_bars b LEFT JOIN files f USING (file_id)),
checked AS (
  SELECT *,
    CASE
      WHEN file_order IS NULL THEN 'unknown_file'
      WHEN ticker IS NULL THEN 'null_ticker'
      WHEN length(ticker) > 20 THEN 'ticker_too_long'
      WHEN trade_date IS NULL THEN 'bad_date'
      WHEN {_NUM.format(c='open')} IS NULL OR {_NUM.format(c='high')} IS NULL
        OR {_NUM.format(c='low')} IS NULL OR {_NUM.format(c='close')} IS NULL THEN 'null_price'
      WHEN {_NUM.format(c='volume')} IS NULL THEN 'null_volume'
      WHEN open_cents IS NULL OR high_cents IS NULL OR low_cents IS NULL OR close_cents IS NULL THEN 'price_overflow'
      WHEN volume_n IS NULL THEN 'volume_overflow'
      WHEN ({_NUM.format(c='dividends')} IS NOT NULL AND dividends_n IS NULL)
        OR ({_NUM.format(c='stock_splits')} IS NOT NULL AND stock_splits_n IS NULL) THEN 'action_overflow'
    END AS reason
  FROM conformed),
valid AS (
  SELECT file_id, file_order, ticker, trade_date, open_cents, high_cents, low_cents, close_cents,
         volume_n AS volume, dividends_n AS dividends, stock_splits_n AS stock_splits, ingested_at
  FROM checked WHERE reason IS NULL)"""

_RAW = f"""first_write AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY file_order, close_cents, volume, open_cents, high_cents, low_cents,
               dividends NULLS FIRST, stock_splits NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1),
raw AS (
  SELECT ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume, dividends, stock_splits,
         ingested_at FROM stored_bars
  UNION ALL
  SELECT w.ticker, w.trade_date, w.open_cents, w.high_cents, w.low_cents, w.close_cents, w.volume, w.dividends,
         w.stock_splits, w.ingested_at
  FROM first_write w ANTI JOIN stored_bars s ON s.ticker = w.ticker AND s.trade_date = w.trade_date)"""

_DIM = """dim AS (
  SELECT ticker, company_name, sector FROM listings WHERE company_name IS NOT NULL AND sector IS NOT NULL)"""


def _company(source: str, name: str, per: str = "") -> str:
    """company_daily rows from raw bars in ``source``; ``per`` is an extra partition column list prefix."""
    part = f"{per}, " if per else ""
    c = "CAST(close_cents * 100 AS HUGEINT)"
    p = "CAST(prev_close * 100 AS HUGEINT)"
    ret_units = _rdiv(f"({c} - {p}) * 1000000", p)
    ma7 = _rdiv("sum7", "100 * n7")
    ma30 = _rdiv("sum30", "100 * n30")
    return f"""{name}_bars AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.*, d.company_name, d.sector, row_number() OVER (PARTITION BY {part}s.ticker, s.trade_date
      ORDER BY s.close_cents, s.volume, s.open_cents, s.high_cents, s.low_cents) AS rn
    FROM {source} s JOIN dim d ON d.ticker = s.ticker
    WHERE s.trade_date IS NOT NULL AND s.open_cents IS NOT NULL AND s.high_cents IS NOT NULL
      AND s.low_cents IS NOT NULL AND s.close_cents IS NOT NULL AND s.volume IS NOT NULL) WHERE rn = 1),
{name}_w AS (
  SELECT *,
    lag(close_cents) OVER w AS prev_close,
    sum(CAST(close_cents * 100 AS HUGEINT)) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sum7,
    count(*) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
    sum(CAST(close_cents * 100 AS HUGEINT)) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sum30,
    count(*) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM {name}_bars WINDOW w AS (PARTITION BY {part}ticker ORDER BY trade_date)),
{name} AS (
  SELECT {part}ticker, company_name, sector, trade_date,
    CAST(open_cents / 100 AS DECIMAL(12,2)) AS open_rands, CAST(high_cents / 100 AS DECIMAL(12,2)) AS high_rands,
    CAST(low_cents / 100 AS DECIMAL(12,2)) AS low_rands, CAST(close_cents / 100 AS DECIMAL(12,2)) AS close_rands,
    volume,
    CASE WHEN prev_close IS NOT NULL AND prev_close <> 0
         THEN CAST(CAST({ret_units} AS DECIMAL(18,0)) / 10000 AS DECIMAL(8,4)) END AS daily_return_pct,
    CAST(CAST({ma7} AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) AS ma_7_day,
    CAST(CAST({ma30} AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) AS ma_30_day
  FROM {name}_w)"""


def _sector(source: str, name: str) -> str:
    avg = _rdiv("s", "n")
    return f"""{name} AS (
  SELECT sector, trade_date,
    CASE WHEN n > 0 THEN CAST(CAST({avg} AS DECIMAL(18,0)) / 10000 AS DECIMAL(8,4)) END AS avg_daily_return_pct,
    CAST(v AS BIGINT) AS total_volume, CAST(c AS INTEGER) AS company_count
  FROM (SELECT sector, trade_date, sum(CAST(daily_return_pct * 10000 AS HUGEINT)) AS s,
               count(daily_return_pct) AS n, sum(volume) AS v, count(*) AS c
        FROM {source} GROUP BY sector, trade_date))"""


_REBUILT = f"WITH {_FILES},\n{_CONFORMED},\n{_RAW},\n{_DIM},\n{_company('raw', 'company_daily')}"
_REBUILT_SECTORS = f"{_REBUILT},\n{_sector('company_daily', 'sector_daily')}"

CONFORMED_LANDED_ROWS_SQL = f"""WITH {_FILES},
{_CONFORMED}
SELECT file_id, file_order, ticker, trade_date, open_cents, high_cents, low_cents, close_cents,
  volume_n AS volume, dividends_n AS dividends, stock_splits_n AS stock_splits, ingested_at, reason IS NULL AS valid
FROM checked"""

QUARANTINED_ROWS_SQL = f"""WITH {_FILES},
{_CONFORMED}
SELECT file_id, ticker, bar_date, open, high, low, close, volume, dividends, stock_splits, reason
FROM checked WHERE reason IS NOT NULL"""

CONTRACT_VIOLATIONS_SQL = f"""WITH v AS (
  SELECT file_id, ticker,
    CASE WHEN regexp_full_match(bar_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(bar_date, '%Y-%m-%d') AS DATE) END AS d,
    [{_NUM.format(c='open')}, {_NUM.format(c='high')}, {_NUM.format(c='low')}, {_NUM.format(c='close')}] AS prices,
    {_NUM.format(c='volume')} AS vol, {_NUM.format(c='dividends')} AS dv, {_NUM.format(c='stock_splits')} AS sp
  FROM landed_bars),
rules AS (
  SELECT file_id, 'null_ticker' AS rule FROM v WHERE ticker IS NULL
  UNION ALL SELECT file_id, 'ticker_too_long' FROM v WHERE length(ticker) > 20
  UNION ALL SELECT file_id, 'bad_date' FROM v WHERE d IS NULL
  UNION ALL SELECT file_id, 'null_price' FROM v WHERE list_count(prices) < 4
  UNION ALL SELECT file_id, 'null_volume' FROM v WHERE vol IS NULL
  UNION ALL SELECT file_id, 'price_overflow' FROM v
    WHERE len(list_filter(prices, lambda x: x IS NOT NULL AND TRY_CAST(x AS DECIMAL(12,2)) IS NULL)) > 0
  UNION ALL SELECT file_id, 'volume_overflow' FROM v WHERE vol IS NOT NULL AND TRY_CAST(round(vol) AS BIGINT) IS NULL
  UNION ALL SELECT file_id, 'action_overflow' FROM v
    WHERE (dv IS NOT NULL AND TRY_CAST(dv AS DECIMAL(10,4)) IS NULL)
       OR (sp IS NOT NULL AND TRY_CAST(sp AS DECIMAL(10,4)) IS NULL))
SELECT file_id, rule, count(*) AS violations FROM rules GROUP BY file_id, rule"""

SNAPSHOT_STAMPS_SQL = """SELECT file_id, file_name,
  CASE WHEN starts_with(file_name, 'prices_') AND ends_with(file_name, '.csv')
       THEN file_name[8:length(file_name) - 4] ELSE 'processed' END AS stamp,
  CASE WHEN starts_with(file_name, 'prices_') THEN 'raw' ELSE 'passthrough' END AS layer,
  'clean_prices_' || CASE WHEN starts_with(file_name, 'prices_') AND ends_with(file_name, '.csv')
       THEN file_name[8:length(file_name) - 4] ELSE 'processed' END || '.csv' AS clean_name
FROM landed_files"""

LATEST_SNAPSHOT_ROWS_SQL = """WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY watchlist
    ORDER BY modified_at DESC, file_name DESC, file_id DESC) AS rn FROM landed_files) WHERE rn = 1)
SELECT n.watchlist, b.file_id,
  CASE WHEN starts_with(n.file_name, 'prices_') AND ends_with(n.file_name, '.csv')
       THEN n.file_name[8:length(n.file_name) - 4] ELSE 'processed' END AS stamp,
  b.ticker, b.bar_date, b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits
FROM landed_bars b JOIN newest n USING (file_id)"""

COMPANY_DIMENSION_SQL = """SELECT ticker, company_name, sector, company_name IS NOT NULL AND sector IS NOT NULL AS usable
FROM listings"""

UNMAPPED_TICKERS_SQL = """SELECT ticker, count(*) AS rows, count(DISTINCT file_id) AS files
FROM landed_bars b
WHERE ticker IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.ticker = b.ticker AND l.company_name IS NOT NULL)
GROUP BY ticker"""

MISSING_TICKERS_SQL = """WITH sent AS (
  SELECT ticker, count(*) AS n, count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS closes
  FROM landed_bars GROUP BY ticker)
SELECT l.ticker, CASE WHEN s.n IS NULL THEN 'absent' ELSE 'no_close' END AS reason, coalesce(s.n, 0) AS landed_rows
FROM listings l LEFT JOIN sent s ON s.ticker = l.ticker
WHERE s.n IS NULL OR s.closes = 0"""

_MISSING = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in ("open", "high", "low", "close", "volume"))

INCOMPLETE_BARS_SQL = f"""SELECT b.file_id, count(*) AS mapped_rows, count(*) FILTER (WHERE {_MISSING}) AS incomplete_rows
FROM landed_bars b JOIN listings l ON l.ticker = b.ticker AND l.company_name IS NOT NULL AND l.sector IS NOT NULL
GROUP BY b.file_id HAVING count(*) FILTER (WHERE {_MISSING}) > 0"""

CLEANING_AUDIT_SQL = f"""WITH {_DIM},
tagged AS (
  SELECT b.*,
    CASE WHEN regexp_full_match(b.bar_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(b.bar_date, '%Y-%m-%d') AS DATE) END AS d,
    d2.ticker IS NOT NULL AS mapped
  FROM landed_bars b LEFT JOIN dim d2 ON d2.ticker = b.ticker),
classed AS (
  SELECT *, CASE WHEN NOT mapped THEN 'unmapped' WHEN d IS NULL THEN 'bad_date'
    WHEN {_MISSING} THEN 'incomplete' ELSE 'candidate' END AS k FROM tagged),
ranked AS (
  SELECT *, CASE WHEN k = 'candidate' THEN row_number() OVER (PARTITION BY file_id, ticker, d, k) END AS rn FROM classed)
SELECT file_id, count(*) AS total_rows,
  count(*) FILTER (WHERE k = 'unmapped') AS unmapped_rows,
  count(*) FILTER (WHERE k = 'bad_date') AS bad_date_rows,
  count(*) FILTER (WHERE k = 'incomplete') AS incomplete_rows,
  count(*) FILTER (WHERE rn > 1) AS repeat_rows,
  count(*) FILTER (WHERE rn = 1) AS kept_rows
FROM ranked GROUP BY file_id"""

SNAPSHOT_COVERAGE_SQL = """WITH b AS (
  SELECT *, CASE WHEN regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(bar_date, '%Y-%m-%d') AS DATE) END AS d FROM landed_bars),
per AS (
  SELECT file_id, count(*) AS rows, count(DISTINCT ticker) AS tickers, min(d) AS first_date, max(d) AS last_date,
    count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS null_closes
  FROM b GROUP BY file_id),
dist AS (
  SELECT file_id, count(*) AS distinct_rows FROM (
    SELECT DISTINCT file_id, ticker, bar_date, open, high, low, close, volume, dividends, stock_splits FROM landed_bars)
  GROUP BY file_id)
SELECT f.file_id, f.watchlist, f.run_date, coalesce(p.rows, 0) AS rows, coalesce(p.tickers, 0) AS tickers,
  p.first_date, p.last_date, coalesce(p.null_closes, 0) AS null_closes,
  coalesce(p.rows - d.distinct_rows, 0) AS repeated_lines,
  CAST(f.run_date - p.last_date AS INTEGER) AS lag_days
FROM landed_files f LEFT JOIN per p USING (file_id) LEFT JOIN dist d USING (file_id)"""

RAW_AFTER_FIRST_WRITES_SQL = f"""WITH {_FILES},
{_CONFORMED},
{_RAW}
SELECT * FROM raw"""

APPENDED_RAW_ROWS_SQL = f"""WITH {_FILES},
{_CONFORMED}
SELECT ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume, dividends, stock_splits, ingested_at
FROM stored_bars
UNION ALL
SELECT ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume, dividends, stock_splits, ingested_at
FROM valid"""

STORED_COMPANY_DAYS_SQL = f"""WITH {_DIM},
{_company('stored_bars', 'company_daily')}
SELECT * FROM company_daily"""

STORED_SECTOR_DAYS_SQL = f"""WITH {_DIM},
{_company('stored_bars', 'company_daily')},
{_sector('company_daily', 'sector_daily')}
SELECT * FROM sector_daily"""

STORED_DAILY_RETURNS_SQL = f"""WITH w AS (
  SELECT ticker, trade_date, close_cents, CAST(close_cents * 100 AS HUGEINT) AS c,
         CAST(lag(close_cents) OVER (PARTITION BY ticker ORDER BY trade_date) * 100 AS HUGEINT) AS p
  FROM stored_bars)
SELECT ticker, trade_date, close_cents,
  CASE WHEN p IS NOT NULL AND p <> 0
       THEN CAST(CAST({_rdiv('(c - p) * 1000000', 'p')} AS DECIMAL(18,0)) / 10000 AS DECIMAL(8,4)) END AS daily_return_pct
FROM w"""

STORED_MOVING_AVERAGES_SQL = f"""WITH w AS (
  SELECT ticker, trade_date,
    sum(CAST(close_cents * 100 AS HUGEINT)) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING) AS s7,
    count(*) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 6 PRECEDING) AS n7,
    sum(CAST(close_cents * 100 AS HUGEINT)) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING) AS s30,
    count(*) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 29 PRECEDING) AS n30
  FROM stored_bars)
SELECT ticker, trade_date,
  CAST(CAST({_rdiv('s7', '100 * n7')} AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) AS ma_7_day,
  CAST(CAST({_rdiv('s30', '100 * n30')} AS DECIMAL(18,0)) / 100 AS DECIMAL(12,2)) AS ma_30_day
FROM w"""

REBUILT_COMPANY_DAYS_SQL = f"""{_REBUILT}
SELECT * FROM company_daily"""

REBUILT_SECTOR_DAYS_SQL = f"""{_REBUILT_SECTORS}
SELECT * FROM sector_daily"""

SECTOR_PERFORMANCE_SQL = f"""{_REBUILT_SECTORS},
per AS (
  SELECT sector, sum(CAST(avg_daily_return_pct * 10000 AS HUGEINT)) AS s, count(avg_daily_return_pct) AS n
  FROM sector_daily
  WHERE trade_date >= (SELECT max(trade_date) FROM sector_daily) - INTERVAL 7 DAY
  GROUP BY sector)
SELECT sector,
  CASE WHEN n > 0 THEN CAST(CAST({_rdiv('s', 'n')} AS DECIMAL(18,0)) / 10000 AS DOUBLE) END AS avg_weekly_return_pct,
  CAST(rank() OVER (ORDER BY CASE WHEN n > 0 THEN s / n END DESC NULLS FIRST) AS BIGINT) AS performance_rank
FROM per ORDER BY performance_rank, sector"""

VOLUME_LEADERS_SQL = f"""{_REBUILT},
anchor AS (SELECT max(trade_date) AS a FROM company_daily),
stats AS (
  SELECT ticker, sum(volume) AS total, count(*) AS n FROM company_daily, anchor
  WHERE trade_date >= a - INTERVAL 30 DAY AND trade_date <= a GROUP BY ticker),
cand AS (
  SELECT c.trade_date, c.ticker, c.company_name, c.volume, s.total, s.n
  FROM company_daily c JOIN stats s USING (ticker), anchor
  WHERE c.trade_date = a AND CAST(c.volume AS HUGEINT) * s.n > s.total)
SELECT trade_date, ticker, company_name, volume AS current_volume,
  CAST({_rdiv('CAST(total AS HUGEINT)', 'n')} AS DOUBLE) AS avg_volume_30d,
  CAST({_rdiv('CAST(volume AS HUGEINT) * n * 100', 'total')} AS DOUBLE) / 100 AS volume_spike_multiplier
FROM cand ORDER BY volume_spike_multiplier DESC, ticker LIMIT 10"""

SECTOR_VOLATILITY_SQL = f"""{_REBUILT},
rng AS (SELECT * FROM company_daily WHERE trade_date >= (SELECT max(trade_date) FROM company_daily) - INTERVAL 30 DAY),
per AS (
  SELECT sector, stddev_samp(CAST(daily_return_pct AS DOUBLE)) AS vol, count(DISTINCT ticker) AS asset_count
  FROM rng GROUP BY sector)
SELECT sector, round(vol, 4) AS return_volatility_stddev, CAST(asset_count AS BIGINT) AS asset_count,
  CAST(rank() OVER (ORDER BY vol DESC NULLS FIRST) AS BIGINT) AS volatility_rank
FROM per ORDER BY volatility_rank, sector"""

COMPANY_TREND_SQL = f"""{_REBUILT}
SELECT trade_date, ticker, company_name, CAST(close_rands AS DOUBLE) AS close_rands, CAST(ma_7_day AS DOUBLE) AS ma_7_day,
  CAST(ma_30_day AS DOUBLE) AS ma_30_day, CAST(daily_return_pct AS DOUBLE) AS daily_return_pct, volume
FROM company_daily
WHERE ticker = 'CWZJ.XJ' AND trade_date >= (SELECT max(trade_date) FROM company_daily) - INTERVAL 90 DAY
ORDER BY trade_date"""

VOLUME_SPIKES_BY_DAY_SQL = f"""{_REBUILT},
w AS (
  SELECT c.trade_date, c.ticker, c.company_name, c.volume,
    (SELECT sum(volume) FROM company_daily x WHERE x.ticker = c.ticker
       AND x.trade_date BETWEEN c.trade_date - INTERVAL 30 DAY AND c.trade_date) AS total,
    (SELECT count(*) FROM company_daily x WHERE x.ticker = c.ticker
       AND x.trade_date BETWEEN c.trade_date - INTERVAL 30 DAY AND c.trade_date) AS n
  FROM company_daily c),
spikes AS (
  SELECT trade_date, ticker, company_name, volume AS current_volume,
    CAST({_rdiv('CAST(total AS HUGEINT)', 'n')} AS DOUBLE) AS avg_volume_30d,
    CAST({_rdiv('CAST(volume AS HUGEINT) * n * 100', 'total')} AS DOUBLE) / 100 AS volume_spike_multiplier
  FROM w WHERE CAST(volume AS HUGEINT) * n > total)
SELECT *, CAST(rank() OVER (PARTITION BY trade_date ORDER BY volume_spike_multiplier DESC) AS BIGINT) AS volume_rank
FROM spikes"""

SECTOR_PERFORMANCE_HISTORY_SQL = f"""{_REBUILT_SECTORS},
dates AS (SELECT DISTINCT trade_date AS as_of_date FROM sector_daily),
per AS (
  SELECT d.as_of_date, s.sector, sum(CAST(s.avg_daily_return_pct * 10000 AS HUGEINT)) AS s,
         count(s.avg_daily_return_pct) AS n
  FROM dates d JOIN sector_daily s ON s.trade_date BETWEEN d.as_of_date - INTERVAL 7 DAY AND d.as_of_date
  GROUP BY d.as_of_date, s.sector)
SELECT as_of_date, sector,
  CASE WHEN n > 0 THEN CAST(CAST({_rdiv('s', 'n')} AS DECIMAL(18,0)) / 10000 AS DOUBLE) END AS avg_weekly_return_pct,
  CAST(rank() OVER (PARTITION BY as_of_date ORDER BY CASE WHEN n > 0 THEN s / n END DESC NULLS FIRST) AS BIGINT)
    AS performance_rank
FROM per"""

SECTOR_VOLATILITY_HISTORY_SQL = f"""{_REBUILT},
dates AS (SELECT DISTINCT trade_date AS as_of_date FROM company_daily),
per AS (
  SELECT d.as_of_date, c.sector, stddev_samp(CAST(c.daily_return_pct AS DOUBLE)) AS vol,
         count(DISTINCT c.ticker) AS asset_count
  FROM dates d JOIN company_daily c ON c.trade_date BETWEEN d.as_of_date - INTERVAL 30 DAY AND d.as_of_date
  GROUP BY d.as_of_date, c.sector)
SELECT as_of_date, sector, round(vol, 4) AS return_volatility_stddev, CAST(asset_count AS BIGINT) AS asset_count,
  CAST(rank() OVER (PARTITION BY as_of_date ORDER BY vol DESC NULLS FIRST) AS BIGINT) AS volatility_rank
FROM per"""

BAR_REVISIONS_SQL = f"""WITH {_FILES},
{_CONFORMED},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_order, close_cents, volume) AS first_rn,
            row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_order DESC, close_cents, volume) AS last_rn
  FROM valid),
versions AS (
  SELECT ticker, trade_date, count(*) AS versions FROM (
    SELECT DISTINCT ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume, dividends, stock_splits
    FROM valid) GROUP BY ticker, trade_date)
SELECT r.ticker, r.trade_date,
  (SELECT count(DISTINCT file_id) FROM valid x WHERE x.ticker = r.ticker AND x.trade_date = r.trade_date) AS files,
  v.versions,
  max(CASE WHEN first_rn = 1 THEN close_cents END) AS first_close,
  max(CASE WHEN last_rn = 1 THEN close_cents END) AS last_close,
  max(CASE WHEN first_rn = 1 THEN volume END) AS first_volume,
  max(CASE WHEN last_rn = 1 THEN volume END) AS last_volume
FROM ranked r JOIN versions v USING (ticker, trade_date)
WHERE v.versions >= 2
GROUP BY r.ticker, r.trade_date, v.versions"""

LATEST_VALUES_PER_BAR_SQL = f"""WITH {_FILES},
{_CONFORMED}
SELECT ticker, trade_date, file_id, open_cents, high_cents, low_cents, close_cents, volume, dividends, stock_splits
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
        ORDER BY file_order DESC, close_cents, volume, open_cents, high_cents, low_cents,
                 dividends NULLS FIRST, stock_splits NULLS FIRST) AS rn FROM valid)
WHERE rn = 1"""

STALE_STORED_BARS_SQL = f"""WITH {_FILES},
{_CONFORMED},
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY file_order DESC, close_cents, volume) AS rn FROM valid) WHERE rn = 1)
SELECT s.ticker, s.trade_date, s.close_cents AS stored_close, l.close_cents AS latest_close,
       s.volume AS stored_volume, l.volume AS latest_volume
FROM stored_bars s JOIN latest l ON l.ticker = s.ticker AND l.trade_date = s.trade_date
WHERE s.open_cents IS DISTINCT FROM l.open_cents OR s.high_cents IS DISTINCT FROM l.high_cents
   OR s.low_cents IS DISTINCT FROM l.low_cents OR s.close_cents IS DISTINCT FROM l.close_cents
   OR s.volume IS DISTINCT FROM l.volume"""

ARRIVAL_LAG_SQL = f"""WITH {_FILES},
{_CONFORMED},
firsts AS (
  SELECT * FROM (SELECT ticker, trade_date, file_id, file_order,
      row_number() OVER (PARTITION BY ticker, trade_date ORDER BY file_order) AS rn FROM valid) WHERE rn = 1)
SELECT f.ticker, f.trade_date, f.file_id AS first_file_id, l.modified_at AS first_seen,
  CAST(CAST(l.modified_at AS DATE) - f.trade_date AS INTEGER) AS lag_days
FROM firsts f JOIN landed_files l USING (file_id)"""

TICKER_GAPS_SQL = f"""WITH {_FILES},
{_CONFORMED},
{_RAW},
cal AS (SELECT DISTINCT trade_date FROM raw),
spans AS (SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS bars
          FROM raw GROUP BY ticker)
SELECT s.ticker, s.first_date, s.last_date, s.bars,
  (SELECT count(*) FROM cal c WHERE c.trade_date > s.first_date AND c.trade_date < s.last_date
     AND NOT EXISTS (SELECT 1 FROM raw r WHERE r.ticker = s.ticker AND r.trade_date = c.trade_date)) AS missing_days
FROM spans s"""

CORPORATE_ACTIONS_SQL = f"""WITH {_FILES},
{_CONFORMED},
{_RAW}
SELECT ticker, trade_date, close_cents, dividends, stock_splits FROM raw
WHERE (dividends IS NOT NULL AND dividends <> 0) OR (stock_splits IS NOT NULL AND stock_splits <> 0)"""

_CLEAN_FILES = f"""{_FILES},
{_CONFORMED},
{_DIM},
typed AS (
  SELECT file_id, ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume_n AS volume
  FROM checked WHERE file_order IS NOT NULL),
{_company('typed', 'clean', per='file_id')}"""

REPLAYED_COMPANY_DAYS_SQL = f"""WITH {_CLEAN_FILES}
SELECT * EXCLUDE (file_id, file_order, rn) FROM (
  SELECT c.*, f.file_order, row_number() OVER (PARTITION BY c.ticker, c.trade_date ORDER BY f.file_order) AS rn
  FROM clean c JOIN files f USING (file_id)) WHERE rn = 1"""

REPLAYED_SECTOR_DAYS_SQL = f"""WITH {_CLEAN_FILES},
replayed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, f.file_order, row_number() OVER (PARTITION BY c.ticker, c.trade_date ORDER BY f.file_order) AS rn
    FROM clean c JOIN files f USING (file_id)) WHERE rn = 1),
firsts AS (
  SELECT *, min(file_order) OVER (PARTITION BY sector, trade_date) AS first_order FROM replayed),
stored AS (SELECT * FROM firsts WHERE file_order = first_order),
{_sector('stored', 'sector_daily')}
SELECT * FROM sector_daily"""

NEWEST_CLEAN_ROWS_SQL = f"""WITH {_CLEAN_FILES},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY watchlist
    ORDER BY modified_at DESC, file_name DESC, file_id DESC) AS rn FROM landed_files) WHERE rn = 1)
SELECT n.watchlist, c.file_id,
  CASE WHEN starts_with(n.file_name, 'prices_') AND ends_with(n.file_name, '.csv')
       THEN n.file_name[8:length(n.file_name) - 4] ELSE 'processed' END AS stamp,
  c.* EXCLUDE (file_id)
FROM clean c JOIN newest n USING (file_id)"""

LOADED_COMPANY_DAYS_SQL = f"""WITH {_CLEAN_FILES},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY watchlist
    ORDER BY modified_at DESC, file_name DESC, file_id DESC) AS rn FROM landed_files) WHERE rn = 1)
SELECT * EXCLUDE (file_id, file_order, rn) FROM (
  SELECT c.*, f.file_order, row_number() OVER (PARTITION BY c.ticker, c.trade_date ORDER BY f.file_order) AS rn
  FROM clean c JOIN files f USING (file_id) WHERE c.file_id IN (SELECT file_id FROM newest)) WHERE rn = 1"""

UNIVERSE_LOOKBACK_SQL = f"""WITH {_FILES},
{_CONFORMED},
rows AS (
  SELECT file_id, file_order, ticker, trade_date, open_cents, high_cents, low_cents, close_cents,
    volume_n AS volume, dividends_n AS dividends, stock_splits_n AS stock_splits, ingested_at, reason IS NULL AS valid
  FROM checked),
anchor AS (SELECT max(trade_date) AS a FROM rows WHERE valid)
SELECT r.* FROM rows r, anchor
WHERE r.trade_date BETWEEN CAST(a - INTERVAL 3 MONTH AS DATE) AND a
  AND r.ticker IN (SELECT ticker FROM listings)"""

REFRESH_DRIFT_SQL = f"""WITH {_FILES},
{_CONFORMED},
first_write AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY file_order, close_cents, volume, open_cents, high_cents, low_cents,
               dividends NULLS FIRST, stock_splits NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1),
{_DIM},
typed AS (
  SELECT file_id, ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume_n AS volume
  FROM checked WHERE file_order IS NOT NULL),
{_company('typed', 'clean', per='file_id')},
{_company('first_write', 'rebuilt')},
replayed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, f.file_order, row_number() OVER (PARTITION BY c.ticker, c.trade_date ORDER BY f.file_order) AS rn
    FROM clean c JOIN files f USING (file_id)) WHERE rn = 1)
SELECT coalesce(p.ticker, b.ticker) AS ticker, coalesce(p.trade_date, b.trade_date) AS trade_date,
  CASE WHEN p.ticker IS NOT NULL AND b.ticker IS NOT NULL THEN 'both'
       WHEN p.ticker IS NOT NULL THEN 'replay_only' ELSE 'rebuild_only' END AS side,
  p.daily_return_pct AS replay_return, b.daily_return_pct AS rebuild_return,
  p.ma_7_day AS replay_ma_7_day, b.ma_7_day AS rebuild_ma_7_day,
  p.ma_30_day AS replay_ma_30_day, b.ma_30_day AS rebuild_ma_30_day
FROM replayed p FULL OUTER JOIN rebuilt b ON p.ticker = b.ticker AND p.trade_date = b.trade_date
WHERE p.ticker IS NULL OR b.ticker IS NULL
   OR p.daily_return_pct IS DISTINCT FROM b.daily_return_pct
   OR p.ma_7_day IS DISTINCT FROM b.ma_7_day OR p.ma_30_day IS DISTINCT FROM b.ma_30_day"""

STALE_SECTOR_DAYS_SQL = f"""WITH {_FILES},
{_CONFORMED},
first_write AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
      ORDER BY file_order, close_cents, volume, open_cents, high_cents, low_cents,
               dividends NULLS FIRST, stock_splits NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1),
{_DIM},
typed AS (
  SELECT file_id, ticker, trade_date, open_cents, high_cents, low_cents, close_cents, volume_n AS volume
  FROM checked WHERE file_order IS NOT NULL),
{_company('typed', 'clean', per='file_id')},
{_company('first_write', 'rebuilt')},
replayed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT c.*, f.file_order, row_number() OVER (PARTITION BY c.ticker, c.trade_date ORDER BY f.file_order) AS rn
    FROM clean c JOIN files f USING (file_id)) WHERE rn = 1),
firsts AS (SELECT *, min(file_order) OVER (PARTITION BY sector, trade_date) AS first_order FROM replayed),
first_stored AS (SELECT * FROM firsts WHERE file_order = first_order),
{_sector('first_stored', 'replay_sectors')},
{_sector('rebuilt', 'rebuild_sectors')}
SELECT coalesce(p.sector, b.sector) AS sector, coalesce(p.trade_date, b.trade_date) AS trade_date,
  CASE WHEN p.sector IS NOT NULL AND b.sector IS NOT NULL THEN 'both'
       WHEN p.sector IS NOT NULL THEN 'replay_only' ELSE 'rebuild_only' END AS side,
  p.avg_daily_return_pct AS replay_avg_return, b.avg_daily_return_pct AS rebuild_avg_return,
  p.total_volume AS replay_total_volume, b.total_volume AS rebuild_total_volume,
  p.company_count AS replay_company_count, b.company_count AS rebuild_company_count
FROM replay_sectors p FULL OUTER JOIN rebuild_sectors b ON p.sector = b.sector AND p.trade_date = b.trade_date
WHERE p.sector IS NULL OR b.sector IS NULL
   OR p.avg_daily_return_pct IS DISTINCT FROM b.avg_daily_return_pct
   OR p.total_volume IS DISTINCT FROM b.total_volume OR p.company_count IS DISTINCT FROM b.company_count"""

WATCHLIST_FRESHNESS_SQL = """WITH per_file AS (
  SELECT file_id, count(*) AS rows,
    max(CASE WHEN regexp_full_match(bar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(bar_date, '%Y-%m-%d') AS DATE) END) AS last_date
  FROM landed_bars GROUP BY file_id),
market AS (SELECT max(last_date) AS m FROM per_file),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY watchlist) AS files,
    row_number() OVER (PARTITION BY watchlist ORDER BY modified_at DESC, file_name DESC, file_id DESC) AS rn
  FROM landed_files)
SELECT r.watchlist, r.files, r.file_id AS newest_file_id, r.run_date AS newest_run_date,
  r.modified_at AS newest_modified_at, coalesce(p.rows, 0) AS newest_rows, p.last_date AS newest_last_date,
  CAST(m - p.last_date AS INTEGER) AS days_behind
FROM ranked r LEFT JOIN per_file p USING (file_id), market
WHERE r.rn = 1"""
