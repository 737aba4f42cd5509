"""Reference SQL of the lake and status-log queries, for DuckDB over the
stored tables registered as views."""

LAKE_ROWS_SQL = "SELECT * FROM lake_transactions"

LATEST_STATUS_SQL = """
SELECT strftime(filed_date, '%Y-%m-%d') AS partition, rows, filings_attempted,
  unparseable_filings, skip_rate, written_at
FROM partition_status
ORDER BY filed_date DESC, written_at DESC LIMIT 1"""

MISSING_WEEKDAYS_SQL = """
SELECT CAST(d AS DATE) AS filed_date
FROM (SELECT unnest(generate_series(TIMESTAMP '2024-07-22', TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS d)
WHERE dayofweek(d) BETWEEN 1 AND 5
  AND CAST(d AS DATE) NOT IN (SELECT filed_date FROM partition_status WHERE filed_date IS NOT NULL)
ORDER BY filed_date"""

CALENDAR_SQL = """
WITH span AS (
  SELECT least(lo, hi) AS lo, greatest(lo, hi) AS hi FROM (
    SELECT (SELECT min(filed_date) FROM partition_status) AS lo,
           (SELECT max(filed_date) FROM index_segments) AS hi)),
days AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM span)
SELECT d AS filed_date, dayofweek(d) BETWEEN 1 AND 5 AS is_weekday,
  'https://www.sec.gov/Archives/edgar/daily-index/' || year(d) || '/QTR' || quarter(d)
    || '/form.' || strftime(d, '%Y%m%d') || '.idx' AS index_url
FROM days"""
