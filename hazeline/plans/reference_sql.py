"""Reference SQL (DuckDB dialect) for the reports with an exact answer.

Each constant computes one report directly from the raw tables, registered as
views under their own names, with no code shared with the Spark operators.
The tests run both and compare; they are a second, independent statement of
what each report returns.  Times are UTC throughout.
"""

from __future__ import annotations

# Strict ISO-8601 UTC instant: date, 'T', seconds, optional fraction, Z or +00:00.
_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)\z"


def _parse(text: str) -> str:
    return (f"(CASE WHEN regexp_matches({text}, '{_ISO}') "
            f"THEN TRY_CAST(regexp_replace({text}, '((\\.\\d{{1,6}})\\d*)?(Z|\\+00:00)$', '\\2') AS TIMESTAMP) END)")


def _sensor_in(name: str) -> str:
    return f"nullif(regexp_extract({name}, 'sensor_(\\d+)_', 1), '')"


_FLAT = f"""
flat AS (
  SELECT coalesce(sensor_id, {_sensor_in('source_file')}, 'unknown') AS sensor_id,
         {_parse('period.datetimeTo.utc')} AS "datetime",
         parameter.name AS parameter, period.label AS period_label, value AS pm25,
         landed_at
  FROM readings)"""

_DOCS = f"""
docs AS (
  SELECT file_name, sensor_id, r FROM (
    SELECT file_name, sensor_id, unnest(results) AS r FROM envelopes
    UNION ALL
    SELECT file_name, NULL AS sensor_id, unnest(results) AS r FROM poll_pages)),
doc_rows AS (
  SELECT file_name,
         coalesce(sensor_id, {_sensor_in('file_name')}, 'unknown') AS sensor_id,
         {_parse('r.period.datetimeTo.utc')} AS "datetime",
         r.parameter.name AS parameter, r.period.label AS period_label, r.value AS pm25
  FROM docs)"""

_UNION = f"""{_FLAT},{_DOCS},
union_rows AS (
  SELECT sensor_id, "datetime", parameter, period_label, pm25 FROM flat
  UNION ALL
  SELECT sensor_id, "datetime", parameter, period_label, pm25 FROM doc_rows)"""

_VALID = "parameter = 'pm25' AND pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 > 0 AND \"datetime\" IS NOT NULL"

_CLEAN = f"""{_UNION},
clean AS (SELECT sensor_id, "datetime", pm25 FROM union_rows WHERE {_VALID})"""

_HOURLY = f"""{_CLEAN},
hourly AS (
  SELECT sensor_id, date_trunc('hour', "datetime") AS "datetime",
         CAST(hour(date_trunc('hour', "datetime")) AS INTEGER) AS hour,
         CAST(dayofweek(date_trunc('hour', "datetime")) + 1 AS INTEGER) AS day_of_week,
         CAST(month(date_trunc('hour', "datetime")) AS INTEGER) AS month,
         avg(pm25) AS pm25, count(pm25) AS n
  FROM clean GROUP BY sensor_id, date_trunc('hour', "datetime"))"""

_LAGS = ",\n".join(
    f"  lag(pm25, {k}) OVER (PARTITION BY sensor_id ORDER BY \"datetime\") AS lag_{k}" for k in range(1, 25))
_LAG_NAMES = ", ".join(f"lag_{k}" for k in range(1, 25))
_LAG_PRESENT = " AND ".join(f"lag_{k} IS NOT NULL AND NOT isnan(lag_{k})" for k in range(1, 25))

_LAGGED = f"""{_HOURLY},
lagged AS (
  SELECT sensor_id, "datetime", pm25, hour, day_of_week, month,
{_LAGS}
  FROM hourly)"""

_FEATURES = f"""{_LAGGED},
features AS (
  SELECT sensor_id, "datetime", pm25, hour, day_of_week, month, {_LAG_NAMES}
  FROM lagged WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND {_LAG_PRESENT})"""

_CUTOFF = f"""{_FEATURES},
ordered AS (SELECT "datetime", row_number() OVER (ORDER BY "datetime") - 1 AS pos,
                   count(*) OVER () AS n FROM features),
cut AS (SELECT "datetime" AS cutoff, n FROM ordered WHERE pos = floor(0.8 * n)),
split_rows AS (
  SELECT f.*, CASE WHEN f."datetime" < (SELECT cutoff FROM cut) THEN 'train' ELSE 'test' END AS split,
         (SELECT cutoff FROM cut) AS cutoff, (SELECT n FROM cut) AS total
  FROM features f WHERE EXISTS (SELECT 1 FROM cut))"""

NORMALIZE_FLAT_SQL = f"""WITH {_FLAT}
SELECT sensor_id, "datetime", parameter, period_label, pm25 FROM flat"""

NORMALIZE_ENVELOPE_SQL = f"""WITH {_DOCS.strip()}
SELECT file_name, sensor_id, "datetime", parameter, period_label, pm25 FROM doc_rows"""

EXPLODE_RESULTS_SQL = """
SELECT file_name, CAST(pos AS INTEGER) AS pos, r.value AS value, r.parameter.name AS parameter,
       r.period.label AS label, r.period.datetimeTo.utc AS utc
FROM (
  SELECT file_name, unnest(results) AS r, unnest(range(len(results))) AS pos FROM envelopes
  UNION ALL
  SELECT file_name, unnest(results) AS r, unnest(range(len(results))) AS pos FROM poll_pages)"""

UNION_SOURCES_SQL = f"""WITH {_UNION}
SELECT * FROM union_rows"""

CLEAN_READINGS_SQL = f"""WITH {_CLEAN}
SELECT * FROM clean"""

DEDUP_CLEAN_READINGS_SQL = f"""WITH {_UNION}
SELECT sensor_id, period_label, "datetime", max(pm25) AS pm25
FROM union_rows WHERE {_VALID}
GROUP BY sensor_id, period_label, "datetime\""""

FILE_NAME_FIELDS_SQL = f"""
WITH names AS (
  SELECT source_file AS file_name FROM readings
  UNION SELECT file_name FROM envelopes
  UNION SELECT file_name FROM poll_pages)
SELECT file_name,
       {_sensor_in('file_name')} AS sensor_id,
       nullif(regexp_extract(file_name, 'sensor_\\d+_([A-Za-z]+)', 1), '') AS interval,
       TRY_STRPTIME(nullif(regexp_extract(file_name, '(\\d{{8}}_\\d{{6}})', 1), ''), '%Y%m%d_%H%M%S') AS stamp,
       starts_with(file_name, 'pm25_') AS polled
FROM names"""

SELECT_RANGE_SQL = f"""WITH {_UNION},
req AS (
  SELECT request_id, sensor_id, parameter,
         CASE interval WHEN 'hourly' THEN '1hour' WHEN 'daily' THEN '1day' END AS label,
         datetime_from AT TIME ZONE 'UTC' AS t_from, datetime_to AT TIME ZONE 'UTC' AS t_to
  FROM fetch_requests)
SELECT q.request_id, u.sensor_id, u."datetime", u.parameter, u.period_label, u.pm25
FROM union_rows u JOIN req q
  ON u.sensor_id = q.sensor_id AND u.period_label = q.label
 AND (q.parameter IS NULL OR u.parameter = q.parameter)
 AND u."datetime" IS NOT NULL
 AND (q.t_from IS NULL OR u."datetime" >= q.t_from)
 AND (q.t_to IS NULL OR u."datetime" <= q.t_to)"""

HOURLY_MEAN_SQL = f"""WITH {_HOURLY}
SELECT sensor_id, "datetime", hour, day_of_week, month, pm25 FROM hourly"""

SEASONAL_PROFILE_SQL = f"""WITH {_CLEAN}
SELECT sensor_id, CAST(hour("datetime") AS INTEGER) AS hour,
       CAST(dayofweek("datetime") + 1 AS INTEGER) AS day_of_week,
       CAST(month("datetime") AS INTEGER) AS month, avg(pm25) AS pm25, count(pm25) AS n
FROM clean GROUP BY ALL"""

DAILY_MEAN_SQL = f"""WITH {_CLEAN}
SELECT CAST("datetime" AS DATE) AS date, avg(pm25) AS pm25_avg, count(pm25) AS n
FROM clean GROUP BY ALL"""

DAILY_TREND_SQL = f"""WITH {_CLEAN},
daily AS (SELECT CAST("datetime" AS DATE) AS date, avg(pm25) AS pm25_avg, count(pm25) AS n
          FROM clean GROUP BY ALL)
SELECT date, pm25_avg, n,
       avg(pm25_avg) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS pm25_avg_7d
FROM daily"""

WEEKDAY_STATS_SQL = f"""WITH {_CLEAN}
SELECT CAST(dayofweek("datetime") + 1 AS INTEGER) AS day_of_week, count(pm25) AS n,
       avg(pm25) AS pm25_avg, quantile_disc(pm25, 0.5) AS pm25_median,
       min(pm25) AS pm25_min, max(pm25) AS pm25_max
FROM clean GROUP BY ALL"""

WEEKLY_TREND_SQL = f"""WITH {_CLEAN}
SELECT CAST(year("datetime") AS INTEGER) AS year, CAST(weekofyear("datetime") AS INTEGER) AS week_of_year,
       avg(pm25) AS pm25_avg, count(pm25) AS n
FROM clean GROUP BY ALL"""

WEEKLY_TREND_ISO_SQL = f"""WITH {_CLEAN}
SELECT CAST(isoyear("datetime") AS INTEGER) AS year, CAST(weekofyear("datetime") AS INTEGER) AS week_of_year,
       avg(pm25) AS pm25_avg, count(pm25) AS n
FROM clean GROUP BY ALL"""

CALENDAR_PARTS_SQL = f"""WITH {_CLEAN}
SELECT sensor_id, "datetime", CAST(hour("datetime") AS INTEGER) AS hour,
       CAST(dayofweek("datetime") + 1 AS INTEGER) AS day_of_week,
       CAST(month("datetime") AS INTEGER) AS month, CAST(year("datetime") AS INTEGER) AS year,
       CAST(weekofyear("datetime") AS INTEGER) AS week_of_year,
       CAST(isoyear("datetime") AS INTEGER) AS iso_year, CAST("datetime" AS DATE) AS date
FROM clean"""

LAG_FEATURES_SQL = f"""WITH {_LAGGED}
SELECT * FROM lagged"""

FEATURE_TABLE_SQL = f"""WITH {_FEATURES}
SELECT * FROM features"""

ORDERED_PREVIEW_SQL = f"""WITH {_FEATURES}
SELECT * FROM features ORDER BY sensor_id, "datetime" LIMIT 5"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_FEATURES}
SELECT sensor_id, "datetime", pm25 AS label,
       [CAST(hour AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE), {_LAG_NAMES}] AS features
FROM features"""

SPLIT_CUTOFF_SQL = f"""WITH {_CUTOFF}
SELECT cutoff, total AS n, count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows
FROM split_rows GROUP BY cutoff, total"""

TIME_SPLIT_SQL = f"""WITH {_CUTOFF}
SELECT sensor_id, "datetime", split FROM split_rows"""

SPLIT_SUMMARY_SQL = f"""WITH {_CUTOFF}
SELECT split, count(*) AS n, 100.0 * count(*) / any_value(total) AS share,
       min("datetime") AS first_time, max("datetime") AS last_time, any_value(cutoff) AS cutoff
FROM split_rows GROUP BY split"""

STAGE_COUNTS_SQL = f"""WITH {_CUTOFF},
names AS (SELECT source_file AS f FROM readings UNION SELECT file_name FROM envelopes
          UNION SELECT file_name FROM poll_pages)
SELECT 'raw_files' AS stage, (SELECT count(*) FROM names) AS n
UNION ALL SELECT 'raw', (SELECT count(*) FROM union_rows)
UNION ALL SELECT 'clean', (SELECT count(*) FROM clean)
UNION ALL SELECT 'hourly', (SELECT count(*) FROM hourly)
UNION ALL SELECT 'features', (SELECT count(*) FROM features)
UNION ALL SELECT 'train', (SELECT count(*) FROM split_rows WHERE split = 'train')
UNION ALL SELECT 'test', (SELECT count(*) FROM split_rows WHERE split = 'test')"""

LATEST_READING_SQL = f"""
SELECT file_name, {_sensor_in('file_name')} AS sensor_id,
       (SELECT max({_parse('e.period.datetimeTo.utc')}) FROM (SELECT unnest(results) AS e)) AS latest
FROM poll_pages"""

_PAGE_CANDIDATES = f"""
pages AS (
  SELECT file_name, {_sensor_in('file_name')} AS sensor_id,
         TRY_STRPTIME(regexp_extract(file_name, '(\\d{{8}}_\\d{{6}})', 1), '%Y%m%d_%H%M%S') AS clock,
         (SELECT max({_parse('e.period.datetimeTo.utc')}) FROM (SELECT unnest(results) AS e)) AS latest
  FROM poll_pages)"""

ADVANCE_CURSORS_SQL = f"""WITH {_PAGE_CANDIDATES}
SELECT sensor_id,
       max(coalesce(latest + INTERVAL 1 SECOND, clock - INTERVAL 24 HOUR)) AS cursor,
       count(*) AS pages, max(clock) AS last_clock
FROM pages GROUP BY sensor_id"""

_RESUME = """
state AS (
  SELECT sensor_id, arg_max(batch_id, batch_id) AS batch_id,
         arg_max(cursor AT TIME ZONE 'UTC', batch_id) AS cursor
  FROM poll_cursors GROUP BY sensor_id),
top AS (SELECT max(batch_id) + 1 AS next_batch FROM poll_cursors)"""

POLL_STATE_RESUME_SQL = f"""WITH {_RESUME}
SELECT s.sensor_id, s.batch_id, s.cursor, (SELECT next_batch FROM top) AS next_batch,
       TIMESTAMP '2024-01-01 00:00:00' + to_seconds(600 * (SELECT next_batch FROM top)) AS next_clock
FROM state s"""

_WINDOWS = f"""{_RESUME},
windows AS (
  SELECT sensor_id,
         coalesce(cursor, TIMESTAMP '2024-12-19 00:00:00') AS window_start,
         TIMESTAMP '2024-12-20 00:00:00' AS window_end
  FROM state)"""

POLL_WINDOWS_SQL = f"""WITH {_WINDOWS}
SELECT sensor_id, window_start, window_end, window_start > window_end AS empty FROM windows"""

UTC_ISO_TEXT_SQL = f"""WITH {_WINDOWS}
SELECT sensor_id, strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS from_text,
       strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS to_text,
       date_trunc('second', window_start) AS from_back, date_trunc('second', window_end) AS to_back
FROM windows"""

HOURLY_REFRESH_MERGE_SQL = f"""WITH {_FLAT},
clean AS (SELECT sensor_id, "datetime", pm25 FROM flat WHERE {_VALID})
SELECT sensor_id, date_trunc('hour', "datetime") AS "datetime",
       CAST(hour(date_trunc('hour', "datetime")) AS INTEGER) AS hour,
       CAST(dayofweek(date_trunc('hour', "datetime")) + 1 AS INTEGER) AS day_of_week,
       CAST(month(date_trunc('hour', "datetime")) AS INTEGER) AS month,
       avg(pm25) AS pm25, count(pm25) AS n
FROM clean GROUP BY sensor_id, date_trunc('hour', "datetime")"""

SENSOR_COVERAGE_SQL = f"""WITH {_HOURLY},
gaps AS (
  SELECT sensor_id, "datetime",
         CAST(epoch("datetime") - epoch(lag("datetime") OVER (PARTITION BY sensor_id ORDER BY "datetime")) AS BIGINT)
           // 3600 - 1 AS gap
  FROM hourly)
SELECT sensor_id, min("datetime") AS first_hour, max("datetime") AS last_hour,
       CAST((epoch(max("datetime")) - epoch(min("datetime"))) // 3600 + 1 AS BIGINT) AS hours,
       count(*) AS observed,
       count(*) / ((epoch(max("datetime")) - epoch(min("datetime"))) / 3600 + 1) AS coverage,
       coalesce(max(gap), 0) AS longest_gap
FROM gaps GROUP BY sensor_id"""

LIVE_HOURLY_TABLE_SQL = f"""WITH {_FLAT},
valid AS (SELECT * FROM flat WHERE {_VALID}),
counted AS (
  SELECT sensor_id, period_label, "datetime", pm25 FROM valid
  QUALIFY row_number() OVER (PARTITION BY sensor_id, period_label, "datetime" ORDER BY landed_at DESC, pm25 DESC) = 1)
SELECT sensor_id, date_trunc('hour', "datetime") AS "datetime", avg(pm25) AS pm25, count(*) AS n
FROM counted
WHERE date_trunc('hour', "datetime") + INTERVAL 1 HOUR <= (SELECT max("datetime") FROM valid) - INTERVAL 24 HOUR
GROUP BY sensor_id, date_trunc('hour', "datetime")"""

STREAM_CLEAN_READINGS_SQL = f"""WITH {_FLAT}
SELECT sensor_id, "datetime", pm25 FROM flat WHERE {_VALID}"""

STREAM_LANDING_SQL = f"""
SELECT file_name, {_sensor_in('file_name')} AS sensor_id,
       nullif(regexp_extract(file_name, 'sensor_\\d+_([A-Za-z]+)', 1), '') AS interval,
       TRY_STRPTIME(nullif(regexp_extract(file_name, '(\\d{{8}}_\\d{{6}})', 1), ''), '%Y%m%d_%H%M%S') AS clock,
       CAST(len(results) AS BIGINT) AS records
FROM poll_pages WHERE len(results) > 0"""

AIR_QUALITY_INDEX_SQL = f"""WITH {_HOURLY},
daily AS (
  SELECT sensor_id, CAST("datetime" AS DATE) AS date, count(*) AS hours, avg(pm25) AS pm25
  FROM hourly GROUP BY ALL),
cut_daily AS (SELECT *, least(floor(round(pm25, 6) * 10), 99999) / 10 AS c FROM daily),
bands(band, c_low, c_high, i_low, i_high) AS (VALUES
  (1, 0.0, 9.0, 0, 50), (2, 9.1, 35.4, 51, 100), (3, 35.5, 55.4, 101, 150),
  (4, 55.5, 125.4, 151, 200), (5, 125.5, 225.4, 201, 300), (6, 225.5, 325.4, 301, 500))
SELECT sensor_id, date, hours, pm25,
       CAST(coalesce(round(i_low + (i_high - i_low) * (c - c_low) / (c_high - c_low)), 500) AS INTEGER) AS aqi,
       coalesce(band, 6) AS band
FROM cut_daily LEFT JOIN bands ON c BETWEEN CAST(c_low AS DOUBLE) AND CAST(c_high AS DOUBLE)"""

GAP_REQUESTS_SQL = f"""WITH {_HOURLY},
spans AS (
  SELECT sensor_id, unnest(generate_series(min("datetime"), max("datetime"), INTERVAL 1 HOUR)) AS "datetime"
  FROM hourly WHERE sensor_id <> 'unknown' GROUP BY sensor_id),
missing AS (
  SELECT sensor_id, "datetime", "datetime" - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY sensor_id ORDER BY "datetime") AS run
  FROM spans ANTI JOIN hourly USING (sensor_id, "datetime"))
SELECT sensor_id, 'hourly' AS interval, 'pm25' AS parameter, min("datetime") AS datetime_from,
       max("datetime") AS datetime_to, count(*) AS hours
FROM missing GROUP BY sensor_id, run"""

REJECTED_READINGS_SQL = f"""WITH {_UNION},
judged AS (
  SELECT sensor_id, CASE
    WHEN parameter IS DISTINCT FROM 'pm25' THEN 'parameter' WHEN pm25 IS NULL THEN 'missing'
    WHEN isnan(pm25) THEN 'nan' WHEN pm25 = -999 THEN 'sentinel' WHEN pm25 <= 0 THEN 'not_positive'
    WHEN "datetime" IS NULL THEN 'time' END AS reason
  FROM union_rows),
totals AS (SELECT sensor_id, count(*) AS total FROM judged GROUP BY sensor_id)
SELECT sensor_id, reason, count(*) AS n, count(*) / any_value(total) AS share
FROM judged JOIN totals USING (sensor_id) WHERE reason IS NOT NULL GROUP BY sensor_id, reason"""

#: Report name -> reference SQL.
REFERENCE_SQL = {
    "normalize_flat": NORMALIZE_FLAT_SQL,
    "normalize_envelope": NORMALIZE_ENVELOPE_SQL,
    "explode_results": EXPLODE_RESULTS_SQL,
    "union_sources": UNION_SOURCES_SQL,
    "clean_readings": CLEAN_READINGS_SQL,
    "dedup_clean_readings": DEDUP_CLEAN_READINGS_SQL,
    "file_name_fields": FILE_NAME_FIELDS_SQL,
    "select_range": SELECT_RANGE_SQL,
    "hourly_mean": HOURLY_MEAN_SQL,
    "seasonal_profile": SEASONAL_PROFILE_SQL,
    "daily_mean": DAILY_MEAN_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "weekday_stats": WEEKDAY_STATS_SQL,
    "live_hourly_table": LIVE_HOURLY_TABLE_SQL,
    "weekly_trend": WEEKLY_TREND_SQL,
    "weekly_trend_iso": WEEKLY_TREND_ISO_SQL,
    "calendar_parts": CALENDAR_PARTS_SQL,
    "sql_view": DAILY_MEAN_SQL,
    "parquet_roundtrip": CLEAN_READINGS_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "drop_incomplete": FEATURE_TABLE_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "ordered_preview": ORDERED_PREVIEW_SQL,
    "assemble_features": ASSEMBLE_FEATURES_SQL,
    "split_cutoff": SPLIT_CUTOFF_SQL,
    "time_split": TIME_SPLIT_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "latest_reading": LATEST_READING_SQL,
    "advance_cursors": ADVANCE_CURSORS_SQL,
    "poll_state_resume": POLL_STATE_RESUME_SQL,
    "poll_windows": POLL_WINDOWS_SQL,
    "utc_iso_text": UTC_ISO_TEXT_SQL,
    "hourly_refresh_merge": HOURLY_REFRESH_MERGE_SQL,
    "air_quality_index": AIR_QUALITY_INDEX_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "sensor_coverage": SENSOR_COVERAGE_SQL,
    "stream_clean_readings": STREAM_CLEAN_READINGS_SQL,
    "stream_landing": STREAM_LANDING_SQL,
    "eda_reports": DAILY_TREND_SQL,
    "build_features": FEATURE_TABLE_SQL,
}
