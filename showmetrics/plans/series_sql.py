"""DuckDB SQL stating the export pipeline's results over the input tables.

Used as an independent check of the Spark jobs: the same rules written as SQL
over ``exports`` and ``export_lines`` (registered as views).
"""

_WS = "'^\\s+|\\s+$'"

# Per export: header line, delimiter, names, positions of the date and count columns.
HEADERS_CTE = f"""
hdr AS (
    SELECT export_id, regexp_replace(any_value(line), '^\\x{{FEFF}}', '') AS header
    FROM export_lines WHERE line_no = 0 GROUP BY export_id
), hdr2 AS (
    SELECT export_id, CASE WHEN contains(header, ';') THEN ';' ELSE ',' END AS delimiter, header FROM hdr
), hdr3 AS (
    SELECT export_id, delimiter,
           list_transform(string_split(header, delimiter), lambda x: regexp_replace(regexp_replace(x, {_WS}, '', 'g'), '^"+|"+$', '', 'g')) AS names
    FROM hdr2
), headers AS (
    SELECT export_id, delimiter, names,
           coalesce(list_position(list_transform(names, lambda x: regexp_replace(lower(x), '[^a-z0-9]', '', 'g') IN
               ('date', 'day', 'datetime', 'timestamp', 'reportdate', 'recordeddate', 'downloaddate', 'periodstart', 'startdate')), true), 0) - 1 AS date_pos,
           coalesce(list_position(list_transform(names, lambda x: regexp_replace(lower(x), '[^a-z0-9]', '', 'g') IN
               ('downloads', 'totaldownloads', 'downloadcount', 'downloadscount', 'numberofdownloads', 'downloadstotal')), true), 0) - 1 AS count_pos
    FROM hdr3
)"""

# Data lines split into trimmed cells; a delimiter is prefixed so every field match consumes one.
CELLS_CTE = f"""
lines AS (
    SELECT export_id, line_no, any_value(line) AS line FROM export_lines
    WHERE line_no >= 1 GROUP BY export_id, line_no
), cells AS (
    SELECT l.export_id, l.line_no, h.date_pos, h.count_pos,
           list_transform(
               CASE WHEN h.delimiter = ';'
                    THEN regexp_extract_all(';' || l.line, ';("(?:[^"]|"")*"|[^;]*)', 1)
                    ELSE regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) END,
               lambda f: CASE WHEN (CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) <> ''
                              THEN regexp_replace(regexp_replace(
                                  CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                       THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END,
                                  {_WS}, '', 'g'), '^"+|"+$', '', 'g') END) AS cells
    FROM lines l JOIN headers h USING (export_id)
    WHERE regexp_replace(l.line, {_WS}, '', 'g') <> ''
), raw AS (
    SELECT export_id, line_no,
           CASE WHEN date_pos >= 0 THEN cells[date_pos + 1] END AS date_raw,
           CASE WHEN count_pos >= 0 THEN cells[count_pos + 1] END AS count_raw,
           date_pos >= 0 AS has_date, count_pos >= 0 AS has_count
    FROM cells
), flags AS (
    SELECT export_id,
           coalesce(bool_or(regexp_full_match(date_raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                    AND try_strptime(date_raw, '%d/%m/%Y') IS NOT NULL AND try_strptime(date_raw, '%m/%d/%Y') IS NULL), false) AS day_first
    FROM raw WHERE has_date GROUP BY export_id
), parsed AS (
    SELECT r.export_id, r.line_no, r.date_raw, r.count_raw, r.has_date, r.has_count, coalesce(f.day_first, false) AS day_first,
           CASE
               WHEN regexp_full_match(r.date_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN try_strptime(r.date_raw, '%Y-%m-%d')
               WHEN regexp_full_match(r.date_raw, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?')
                   THEN try_strptime(substr(r.date_raw, 1, 10) || ' ' || substr(r.date_raw, 12, 8), '%Y-%m-%d %H:%M:%S')
               WHEN regexp_full_match(r.date_raw, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                   THEN CASE WHEN coalesce(f.day_first, false)
                             THEN coalesce(try_strptime(r.date_raw, '%d/%m/%Y'), try_strptime(r.date_raw, '%m/%d/%Y'))
                             ELSE try_strptime(r.date_raw, '%m/%d/%Y') END
           END AS ts,
           CASE WHEN regexp_full_match(replace(replace(r.count_raw, ',', ''), ' ', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CASE WHEN isfinite(TRY_CAST(replace(replace(r.count_raw, ',', ''), ' ', '') AS DOUBLE))
                          THEN TRY_CAST(replace(replace(r.count_raw, ',', ''), ' ', '') AS DOUBLE) END
           END AS downloads
    FROM raw r LEFT JOIN flags f USING (export_id)
)"""

CLEAN_CTE = """
clean AS (
    SELECT e.podcast_id, p.export_id, p.line_no, p.ts, p.downloads,
           CAST(timezone('Europe/London', timezone('UTC', p.ts)) AS DATE) AS day,
           row_number() OVER (PARTITION BY p.export_id ORDER BY p.ts, p.downloads, p.line_no) AS row_pos,
           count(*) OVER (PARTITION BY p.export_id) AS n_rows
    FROM parsed p JOIN exports e USING (export_id)
    WHERE p.has_date AND p.has_count AND p.ts IS NOT NULL AND p.downloads IS NOT NULL
), cadence AS (
    SELECT export_id, any_value(podcast_id) AS podcast_id, CAST(sum(c) AS INTEGER) AS n_rows, CAST(count(*) AS INTEGER) AS n_days,
           CASE WHEN count(*) >= 2 THEN median(gap) END AS median_gap_days,
           CAST(max(d) - min(d) + 1 AS INTEGER) AS span_days
    FROM (
        SELECT export_id, podcast_id, d, c, CAST(d - lag(d) OVER (PARTITION BY export_id ORDER BY d) AS DOUBLE) AS gap
        FROM (SELECT export_id, any_value(podcast_id) AS podcast_id, CAST(ts AS DATE) AS d, count(*) AS c FROM clean GROUP BY export_id, CAST(ts AS DATE))
    ) GROUP BY export_id
)"""

VALIDATE_CTE = """
validated AS (
    SELECT e.export_id, e.podcast_id, coalesce(e.mode, 'strict') AS mode,
           coalesce(h.date_pos >= 0 AND h.count_pos >= 0, false) AS ok,
           coalesce(c.n_days, 0) AS n_days, coalesce(c.n_rows, 0) AS n_rows, c.median_gap_days, c.span_days
    FROM exports e LEFT JOIN headers h USING (export_id) LEFT JOIN cadence c USING (export_id)
), status AS (
    SELECT export_id, podcast_id, mode,
           CASE WHEN mode NOT IN ('strict', 'resample_daily') THEN 'bad_mode'
                WHEN NOT ok THEN 'missing_columns'
                WHEN n_days < 2 THEN 'too_few_days'
                WHEN mode = 'strict' AND median_gap_days > 3 THEN 'irregular_cadence'
                WHEN mode = 'resample_daily' AND median_gap_days > 3 AND n_days < 4 THEN 'too_few_days'
                WHEN (CASE WHEN mode = 'resample_daily' AND median_gap_days > 3 THEN span_days ELSE n_rows END) < 14 THEN 'too_few_rows'
                WHEN mode = 'resample_daily' AND median_gap_days > 3 THEN 'resampled'
                ELSE 'ok' END AS status,
           CASE WHEN mode = 'resample_daily' AND median_gap_days > 3 THEN span_days ELSE n_rows END AS rows_counted
    FROM validated
)"""

CANONICALIZE_HEADERS_SQL = f"""
WITH {HEADERS_CTE}
SELECT export_id, delimiter,
       CASE WHEN date_pos >= 0 THEN CAST(date_pos AS INTEGER) END AS date_pos,
       CASE WHEN count_pos >= 0 THEN CAST(count_pos AS INTEGER) END AS count_pos,
       list_filter(names, lambda x, i: i - 1 <> date_pos AND i - 1 <> count_pos) AS extra_names,
       date_pos >= 0 AND count_pos >= 0 AS ok
FROM headers
"""

PARSE_COUNTS_SQL = f"""
WITH {HEADERS_CTE}, {CELLS_CTE}
SELECT export_id, line_no, count_raw AS raw, downloads FROM parsed WHERE has_count
"""

PARSE_DATES_SQL = f"""
WITH {HEADERS_CTE}, {CELLS_CTE}
SELECT export_id, line_no, date_raw AS raw, ts, day_first FROM parsed WHERE has_date
"""

CLEAN_SERIES_SQL = f"""
WITH {HEADERS_CTE}, {CELLS_CTE}, {CLEAN_CTE}
SELECT podcast_id, export_id, line_no, CAST(row_pos AS INTEGER) AS row_pos, ts, day, downloads, CAST(n_rows AS INTEGER) AS n_rows
FROM clean
"""

SERIES_CADENCE_SQL = f"""
WITH {HEADERS_CTE}, {CELLS_CTE}, {CLEAN_CTE}
SELECT export_id, podcast_id, n_rows, n_days, median_gap_days FROM cadence
"""

VALIDATE_EXPORTS_SQL = f"""
WITH {HEADERS_CTE}, {CELLS_CTE}, {CLEAN_CTE}, {VALIDATE_CTE}
SELECT export_id, podcast_id, mode, status,
       CASE WHEN status IN ('bad_mode', 'missing_columns', 'too_few_days') THEN NULL ELSE CAST(rows_counted AS INTEGER) END AS usable_rows,
       status IN ('ok', 'resampled') AS accepted
FROM status
"""

# The stored series: each show's newest accepted export, resampled when validation says so.
SERIES_CTE = """
picked AS (
    SELECT s.export_id, s.podcast_id, s.status FROM (
        SELECT s.*, row_number() OVER (PARTITION BY s.podcast_id ORDER BY e.uploaded_at DESC, s.export_id DESC) AS r
        FROM status s JOIN exports e USING (export_id)
        WHERE s.status IN ('ok', 'resampled')
    ) s WHERE r = 1
), days AS (
    SELECT c.export_id, any_value(c.podcast_id) AS podcast_id, CAST(CAST(c.ts AS DATE) AS TIMESTAMP) AS ts, avg(c.downloads) AS downloads
    FROM clean c JOIN picked p ON p.export_id = c.export_id AND p.status = 'resampled'
    GROUP BY c.export_id, CAST(c.ts AS DATE)
), spine AS (
    SELECT export_id, any_value(podcast_id) AS podcast_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 DAY)) AS ts
    FROM days GROUP BY export_id
), filled AS (
    SELECT s.export_id, s.podcast_id, s.ts, d.downloads AS present,
           last_value(CASE WHEN d.ts IS NOT NULL THEN d.ts END IGNORE NULLS) OVER w_before AS pt,
           last_value(d.downloads IGNORE NULLS) OVER w_before AS pv,
           first_value(CASE WHEN d.ts IS NOT NULL THEN d.ts END IGNORE NULLS) OVER w_after AS nt,
           first_value(d.downloads IGNORE NULLS) OVER w_after AS nv
    FROM spine s LEFT JOIN days d USING (export_id, ts)
    WINDOW w_before AS (PARTITION BY s.export_id ORDER BY s.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_after AS (PARTITION BY s.export_id ORDER BY s.ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), resampled AS (
    SELECT podcast_id, export_id, ts,
           coalesce(present, pv + (nv - pv) * (epoch(ts) - epoch(pt)) / (epoch(nt) - epoch(pt))) AS downloads,
           CAST(NULL AS INTEGER) AS line_no
    FROM filled
), series_rows AS (
    SELECT c.podcast_id, c.export_id, c.ts, c.downloads, CAST(c.line_no AS INTEGER) AS line_no
    FROM clean c JOIN picked p ON p.export_id = c.export_id AND p.status = 'ok'
    UNION ALL
    SELECT podcast_id, export_id, ts, downloads, line_no FROM resampled
), series AS (
    SELECT podcast_id, export_id,
           CAST(row_number() OVER (PARTITION BY podcast_id ORDER BY ts, downloads, line_no NULLS FIRST) AS INTEGER) AS row_pos,
           ts, CAST(timezone('Europe/London', timezone('UTC', ts)) AS DATE) AS day, downloads, line_no,
           count(*) OVER (PARTITION BY podcast_id) AS n
    FROM series_rows
)"""

_SERIES = f"WITH {HEADERS_CTE}, {CELLS_CTE}, {CLEAN_CTE}, {VALIDATE_CTE}, {SERIES_CTE}"

REPLACE_SERIES_SQL = f"""{_SERIES}
SELECT podcast_id, export_id, row_pos, ts, day, downloads, line_no FROM series
"""

ROLLING_AVERAGE_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos, day, rolling_avg FROM (
    SELECT podcast_id, row_pos, day,
           avg(downloads) OVER (PARTITION BY podcast_id ORDER BY row_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg
    FROM series
) WHERE row_pos >= 7
"""

DOWNLOAD_TREND_SQL = f"""{_SERIES},
avg7 AS (
    SELECT podcast_id, row_pos, day, rolling_avg FROM (
        SELECT podcast_id, row_pos, day,
               avg(downloads) OVER (PARTITION BY podcast_id ORDER BY row_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg
        FROM series
    ) WHERE row_pos >= 7
), xs AS (
    SELECT *, CAST(day - min(day) OVER (PARTITION BY podcast_id) AS INTEGER) AS x, count(*) OVER (PARTITION BY podcast_id) AS m FROM avg7
), fit AS (
    SELECT podcast_id, regr_slope(rolling_avg, x) AS slope, regr_intercept(rolling_avg, x) AS intercept FROM xs GROUP BY podcast_id
)
SELECT xs.podcast_id, row_pos, day, x, rolling_avg, intercept + slope * x AS fitted, slope, intercept
FROM xs JOIN fit USING (podcast_id) WHERE m >= 2
"""

ROLLING_STATS_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos, downloads,
       avg(downloads) OVER w AS rolling_mean, stddev_samp(downloads) OVER w AS rolling_std
FROM series WINDOW w AS (PARTITION BY podcast_id ORDER BY row_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DETECT_SPIKES_SQL = f"""{_SERIES},
r AS (
    SELECT podcast_id, row_pos, downloads,
           avg(downloads) OVER w AS m, stddev_samp(downloads) OVER w AS s
    FROM series WINDOW w AS (PARTITION BY podcast_id ORDER BY row_pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), z AS (
    SELECT podcast_id, row_pos, CASE WHEN row_pos >= 8 AND s <> 0 THEN (downloads - m) / s END AS z FROM r
)
SELECT podcast_id, row_pos, z, coalesce(z > 2, false) AS is_spike, coalesce(z > 3, false) AS is_anomalous FROM z
"""

TARGET_LAGS_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos,
       CASE WHEN 1 <= greatest(1, n - 2) THEN lag(downloads, 1) OVER w END AS lag_1,
       CASE WHEN 7 <= greatest(1, n - 2) THEN lag(downloads, 7) OVER w END AS lag_7,
       CASE WHEN 14 <= greatest(1, n - 2) THEN lag(downloads, 14) OVER w END AS lag_14
FROM series WINDOW w AS (PARTITION BY podcast_id ORDER BY row_pos)
"""

EXPANDING_MEAN_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos,
       avg(downloads) OVER (PARTITION BY podcast_id ORDER BY row_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean
FROM series
"""

ROLLING_ORDER_STATS_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos, min(downloads) OVER w AS rolling_min_7, max(downloads) OVER w AS rolling_max_7,
       quantile_cont(downloads, 0.5) OVER w AS rolling_median_7
FROM series WINDOW w AS (PARTITION BY podcast_id ORDER BY row_pos ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
"""

SEASONALITY_FEATURES_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos, CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, CAST(month(day) AS INTEGER) AS month,
       sin(2 * pi() * (isodow(day) - 1) / 7) AS day_of_week_sin, cos(2 * pi() * (isodow(day) - 1) / 7) AS day_of_week_cos,
       sin(2 * pi() * month(day) / 12) AS month_sin, cos(2 * pi() * month(day) / 12) AS month_cos
FROM series
"""

CALENDAR_FEATURES_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos, CAST(isodow(day) >= 6 AS INTEGER) AS is_weekend,
       sin(2 * pi() * 1 * dayofyear(day) / 365.25) AS fourier_sin_1, cos(2 * pi() * 1 * dayofyear(day) / 365.25) AS fourier_cos_1,
       sin(2 * pi() * 2 * dayofyear(day) / 365.25) AS fourier_sin_2, cos(2 * pi() * 2 * dayofyear(day) / 365.25) AS fourier_cos_2
FROM series
"""

CHRONOLOGICAL_SPLIT_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos,
       CASE WHEN row_pos > n - least(greatest(2, round(0.2 * n)), n - 1) THEN 'test' ELSE 'train' END AS regression_part,
       CASE WHEN row_pos <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS impact_part
FROM series
"""

TARGET_CHANGES_SQL = f"""{_SERIES}
SELECT podcast_id, row_pos, downloads - lag(downloads) OVER w AS diff_1,
       CASE WHEN lag(downloads) OVER w <> 0 THEN (downloads - lag(downloads) OVER w) / lag(downloads) OVER w END AS pct_change_1
FROM series WINDOW w AS (PARTITION BY podcast_id ORDER BY row_pos)
"""

CV_FOLDS_SQL = f"""{_SERIES},
k AS (
    SELECT podcast_id, row_pos, n, CASE WHEN n < 4 THEN 2 ELSE least(5, n // 2) END AS k FROM series
), f AS (
    SELECT *, n // k AS q, n % k AS r, row_pos - 1 AS i FROM k
)
SELECT podcast_id, row_pos,
       CAST(CASE WHEN i < r * (q + 1) THEN i // (q + 1) WHEN q = 0 THEN 0 ELSE r + (i - r * (q + 1)) // q END AS INTEGER) AS fold,
       CAST(k AS INTEGER) AS n_folds, CASE WHEN n < 4 THEN 'neg_mae' ELSE 'r2' END AS scoring
FROM f
"""

COMPARE_UPLOADS_SQL = f"""
WITH {HEADERS_CTE}, {CELLS_CTE}, {CLEAN_CTE}, {VALIDATE_CTE}, accepted AS (
    SELECT podcast_id, export_id, lag(export_id) OVER (PARTITION BY podcast_id ORDER BY uploaded_at, export_id) AS previous_id
    FROM exports WHERE export_id IN (SELECT export_id FROM status WHERE status IN ('ok', 'resampled'))
), daily AS (
    SELECT export_id, CAST(ts AS DATE) AS day, avg(downloads) AS value FROM clean GROUP BY ALL
), newer AS (
    SELECT a.podcast_id, a.export_id, a.previous_id, d.day, d.value FROM accepted a JOIN daily d USING (export_id) WHERE a.previous_id IS NOT NULL
), older AS (
    SELECT a.podcast_id, a.export_id, a.previous_id, d.day, d.value FROM accepted a JOIN daily d ON d.export_id = a.previous_id
), both_sides AS (
    SELECT podcast_id, export_id, previous_id, day, o.value AS downloads_before, n.value AS downloads_after
    FROM newer n FULL JOIN older o USING (podcast_id, export_id, previous_id, day)
)
SELECT podcast_id, export_id, previous_id, day,
       CASE WHEN downloads_before IS NULL THEN 'added' WHEN downloads_after IS NULL THEN 'removed' ELSE 'revised' END AS change,
       downloads_before, downloads_after
FROM both_sides
WHERE downloads_before IS NULL OR downloads_after IS NULL
   OR abs(downloads_before - downloads_after) > 1e-9 * greatest(abs(downloads_before), abs(downloads_after))
"""
