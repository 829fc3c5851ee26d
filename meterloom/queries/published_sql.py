"""DuckDB SQL versions of the queries on published series."""

from meterloom.queries.contracts_sql import COHORT, CONTRACTS
from meterloom.queries.metering_sql import (
    INTEGER,
    NUMBER,
    READINGS,
    series_sql,
    summer_flag_sql,
)

SERIES = "SELECT id, dt, fl, if(isnan(kwh), NULL, kwh) AS kwh, imp FROM meter_series"

OBSERVED_HOURS = f"""
SELECT id, dt, min(kwh) AS kwh FROM ({SERIES}) WHERE imp = 0 GROUP BY id, dt HAVING count(DISTINCT kwh) = 1"""

_ISO_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

MERGED_METER_FILES = rf"""
SELECT id, TRY_CAST(split_part(line, ',', 1) AS TIMESTAMP) AS dt, split_part(line, ',', 2)::INT AS fl,
       TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS kwh, split_part(line, ',', 4)::INT AS imp
FROM (SELECT split_part(file_name, '.', 1) AS id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
      FROM series_files WHERE file_name LIKE '%.csv' AND file_name NOT LIKE '.%')
WHERE regexp_full_match(line, '{_ISO_TIME},{INTEGER},({NUMBER})?,{INTEGER}') AND year(dt) > 0"""

CORRECTED_SERIES = f"""
SELECT id, dt, coalesce(new_kwh, old_kwh) AS kwh, if(new_kwh IS NULL, old_imp, 0) AS imp,
       CASE WHEN old_imp IS NULL THEN 'inserted'
            WHEN kwh IS DISTINCT FROM old_kwh OR imp <> old_imp THEN 'updated' ELSE 'unchanged' END AS action
FROM (SELECT id, dt, kwh AS old_kwh, imp AS old_imp FROM ({SERIES})
      QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY imp, kwh DESC NULLS LAST) = 1)
FULL JOIN (SELECT id, dt, min(kwh) AS new_kwh FROM ({READINGS}) WHERE dt = date_trunc('hour', dt)
           GROUP BY id, dt HAVING count(DISTINCT kwh) = 1) USING (id, dt)"""

RECONCILIATION = f"""
SELECT id, count(*) FILTER (abs(settled - kwh) <= 0.000001) AS n_equal,
       count(*) FILTER (abs(settled - kwh) > 0.000001) AS n_different,
       count(*) FILTER (kwh IS NULL) AS n_only_readings, count(*) FILTER (settled IS NULL) AS n_only_series,
       max(abs(settled - kwh)) AS max_diff_kwh
FROM (SELECT id, dt, min(kwh) AS settled FROM ({READINGS}) GROUP BY id, dt HAVING count(DISTINCT kwh) = 1)
FULL JOIN ({OBSERVED_HOURS}) USING (id, dt) GROUP BY id"""

UNMEASURED_RUNS = f"""
SELECT id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_hours, count(*) FILTER (blank) AS n_blank
FROM (SELECT id, dt, count(kwh) = 0 AS blank,
             dt - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY id, epoch_us(dt) % 3600000000 ORDER BY dt) AS run
      FROM ({SERIES}) GROUP BY id, dt HAVING count(kwh) FILTER (imp = 0) = 0)
GROUP BY id, run"""

WEEKLY_FILLING_ERRORS = f"""
SELECT id, count(*) AS n_observed, count(miss) AS n_tested, avg(abs(miss)) AS mae_kwh,
       sqrt(avg(miss * miss)) AS rmse_kwh
FROM (SELECT id, list_avg([lag(kwh) OVER weeks, lead(kwh) OVER weeks]) - kwh AS miss FROM ({OBSERVED_HOURS})
      WINDOW weeks AS (PARTITION BY id, dayofweek(dt), dt::TIME ORDER BY dt))
GROUP BY id"""

LOWEST_METER_CONTRACTS = (
    f"SELECT * FROM ({CONTRACTS}) WHERE id = (SELECT min(id) FROM meter_series)"
)

LOWEST_METER_READINGS = f"""
SELECT row_number() OVER (ORDER BY dt, imp, kwh, fl) AS row_no, *,
       (SELECT count(*) FROM ({LOWEST_METER_CONTRACTS})) AS n_contracts
FROM ({SERIES}) WHERE id = (SELECT min(id) FROM meter_series)"""

CLIPPED_READINGS = f"""
WITH RECURSIVE kept AS (
    SELECT id, kwh, 0 AS pass FROM ({OBSERVED_HOURS})
    UNION ALL
    SELECT id, kwh, pass + 1
    FROM (SELECT *, abs(kwh - avg(kwh) OVER meter) > 4 * stddev_pop(kwh) OVER meter + 0.000001 AS far
          FROM kept WINDOW meter AS (PARTITION BY id))
    QUALIFY bool_or(far) OVER (PARTITION BY id) AND NOT far)
SELECT id, max(n) AS n_observed, max(n) - min(n) AS n_removed, max(pass) AS n_rounds,
       arg_max(mean, pass) AS mean_kwh, arg_max(top, pass) AS max_kwh
FROM (SELECT id, pass, count(*) AS n, avg(kwh) AS mean, max(kwh) AS top FROM kept GROUP BY ALL) GROUP BY id"""

LISTED_METERS = rf"""
WITH listed AS (
    SELECT DISTINCT id, csv_text FROM ({COHORT}) LEFT JOIN series_files ON file_name = id || '.csv'
    WHERE id IS NOT NULL),
lines AS (
    SELECT id, line, TRY_CAST(split_part(line, ',', 1) AS TIMESTAMP) AS dt,
           TRY_CAST(split_part(line, ',', 3) AS DECIMAL(18, 6)) AS kwh,
           regexp_full_match(line, '{_ISO_TIME},{INTEGER},({NUMBER})?,{INTEGER}') AND coalesce(year(dt), 0) > 0 AS ok
    FROM (SELECT id, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM listed))
SELECT id, CASE WHEN csv_text IS NULL THEN 'no_file' WHEN csv_text = '' THEN 'empty_file'
                WHEN bool_or(ok) THEN 'loaded' ELSE 'no_readings' END AS status,
       count(*) FILTER (ok) AS n_rows, count(*) FILTER (NOT ok AND line <> '') AS n_invalid,
       min(dt) FILTER (ok) AS first_dt, max(dt) FILTER (ok) AS last_dt, (sum(kwh) FILTER (ok))::DOUBLE AS total_kwh
FROM listed LEFT JOIN lines USING (id) GROUP BY id, csv_text"""

SERIES_CHECKS = f"""
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY id, dt) AS copies,
           (epoch_us(dt) - epoch_us(min(dt) OVER (PARTITION BY id))) % 3600000000 = 0 AS on_grid
    FROM ({SERIES})),
checks AS (
    SELECT id, count(*) AS n_rows, count(*) FILTER (copies > 1) AS n_repeated,
           (epoch_us(max(dt)) - epoch_us(min(dt))) // 3600000000 + 1 - count(DISTINCT dt) FILTER (on_grid) AS n_missing,
           n_rows - count(*) FILTER (on_grid AND isfinite(kwh) AND imp IN (0, 1) AND fl = {summer_flag_sql("dt")})
               AS n_invalid,
           n_repeated + n_missing + n_invalid = 0 AS passed
    FROM placed GROUP BY id),
refilled AS ({series_sql("SELECT id, dt, if(imp = 0, kwh, NULL) AS kwh FROM placed NATURAL JOIN checks WHERE passed")})
SELECT * FROM checks LEFT JOIN (
    SELECT id, count(*) FILTER (placed.imp = 1 AND (abs(placed.kwh - refilled.kwh) <= 0.000001) IS NOT TRUE)
               AS n_unexplained
    FROM placed JOIN refilled USING (id, dt) GROUP BY id) USING (id)"""
