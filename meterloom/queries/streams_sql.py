"""DuckDB SQL for the final output of streaming jobs that have no batch equivalent."""

from meterloom.queries.consumption_sql import ZERO_DAY_RUNS
from meterloom.queries.households_sql import STUDY_READINGS, with_terms_sql
from meterloom.queries.metering_sql import READINGS, VALID_LINES

DISTINCT_ENTRIES = f"SELECT DISTINCT id, dt, fl, file_type, energy_in, energy_out, dcm FROM ({VALID_LINES})"

REPORTING_GAPS = f"""
SELECT id, dt + INTERVAL 1 HOUR AS first_missing, next_dt - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', dt, next_dt) - 1 AS n_hours
FROM (SELECT id, dt, lead(dt) OVER (PARTITION BY id ORDER BY dt) AS next_dt FROM ({READINGS})
      WHERE kwh IS NOT NULL AND dt = date_trunc('hour', dt))
WHERE n_hours > 0"""

ZERO_RUN_ALERTS = f"""
SELECT id, count(*)::INT AS n_runs, max(run_len) AS longest_run, min(first_date) AS first_date,
       max(last_date) AS last_date
FROM ({ZERO_DAY_RUNS}) WHERE disqualifies GROUP BY id"""

UNSCREENED_FEATURES = with_terms_sql(STUDY_READINGS)
