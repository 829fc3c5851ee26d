"""DuckDB SQL implementations of the consumption queries."""

from meterloom.queries.contracts_sql import CONTRACTS, TERMS
from meterloom.queries.households_sql import CLEAN_READINGS, SINGLE_CONTRACT_FEATURES
from meterloom.queries.metering_sql import summer_flag_sql
from meterloom.queries.published_sql import OBSERVED_HOURS, SERIES

_TOTAL = "sum(kwh::DECIMAL(18, 6))"

DAILY_TOTALS = f"""
SELECT id, dt::DATE AS reading_date, count(*) AS n_readings, coalesce({_TOTAL}, 0)::DOUBLE AS kwh_day,
       coalesce({_TOTAL}, 0) < 0.01 AS zero_day
FROM ({SERIES}) GROUP BY ALL"""

ZERO_DAY_RUNS = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY run)::INT AS run_id, min(reading_date) AS first_date,
       max(reading_date) AS last_date, count(*)::INT AS run_len, count(*) >= 2 AS disqualifies
FROM (SELECT *, reading_date - row_number() OVER (PARTITION BY id ORDER BY reading_date)::INT AS run
      FROM ({DAILY_TOTALS}) WHERE zero_day)
GROUP BY id, run"""

CIVIL_DAY_TOTALS = f"""
SELECT id, local_date, count(*)::INT AS n_hours,
       24 + {summer_flag_sql("local_date")} - {summer_flag_sql("(local_date + 1)")} AS day_hours,
       n_hours = day_hours AS complete, {_TOTAL}::DOUBLE AS kwh_day
FROM (SELECT id, (dt + INTERVAL 1 HOUR * {summer_flag_sql("dt")})::DATE AS local_date, max(kwh) AS kwh
      FROM ({SERIES}) WHERE kwh IS NOT NULL GROUP BY id, dt)
GROUP BY id, local_date"""

WEEKLY_PROFILES = f"""
SELECT id, isodow(dt)::INT AS day_of_week, hour(dt)::INT AS hour_of_day, count(*) AS n_hours,
       avg(kwh) AS mean_kwh, median(kwh) AS median_kwh, max(kwh) AS max_kwh
FROM ({OBSERVED_HOURS}) GROUP BY ALL"""

READINGS_WITH_CONTRACT = f"""
SELECT reading.id, dt, kwh, imp, count(contract.id) OVER (PARTITION BY row_id)::INT AS n_in_force, {TERMS}
FROM (SELECT *, row_number() OVER () AS row_id FROM ({SERIES})) reading
LEFT JOIN ({CONTRACTS}) contract ON reading.id = contract.id
    AND dt::DATE BETWEEN coalesce(start_date, DATE '-infinity') AND coalesce(end_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS FIRST,
                           cnae, postal_code, p1_kw, tarriff) = 1"""

TARIFF_PROFILES = f"""
SELECT tarriff, date_trunc('month', dt)::DATE AS month_start, isodow(dt) > 5 AS is_weekend,
       hour(dt)::INT AS hour_of_day, count(*) AS n_readings, count(DISTINCT id) AS n_meters, avg(kwh) AS mean_kwh
FROM ({READINGS_WITH_CONTRACT}) WHERE imp = 0 AND kwh IS NOT NULL GROUP BY ALL"""

MONTHLY_PEAKS = f"""
SELECT id, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_hours, {_TOTAL}::DOUBLE AS total_kwh,
       max(kwh) AS peak_kwh, first(dt ORDER BY kwh DESC, dt) AS peak_dt,
       first(power ORDER BY kwh DESC, dt) AS p1_kw, count(*) FILTER (power > 0 AND kwh > power) AS n_hours_over
FROM (SELECT id, dt, p1_kw AS power, max(kwh) AS kwh FROM ({READINGS_WITH_CONTRACT})
      WHERE kwh IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2"""

HOUSEHOLD_SUMMARY = f"""
SELECT id, count(*) AS n_hours, {_TOTAL}::DOUBLE AS total_kwh, total_kwh / n_hours AS mean_kwh,
       max(kwh) AS peak_kwh, if(total_kwh > 0, mean_kwh / peak_kwh, NULL) AS load_factor,
       if(total_kwh > 0, coalesce({_TOTAL} FILTER (hour(dt) < 8), 0)::DOUBLE / total_kwh, NULL) AS night_share,
       if(total_kwh > 0, coalesce({_TOTAL} FILTER (isodow(dt) > 5), 0)::DOUBLE / total_kwh, NULL) AS weekend_share
FROM (SELECT id, dt, max(kwh) AS kwh FROM ({CLEAN_READINGS}) WHERE kwh IS NOT NULL GROUP BY ALL) GROUP BY id"""

PROVINCE_LOAD = f"""
SELECT CASE WHEN regexp_full_match(postal_code, '[0-9]{{5}}') THEN postal_code[1:2]
            WHEN regexp_full_match(postal_code, '[0-9]{{4}}') THEN '0' || postal_code[1] END AS province,
       dt, count(*) AS n_households, {_TOTAL}::DOUBLE AS total_kwh, total_kwh / n_households AS mean_kwh
FROM (SELECT id, dt, postal_code, max(kwh) AS kwh FROM ({SINGLE_CONTRACT_FEATURES})
      WHERE kwh IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2"""

TARIFF_PERIOD_TOTALS = f"""
WITH hours AS (
    SELECT id, dt + INTERVAL 1 HOUR * {summer_flag_sql("dt")} AS clock, max(kwh) AS kwh
    FROM ({SERIES}) WHERE kwh IS NOT NULL GROUP BY id, dt),
periods AS (
    SELECT *, CASE WHEN isodow(clock) > 5 OR hour(clock) < 8 OR strftime(clock, '%d/%m') IN
                        ('01/01', '06/01', '01/05', '15/08', '12/10', '01/11', '06/12', '08/12', '25/12') THEN 3
                   WHEN hour(clock) BETWEEN 10 AND 13 OR hour(clock) BETWEEN 18 AND 21 THEN 1 ELSE 2 END AS period
    FROM hours)
SELECT id, date_trunc('month', clock)::DATE AS month_start, count(*) AS n_hours,
       coalesce({_TOTAL} FILTER (period = 1), 0)::DOUBLE AS peak_kwh,
       coalesce({_TOTAL} FILTER (period = 2), 0)::DOUBLE AS shoulder_kwh,
       coalesce({_TOTAL} FILTER (period = 3), 0)::DOUBLE AS valley_kwh,
       if({_TOTAL} > 0, peak_kwh / {_TOTAL}::DOUBLE, NULL) AS peak_share
FROM periods GROUP BY 1, 2"""

USE_WITHOUT_CONTRACT = f"""
WITH days AS (
    SELECT id, dt::DATE AS day, {_TOTAL} AS total
    FROM (SELECT id, dt, max(kwh) AS kwh FROM ({SERIES}) GROUP BY ALL) GROUP BY ALL),
uncovered AS (
    SELECT *, day - row_number() OVER (PARTITION BY id ORDER BY day)::INT AS run FROM days
    WHERE total >= 0.01 AND NOT EXISTS (
        FROM ({CONTRACTS}) contract
        WHERE contract.id = days.id AND day BETWEEN coalesce(start_date, day) AND coalesce(end_date, day)))
SELECT id, min(day) AS first_date, max(day) AS last_date, count(*) AS n_days, sum(total)::DOUBLE AS total_kwh
FROM uncovered GROUP BY id, run"""

COINCIDENT_PEAKS = f"""
WITH hours AS (
    SELECT id, dt, date_trunc('month', dt)::DATE AS month_start, max(kwh) AS kwh FROM ({SERIES})
    WHERE kwh IS NOT NULL GROUP BY ALL),
peaks AS (
    SELECT month_start, dt AS peak_dt, {_TOTAL}::DOUBLE AS peak_load_kwh FROM hours GROUP BY month_start, dt
    QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY peak_load_kwh DESC, dt) = 1)
SELECT id, month_start, peak_dt, peak_load_kwh, max(kwh) FILTER (dt = peak_dt) AS kwh_at_peak,
       if(peak_load_kwh > 0, kwh_at_peak / peak_load_kwh, NULL) AS peak_share,
       if(max(kwh) > 0, kwh_at_peak / max(kwh), NULL) AS coincidence
FROM hours JOIN peaks USING (month_start) GROUP BY id, month_start, peak_dt, peak_load_kwh"""
