"""DuckDB SQL implementations of the household queries."""

from meterloom.queries.contracts_sql import (
    ACTIVE,
    COHORT,
    CONTRACTS,
    COVERAGE,
    RESIDENTIAL,
    SHORTEST_CONTRACT_PER_METER,
    TERMS,
)
from meterloom.queries.metering_sql import EXCHANGE_SERIES
from meterloom.queries.published_sql import SERIES


def study_readings_sql(series: str) -> str:
    return f"""
    SELECT id, dt, kwh FROM ({series})
    WHERE id IN (SELECT id FROM ({COHORT})) AND dt BETWEEN TIMESTAMP '2021-06-01' AND TIMESTAMP '3023-01-01'"""


def screened_sql(readings: str) -> str:
    return f"""
    WITH gathered AS ({readings}),
    zero_days AS (
        SELECT id, dt::DATE AS day FROM gathered GROUP BY ALL
        HAVING sum(coalesce(kwh, 0)::DECIMAL(18, 6)) < 0.01)
    SELECT * FROM gathered
    WHERE id NOT IN (SELECT a.id FROM zero_days a JOIN zero_days b ON a.id = b.id AND a.day + 1 = b.day)"""


def with_terms_sql(readings: str, cohort: str = COHORT) -> str:
    return f"SELECT id, dt, kwh, {TERMS} FROM ({readings}) JOIN ({cohort}) USING (id)"


def _top_five(column: str, text_expr: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {column} NULLS FIRST)::INT AS place,
           {text_expr} AS value_text, count(*) AS n_rows
    FROM merged GROUP BY {column} QUALIFY place <= 5"""


STUDY_READINGS = study_readings_sql(SERIES)

CLEAN_READINGS = screened_sql(STUDY_READINGS)

FEATURES = with_terms_sql(CLEAN_READINGS)

SINGLE_CONTRACT_FEATURES = with_terms_sql(CLEAN_READINGS, SHORTEST_CONTRACT_PER_METER)

FEATURES_FROM_EXCHANGE = with_terms_sql(
    screened_sql(study_readings_sql(EXCHANGE_SERIES))
)

SELECTION_FUNNEL = f"""
WITH cleaned AS ({CONTRACTS}), cohort AS ({COHORT})
SELECT 1 AS step_no, 'raw' AS step, count(*) AS n_contracts, count(DISTINCT nullif(cups, '')) AS n_meters
FROM supply_contracts
UNION ALL SELECT 2, 'cleaned', count(*), count(DISTINCT id) FROM cleaned
UNION ALL SELECT 3, 'active', count(*), count(DISTINCT id) FROM cleaned WHERE {ACTIVE}
UNION ALL SELECT 4, 'residential', count(*), count(DISTINCT id) FROM cleaned WHERE {ACTIVE} AND {RESIDENTIAL}
UNION ALL SELECT 5, 'covered', count(*), count(DISTINCT id) FROM cleaned
          WHERE {ACTIVE} AND {RESIDENTIAL} AND {COVERAGE} >= 365
UNION ALL SELECT 6, 'cohort', count(*), count(DISTINCT id) FROM cohort
UNION ALL SELECT 7, 'with_readings', count(*), count(DISTINCT id) FROM cohort
          WHERE id IN (SELECT id FROM ({STUDY_READINGS}))
UNION ALL SELECT 8, 'screened', count(*), count(DISTINCT id) FROM cohort
          WHERE id IN (SELECT id FROM ({CLEAN_READINGS}))"""

DATA_COMPLETENESS = f"""
WITH covered AS (
    SELECT DISTINCT id, unnest(range(coalesce(start_date, DATE '2021-06-01'), end_date, INTERVAL 1 DAY))::DATE AS day
    FROM ({COHORT}) WHERE id IS NOT NULL),
hours AS (SELECT id, dt, dt::DATE AS day, bool_or(imp = 0) AS measured FROM ({SERIES})
          WHERE kwh IS NOT NULL GROUP BY ALL)
SELECT id, count(DISTINCT day) AS contract_days, count(*) FILTER (measured) AS measured_hours,
       count(*) FILTER (NOT measured) AS estimated_hours, measured_hours / (24 * contract_days) AS measured_share
FROM covered LEFT JOIN hours USING (id, day) GROUP BY id"""

NEAR_ZERO_COUNTS = f"""
SELECT id, count(*) AS n_readings, count(*) FILTER (kwh < 0.001) AS n_lt_0_01 FROM ({STUDY_READINGS}) GROUP BY id"""

TOP_COLUMN_VALUES = f"""
WITH merged AS (SELECT * FROM ({SERIES}) WHERE id IN (SELECT id FROM ({COHORT})))
{_top_five("id", "id")}
UNION ALL {_top_five("dt", "strftime(dt, '%Y-%m-%d %H:%M:%S')")}
UNION ALL {_top_five("kwh", "printf('%.6f', kwh + 0)")}
UNION ALL {_top_five("imp", "imp::VARCHAR")}"""

SCREENING_LOSSES = f"""
WITH days AS (
    SELECT id, dt::DATE AS day, sum(coalesce(kwh, 0)::DECIMAL(18, 6)) AS total FROM ({STUDY_READINGS}) GROUP BY ALL),
limits AS (SELECT unnest([0.001, 0.01, 0.1, 1.0]) AS below),
runs AS (
    SELECT id, below, count(*) AS run_len
    FROM (SELECT *, day - row_number() OVER (PARTITION BY id, below ORDER BY day)::INT AS run
          FROM days JOIN limits ON total < below)
    GROUP BY id, below, run)
SELECT below::DOUBLE AS zero_day_kwh, zero_run_days, (SELECT count(DISTINCT id) FROM days) AS n_households,
       count(DISTINCT id) FILTER (run_len >= zero_run_days) AS n_removed
FROM (SELECT below, unnest([1, 2, 3, 7]) AS zero_run_days FROM limits) LEFT JOIN runs USING (below)
GROUP BY below, zero_run_days"""
