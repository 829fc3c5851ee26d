"""DuckDB SQL implementations of the contract and cohort queries."""

from meterloom.queries.metering_sql import NUMBER


def _date(column: str) -> str:
    return f"""
    CASE WHEN regexp_matches({column}, '^0000|0000$') THEN NULL
         WHEN regexp_full_match({column}, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}')
             THEN try_strptime({column}, '%d/%m/%Y')
         WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
             THEN try_strptime({column}, '%Y-%m-%d') END::DATE"""


def _power(period: int) -> str:
    return f"if(regexp_full_match(p{period}_kw, '{NUMBER}'), p{period}_kw, NULL)::DOUBLE AS p{period}_kw"


TERMS = "start_date, end_date, cnae, postal_code, p1_kw, tarriff"
ACTIVE = "end_date BETWEEN DATE '2021-06-01' AND DATE '3020-03-01'"
RESIDENTIAL = "cnae > '9699' AND cnae < '9900'"
COVERAGE = (
    "end_date - greatest(coalesce(start_date, DATE '2021-06-01'), DATE '2021-06-01')"
)

TYPED_METADATA = f"""
SELECT nullif(cups, '') AS id, {_date("fecha_alta")} AS start_date, {_date("fecha_baja")} AS end_date,
       nullif(nullif(cnae, ''), 'NA') AS cnae, nullif(nullif(codigo_postal, ''), 'NA') AS postal_code,
       {", ".join(_power(period) for period in range(1, 7))}, nullif(nullif(tarifa_atr, ''), 'NA') AS tarriff
FROM supply_contracts"""

CONTRACTS = f"SELECT DISTINCT id, {TERMS} FROM ({TYPED_METADATA})"

CONTRACTS_ALL_PERIODS = f"""
SELECT DISTINCT * REPLACE (if(length(postal_code) = 4, '0' || postal_code, postal_code) AS postal_code)
FROM ({TYPED_METADATA})"""

FIRST_ACTIVE_CONTRACTS = f"""
SELECT row_number() OVER (ORDER BY id, {TERMS})::INT AS row_no, * FROM ({CONTRACTS})
WHERE {ACTIVE} QUALIFY row_no <= 5"""

COVERAGE_SPANS = f"""
WITH dated AS (
    SELECT id, start_date, coalesce(end_date, DATE '20000-01-01') AS last_day FROM ({CONTRACTS})
    WHERE id IS NOT NULL AND start_date <= last_day),
openers AS (
    SELECT DISTINCT id, start_date AS span_start FROM dated a
    WHERE NOT EXISTS (SELECT 1 FROM dated b
                      WHERE b.id = a.id AND a.start_date - 1 BETWEEN b.start_date AND b.last_day))
SELECT dated.id, row_number() OVER (PARTITION BY dated.id ORDER BY span_start)::INT AS span_no, span_start,
       nullif(max(last_day), DATE '20000-01-01') AS span_end, span_end - span_start + 1 AS span_days,
       count(*) AS n_contracts
FROM dated ASOF JOIN openers ON dated.id = openers.id AND start_date >= span_start
GROUP BY dated.id, span_start"""

PROFILE_CHANGES = f"""
SELECT id, row_number() OVER history::INT AS contract_no, start_date,
       concat_ws(',', if(cnae IS DISTINCT FROM lag(cnae) OVER history, 'cnae', NULL),
                 if(postal_code IS DISTINCT FROM lag(postal_code) OVER history, 'postal_code', NULL),
                 if(p1_kw IS DISTINCT FROM lag(p1_kw) OVER history, 'p1_kw', NULL),
                 if(tarriff IS DISTINCT FROM lag(tarriff) OVER history, 'tarriff', NULL)) AS changed,
       lag(p1_kw) OVER history AS old_p1_kw, p1_kw, lag(tarriff) OVER history AS old_tarriff, tarriff
FROM ({CONTRACTS}) WHERE id IS NOT NULL AND start_date IS NOT NULL
WINDOW history AS (PARTITION BY id ORDER BY {TERMS})
QUALIFY contract_no > 1 AND changed <> ''"""

COHORT = f"""
SELECT * FROM (
    SELECT * REPLACE (if(start_date < DATE '2021-06-01', DATE '2021-06-01', start_date) AS start_date),
           {COVERAGE} AS days_from_ref_to_end
    FROM ({CONTRACTS}) WHERE {ACTIVE} AND {RESIDENTIAL} AND {COVERAGE} >= 365)
QUALIFY row_number() OVER (PARTITION BY id, cnae, postal_code, p1_kw, tarriff
                           ORDER BY days_from_ref_to_end DESC, start_date NULLS FIRST) = 1"""

SHORTEST_CONTRACT_PER_METER = f"""
SELECT * FROM ({COHORT})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY days_from_ref_to_end, start_date NULLS FIRST, end_date, cnae,
                           postal_code NULLS FIRST, p1_kw NULLS FIRST, tarriff NULLS FIRST) = 1"""

COVERAGE_SURVIVAL = f"""
SELECT DISTINCT days_from_ref_to_end, count(*) OVER (PARTITION BY days_from_ref_to_end) AS n_contracts,
       count(*) OVER (ORDER BY days_from_ref_to_end DESC) AS count_at_least_this_many_days
FROM (SELECT {COVERAGE} AS days_from_ref_to_end FROM ({CONTRACTS}) WHERE {ACTIVE} AND {RESIDENTIAL})"""

DUPLICATE_GROUPS = f"SELECT id, cnae, tarriff, count(*) AS n_rows FROM ({COHORT}) GROUP BY ALL HAVING n_rows > 1"

DUPLICATE_ROWS = (
    f"SELECT cohort.* FROM ({COHORT}) cohort JOIN ({DUPLICATE_GROUPS}) USING (id)"
)

HOUSEHOLD_SURVIVAL = f"""
WITH longest AS (
    SELECT max({COVERAGE}) AS days FROM ({CONTRACTS}) WHERE id IS NOT NULL AND {ACTIVE} AND {RESIDENTIAL} GROUP BY id)
SELECT days AS days_from_ref_to_end, count(*) AS n_households,
       (SELECT count(*) FROM longest other WHERE other.days >= longest.days) AS count_at_least_this_many_days
FROM longest GROUP BY days"""
