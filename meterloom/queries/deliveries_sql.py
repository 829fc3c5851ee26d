"""DuckDB SQL implementations of the delivery checks."""

from meterloom.queries.metering_sql import (
    ACCEPTED_LINES,
    CHECKED_LINES,
    EXCHANGE_SERIES,
    FATAL,
    QUARANTINED_LINES,
    RECORDS,
    SETTLED_READINGS,
    VALID_LINES,
    entries_sql,
    settled_sql,
    summer_flag_sql,
    usable_sql,
)

FILE_REPORT = f"""
SELECT file_name, CASE WHEN file_type IS NULL THEN 'ignored' WHEN blank THEN 'failed' ELSE 'processed' END AS status,
       file_type, received_at, n_lines, coalesce(n_records, 0) AS n_records, coalesce(n_meters, 0) AS n_meters,
       coalesce(n_rejected, 0) AS n_rejected
FROM (SELECT file_name, min(received_at) AS received_at, count(*) AS n_lines, max(line_text) = '' AS blank
      FROM exchange_lines GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT file_name, file_type FROM ({ACCEPTED_LINES})) USING (file_name)
LEFT JOIN (SELECT original_file AS file_name, count(*) AS n_records, count(DISTINCT id) AS n_meters
           FROM ({RECORDS}) GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS n_rejected FROM ({QUARANTINED_LINES}) GROUP BY ALL) USING (file_name)"""

METER_REPORT = f"""
WITH lines AS (
    SELECT id, count(*) - count(reason) AS n_valid, count(reason) AS n_rejected,
           first(file_name ORDER BY file_name, line_no) FILTER ({FATAL}) AS bad_file,
           first(line_no ORDER BY file_name, line_no) FILTER ({FATAL}) AS bad_line_no
    FROM ({CHECKED_LINES}) WHERE id <> '' GROUP BY id),
remaining AS (
    SELECT id, bool_or(mixed) AS mixed
    FROM (SELECT id, count(kwh) NOT IN (0, count(*)) AS mixed FROM ({usable_sql(SETTLED_READINGS)})
          GROUP BY id, dt HAVING count(DISTINCT kwh) <= 1)
    GROUP BY id)
SELECT id, CASE WHEN bad_file IS NOT NULL THEN 'bad_line' WHEN n_valid = 0 THEN 'no_entries'
                WHEN mixed IS NULL THEN 'no_readings' WHEN mixed THEN 'blank_and_value'
                ELSE 'processed' END AS status, n_valid, n_rejected, bad_file, bad_line_no
FROM lines LEFT JOIN remaining USING (id)"""

SUMMER_FLAG_MISMATCHES = f"""
SELECT file_name, line_no, id, dt, fl, {summer_flag_sql("dt")} AS expected_fl
FROM ({VALID_LINES}) WHERE fl <> expected_fl"""

SOURCE_DISAGREEMENT = f"""
WITH valued AS (SELECT DISTINCT id, dt, fl, file_type, kwh FROM ({VALID_LINES}) WHERE kwh IS NOT NULL)
SELECT type_a, type_b, count(*) AS n_slots, count(*) FILTER (diff > 0.000001) AS n_differing,
       avg(diff) AS mean_diff_kwh, max(diff) AS max_diff_kwh
FROM (SELECT id, dt, fl, a.file_type AS type_a, b.file_type AS type_b, max(abs(a.kwh - b.kwh)) AS diff
      FROM valued a JOIN valued b USING (id, dt, fl) WHERE a.file_type < b.file_type GROUP BY ALL)
GROUP BY ALL"""

DELIVERY_LAG = f"""
SELECT file_type, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_readings, avg(lag) AS mean_days,
       list_sort(list(lag))[(count(*) * 50 + 99) // 100] AS p50_days,
       list_sort(list(lag))[(count(*) * 95 + 99) // 100] AS p95_days, max(lag) AS max_days
FROM (SELECT file_type, id, dt, (min(received_at)::DATE - dt::DATE)::INT AS lag
      FROM ({VALID_LINES}) WHERE kwh IS NOT NULL GROUP BY file_type, id, dt)
GROUP BY 1, 2"""

FIRST_DELIVERY_LINES = f"""
SELECT * FROM ({VALID_LINES}) QUALIFY received_at = min(received_at) OVER (PARTITION BY id, dt, fl)"""

RESTATED_READINGS = f"""
SELECT id, dt, fl, first_received_at, early.kwh AS first_kwh, early.rule AS first_rule,
       late.kwh AS final_kwh, late.rule AS final_rule
FROM ({settled_sql(entries_sql(FIRST_DELIVERY_LINES, "file_name, line_no"))}) early
JOIN ({SETTLED_READINGS}) late USING (id, dt, fl)
JOIN (SELECT id, dt, fl, min(received_at) AS first_received_at FROM ({VALID_LINES}) GROUP BY ALL) USING (id, dt, fl)
WHERE (early.kwh IS NULL) <> (late.kwh IS NULL) OR abs(early.kwh - late.kwh) > 0.000000001"""

RESENT_FILES = f"""
SELECT file_name,
       first(file_name) OVER (PARTITION BY file_type, content ORDER BY arrival, file_name) AS original_file,
       len(content) AS n_lines
FROM (SELECT file_name, file_type, list(line_text ORDER BY line_no) AS content, min(received_at) AS arrival
      FROM ({ACCEPTED_LINES}) GROUP BY ALL)
QUALIFY file_name <> original_file"""

REDELIVERY_FAMILIES = f"""
WITH RECURSIVE sharers AS (
    SELECT DISTINCT list_sort(list(DISTINCT file_name)) AS files FROM ({VALID_LINES})
    GROUP BY id, dt, fl, file_type, energy_in, energy_out, dcm),
links AS (SELECT DISTINCT a, b FROM sharers, unnest(files) AS one(a), unnest(files) AS other(b)),
reach AS (SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT a AS file_name, min(b) AS family, count(*) AS n_files FROM reach GROUP BY a"""

LINE_FATES = f"""
WITH series AS MATERIALIZED ({EXCHANGE_SERIES}),
readings AS (SELECT *, count(DISTINCT kwh) OVER (PARTITION BY id, dt) AS n_values FROM ({SETTLED_READINGS})),
valid AS (
    SELECT file_name, line_no, id, dt, fl, file_type,
           row_number() OVER (PARTITION BY id, dt, fl, file_type, energy_in, energy_out, dcm
                              ORDER BY file_name, line_no) AS copy_no,
           row_number() OVER (PARTITION BY id, dt, fl, file_type ORDER BY dcm NULLS LAST, file_name, line_no) AS rank
    FROM ({VALID_LINES}))
SELECT file_name, line_no, id, dt,
       CASE WHEN file_name NOT IN (SELECT file_name FROM ({ACCEPTED_LINES})) THEN 'ignored'
            WHEN id IS NULL THEN 'invalid'
            WHEN id NOT IN (SELECT id FROM series) THEN 'meter_failed'
            WHEN copy_no > 1 THEN 'repeat'
            WHEN readings.kwh IS NULL THEN 'no_value'
            WHEN rule NOT IN ('unique', 'equal_in') AND upper(rule[:3]) <> file_type
                OR file_type IN ('F5D', 'P1D') AND rank > 1 THEN 'outranked'
            WHEN n_values > 1 THEN 'conflict'
            WHEN imp IS NULL THEN 'off_grid' ELSE 'used' END AS fate
FROM exchange_lines LEFT JOIN valid USING (file_name, line_no) LEFT JOIN readings USING (id, dt, fl)
LEFT JOIN series USING (id, dt)"""

SERIES_AFTER_WITHDRAWAL = f"""
WITH faulty AS MATERIALIZED (SELECT file_name FROM ({QUARANTINED_LINES}) WHERE {FATAL}),
families AS MATERIALIZED ({REDELIVERY_FAMILIES}),
withdrawn AS MATERIALIZED (
    FROM faulty UNION SELECT file_name FROM families
    WHERE family IN (SELECT family FROM families JOIN faulty USING (file_name))),
touched AS MATERIALIZED (SELECT id FROM ({RECORDS}) WHERE original_file IN (FROM withdrawn)),
remaining AS MATERIALIZED (FROM exchange_lines ANTI JOIN withdrawn USING (file_name))
SELECT *, id IN (FROM touched) AS rebuilt FROM ({EXCHANGE_SERIES.replace("exchange_lines", "remaining")})"""
