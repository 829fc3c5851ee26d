"""DuckDB SQL versions of the metering queries, run against views named after the landing tables."""

TYPES = "(A5D|B5D|F5D|P5D|RF5D|F1|P1|P1D)"
INTEGER = "-?[0-9]{1,9}"
NUMBER = INTEGER + r"(\.[0-9]+)?"
SLASH_TIME = "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} ([01]?[0-9]|2[0-3]):[0-5]?[0-9]"
FATAL = "reason IN ('bad_flag', 'bad_time', 'bad_number')"


def summer_flag_sql(dt: str) -> str:
    """Build the EU DST flag: 1 from the last Sunday of March to that of October, at 02:00 standard time."""

    def dst_transition_sql(month: int) -> str:
        month_end = f"make_date(year({dt}), {month}, 31)"
        return f"{month_end} - dayofweek({month_end})::INT + INTERVAL 2 HOUR"

    return f"({dt} >= {dst_transition_sql(3)} AND {dt} < {dst_transition_sql(10)})::INT"


def checked_sql(source: str) -> str:
    """Parse and validate exchange lines. ``source`` must provide ``id``, ``file_type`` and the field list ``f``."""
    return f"""
    SELECT * EXCLUDE (f, t, flag, e_in, e_out, code, local),
           date_trunc('minute', local) - INTERVAL 1 HOUR * (TRY_CAST(flag AS INT) = 1)::INT AS dt,
           TRY_CAST(flag AS INT) AS fl, TRY_CAST(e_in AS DOUBLE) AS energy_in,
           TRY_CAST(e_out AS DOUBLE) AS energy_out, TRY_CAST(code AS DOUBLE) AS dcm,
           CASE WHEN id = '' THEN 'blank_id'
                WHEN e_out IS NULL THEN 'short_line'
                WHEN NOT regexp_full_match(flag, '{INTEGER}') THEN 'bad_flag'
                WHEN local IS NULL OR t LIKE '0000%' OR NOT regexp_full_match(t, '{SLASH_TIME}(:[0-5]?[0-9])?')
                    THEN 'bad_time'
                WHEN NOT regexp_full_match(concat(e_in, ';', e_out, ';', code, ';'), '(({NUMBER})?;)*')
                    THEN 'bad_number' END AS reason
    FROM (
        SELECT *, if(file_type LIKE '%5D', f[2], f[3]) AS t, if(file_type LIKE '%5D', f[3], f[4]) AS flag,
               if(file_type LIKE '%5D', f[4], f[5]) AS e_in,
               CASE WHEN file_type LIKE '%5D' THEN f[5] WHEN file_type = 'F1' THEN f[6] ELSE f[7] END AS e_out,
               CASE WHEN file_type = 'P5D' THEN NULL WHEN file_type LIKE '%5D' THEN f[10]
                    WHEN file_type = 'F1' THEN f[13] ELSE f[21] END AS code,
               if(file_type LIKE '%5D', try_strptime(f[2], '%Y/%m/%d %H:%M'),
                  try_strptime(f[3], '%Y/%m/%d %H:%M:%S')) AS local
        FROM ({source}))"""


def entries_sql(valid_rows: str, order_by: str) -> str:
    """Deduplicate valid rows into entries, with ``pos`` as the position of each entry's first occurrence."""
    return f"""
    SELECT id, dt, fl, file_type, energy_in, energy_out, dcm, min(pos) AS pos
    FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS pos FROM ({valid_rows})) GROUP BY ALL"""


def settled_sql(
    entries: str, slot: str = "id, dt, fl", energy: str = "energy_in"
) -> str:
    """Resolve each slot from its highest-priority entries, returning ``n``, ``kwh`` and ``rule``."""
    return f"""
    SELECT {slot}, n,
           CASE WHEN rule IN ('error', 'skipped') THEN NULL
                WHEN rule IN ('p5d_mean', 'a5d_mean') THEN if(blanks = 0, total::DOUBLE / 1e9 / len(vs), NULL)
                ELSE vs[1] END AS kwh, rule
    FROM (
        SELECT *, CASE WHEN n = 1 THEN 'unique'
                       WHEN winner = 'other'
                           THEN if(blanks = 0 AND list_min(vs) = list_max(vs), 'equal_in', 'skipped')
                       WHEN len(vs) = 1 THEN winner || '_wins'
                       WHEN winner IN ('p5d', 'a5d') THEN winner || '_mean'
                       WHEN best_dcm IS NULL OR vs[1] IS NULL THEN 'error'
                       WHEN list_contains(vs[2:], vs[1]) THEN winner || '_mean'
                       ELSE winner || '_min' END AS rule
        FROM (
            SELECT {slot}, n, ['p5d', 'f5d', 'p1d', 'a5d', 'other'][tier] AS winner,
                   list(v ORDER BY dcm NULLS LAST, pos) AS vs, min(dcm) AS best_dcm,
                   count(*) - count(v) AS blanks, sum(round(v * 1e9)::HUGEINT) AS total
            FROM (
                SELECT *, {energy} / if(file_type LIKE '%5D', 1000, 1) AS v,
                       coalesce(list_position(['P5D', 'F5D', 'P1D', 'A5D'], file_type), 5) AS tier,
                       count(*) OVER (PARTITION BY {slot})::INT AS n
                FROM ({entries}) QUALIFY tier = min(tier) OVER (PARTITION BY {slot}))
            GROUP BY ALL))"""


def usable_sql(settled: str) -> str:
    return f"SELECT * FROM ({settled}) WHERE rule NOT IN ('skipped', 'error')"


def filled_sql(readings: str) -> str:
    """Join readings to each meter's hourly grid, impute missing values and include the donor timestamps."""
    return f"""
    WITH kept AS (
        SELECT DISTINCT id, dt, kwh FROM ({readings})
        QUALIFY count(DISTINCT kwh) OVER (PARTITION BY id, dt) <= 1),
    grid AS (
        SELECT id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 HOUR)) AS dt
        FROM kept GROUP BY id HAVING count(*) = count(DISTINCT dt)),
    donors AS (
        SELECT id, dt, kwh AS own,
               arg_max(kwh, dt) OVER past AS earlier, max(dt) FILTER (kwh IS NOT NULL) OVER past AS earlier_dt,
               arg_min(kwh, dt) OVER future AS later, min(dt) FILTER (kwh IS NOT NULL) OVER future AS later_dt,
               (sum(kwh::DECIMAL(18, 6)) OVER meter)::DOUBLE / count(kwh) OVER meter AS mean
        FROM grid LEFT JOIN kept USING (id, dt)
        WINDOW meter AS (PARTITION BY id),
               past AS (PARTITION BY id, dayofweek(dt), hour(dt) ORDER BY dt),
               future AS (PARTITION BY id, dayofweek(dt), hour(dt) ORDER BY dt DESC))
    SELECT id, dt, {summer_flag_sql("dt")} AS fl,
           coalesce(own, round_even((earlier + later) / 2 * 1000, 0) / 1000, earlier, later,
                    round_even(mean * 1000, 0) / 1000) AS kwh,
           (own IS NULL)::INT AS imp, earlier_dt, later_dt
    FROM donors"""


def series_sql(readings: str) -> str:
    return f"SELECT id, dt, fl, kwh, imp FROM ({filled_sql(readings)})"


def record_entries_sql(records: str, order_by: str) -> str:
    """Parse stored records into distinct entries, excluding meters with any fatal validation error."""
    fields = f"""
    SELECT * EXCLUDE (parts), parts[2] AS file_type, parts[3:] AS f
    FROM (SELECT *, string_split(rtrim(line_text, ' '), ';') AS parts FROM ({records}))
    WHERE regexp_full_match(parts[2], '{TYPES}')"""
    valid_rows = f"""
    SELECT * FROM ({checked_sql(fields)})
    QUALIFY reason IS NULL AND count(*) FILTER ({FATAL}) OVER (PARTITION BY id) = 0"""
    return entries_sql(valid_rows, order_by)


ACCEPTED_LINES = rf"""
SELECT *, split_part(file_name, '_', 1) AS file_type FROM exchange_lines
WHERE regexp_full_match(file_name, '(?s){TYPES}_.*\.[0-9]+')"""

RECORDS = f"""
SELECT split_part(line_text, ';', 1) AS id, file_name AS original_file, line_no, file_type,
       file_name || ';' || file_type || ';' || line_text AS record
FROM ({ACCEPTED_LINES}) WHERE id <> ''"""

CHECKED_LINES = checked_sql(
    f"SELECT *, string_split(rtrim(line_text, ' '), ';') AS f, f[1] AS id FROM ({ACCEPTED_LINES})"
)

VALID_LINES = f"""
SELECT *, energy_in / if(file_type LIKE '%5D', 1000, 1) AS kwh FROM ({CHECKED_LINES}) WHERE reason IS NULL"""

DECODED_LINES = f"""
SELECT file_name, line_no, id, file_type, dt, fl, energy_in, energy_out, dcm, kwh FROM ({VALID_LINES})"""

QUARANTINED_LINES = f"""
SELECT file_name, line_no, nullif(id, '') AS id, reason, line_text FROM ({CHECKED_LINES})
WHERE reason IS NOT NULL"""

EXCHANGE_ENTRIES = entries_sql(VALID_LINES, "file_name, line_no")

SETTLED_READINGS = settled_sql(EXCHANGE_ENTRIES)

MONTHLY_IMPORT_EXPORT = f"""
SELECT id, date_trunc('month', dt)::DATE AS month_start, count(*) AS n_slots,
       coalesce(sum(used.kwh), 0) AS import_kwh, coalesce(sum(fed.kwh), 0) AS export_kwh
FROM ({SETTLED_READINGS}) used JOIN ({settled_sql(EXCHANGE_ENTRIES, energy="energy_out")}) fed USING (id, dt, fl)
GROUP BY ALL"""

READING_CANDIDATES = f"""
SELECT id, dt, fl, count(*) OVER (PARTITION BY id, dt, fl)::INT AS n,
       row_number() OVER (PARTITION BY id, dt, fl ORDER BY pos)::INT AS entry_no,
       file_type, energy_in, energy_out, dcm
FROM ({record_entries_sql("SELECT * FROM meter_records", "line_no")})"""

CANDIDATE_ENTRIES = f"""
SELECT id, line_no, dt, fl, pos, entry[1] AS file_type, TRY_CAST(entry[2] AS DOUBLE) AS energy_in,
       TRY_CAST(entry[4] AS DOUBLE) AS dcm
FROM (
    SELECT id, line_no, try_strptime(f[1], '%Y/%m/%d %H:%M') AS dt, f[2]::INT AS fl,
           unnest(generate_series(1, f[3]::INT)) AS pos,
           unnest([[f[4 * i], f[4 * i + 1], f[4 * i + 2], f[4 * i + 3]] FOR i IN range(1, f[3]::INT + 1)]) AS entry
    FROM (SELECT *, string_split(line_text, ';') AS f FROM candidate_lines)
    WHERE regexp_matches(line_text, '^{SLASH_TIME};{INTEGER};{INTEGER};') AND line_text NOT LIKE '0000%'
      AND 3 + 4 * TRY_CAST(f[3] AS BIGINT) <= len(f))
WHERE dt IS NOT NULL
QUALIFY bool_and(regexp_full_match(array_to_string(entry, ';'), '{TYPES}(;({NUMBER})?)*'))
    OVER (PARTITION BY id, line_no)"""

SETTLED_CANDIDATES = settled_sql(CANDIDATE_ENTRIES, slot="id, line_no, dt, fl")

RESOLVED_CANDIDATES = (
    f"SELECT id, line_no, dt, fl, kwh, rule FROM ({usable_sql(SETTLED_CANDIDATES)})"
)

_CONTESTED_RULES = "p5d_wins p5d_mean f5d_wins f5d_min f5d_mean p1d_wins p1d_min p1d_mean a5d_wins a5d_mean equal_in skipped"

RESOLUTION_AUDIT = f"""
SELECT id, id || '.csv' AS fname, coalesce(max(n), 0)::BIGINT AS max_entries, count(*) AS n_rows,
       count(*) FILTER (rule = 'unique') AS n_unique,
       {", ".join(f"count(*) FILTER (rule = '{rule}') AS {rule}" for rule in _CONTESTED_RULES.split())}
FROM candidate_lines LEFT JOIN ({SETTLED_CANDIDATES}) USING (id, line_no) GROUP BY id"""

READINGS = "SELECT id, dt, fl, if(isnan(kwh), NULL, kwh) AS kwh FROM meter_readings"

IMPUTED_SERIES = series_sql(READINGS)

IMPUTATION_AUDIT = f"""
SELECT id, id || '.csv' AS fname, if(samples IS NULL, -1, repeats)::BIGINT AS rep,
       coalesce(samples, 0) AS samples, coalesce(filled, 0)::BIGINT AS imp
FROM (SELECT id, sum(if(n > 1, n, 0)) AS repeats
      FROM (SELECT id, dt, count(*) AS n FROM meter_readings GROUP BY ALL) GROUP BY id)
LEFT JOIN (SELECT id, count(*) AS samples, sum(imp) AS filled FROM ({IMPUTED_SERIES}) GROUP BY id) USING (id)"""

IMPUTATION_DONORS = f"""
SELECT id, dt, kwh,
       CASE WHEN earlier_dt IS NOT NULL AND later_dt IS NOT NULL THEN 'both'
            WHEN earlier_dt IS NOT NULL THEN 'earlier' WHEN later_dt IS NOT NULL THEN 'later'
            WHEN kwh IS NOT NULL THEN 'meter_mean' ELSE 'none' END AS method,
       (date_diff('day', earlier_dt, dt) // 7)::INT AS weeks_before,
       (date_diff('day', dt, later_dt) // 7)::INT AS weeks_after
FROM ({filled_sql(READINGS)}) WHERE imp = 1"""

REPEATED_TIMESTAMPS = f"""
SELECT id, dt, count(*) AS n_rows, count(DISTINCT kwh) AS n_values, min(kwh) AS min_kwh, max(kwh) AS max_kwh,
       CASE WHEN n_values > 1 THEN 'conflict' WHEN n_values = 1 AND count(kwh) < n_rows THEN 'blank_and_value'
            ELSE 'equal' END AS kind
FROM ({READINGS}) GROUP BY id, dt HAVING n_rows > 1"""

EXCHANGE_SERIES = series_sql(
    f"{usable_sql(SETTLED_READINGS)} AND id NOT IN (SELECT id FROM ({CHECKED_LINES}) WHERE {FATAL})"
)

LENIENT_EXCHANGE_SERIES = series_sql(
    f"{usable_sql(SETTLED_READINGS)} QUALIFY kwh IS NOT NULL OR count(kwh) OVER (PARTITION BY id, dt) = 0"
)

OLD_AND_NEW_RECORDS = f"""
SELECT id, 0 AS is_new, '' AS original_file, line_no, line_text FROM meter_records
UNION ALL SELECT id, 1, original_file, line_no, record[length(original_file) + 1:] FROM ({RECORDS})"""

REBUILT_SERIES = series_sql(
    usable_sql(
        settled_sql(
            record_entries_sql(OLD_AND_NEW_RECORDS, "is_new, original_file, line_no")
        )
    )
)
