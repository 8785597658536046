"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each ``*_SQL`` constant is a complete query over the raw extracts registered as
views under their table names.  They are written independently of the Spark
code, as a plain statement of each result, so a test can compare the two.
Shared stages are CTEs composed by ``_with``.
"""

from __future__ import annotations

from lyceum.settings import DAY_NAMES_FR, DEFAULT_CALENDAR, MONTH_NAMES_FR


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^[\s\v\p{{Z}}\x{{85}}]+|[\s\v\p{{Z}}\x{{85}}]+$', '', 'g')"


def _title(x: str) -> str:
    return (rf"array_to_string(list_transform(regexp_extract_all({x}, '(\pL+|\PL+)'), "
            rf"lambda r: CASE WHEN regexp_matches(r, '^\pL') THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) "
            rf"ELSE r END), '')")


def _num(x: str) -> str:
    t = _strip(f"replace({x}, ',', '.')")
    return (rf"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
            rf"THEN TRY_CAST({t} AS DOUBLE) END")


def _key(x: str) -> str:
    return f"replace(replace(translate(lower({_strip(x)}), 'èéêàâ', 'eeeaa'), ' ', ''), '-', '')"


def _level(x: str) -> str:
    k = _key(x)
    return (f"CASE WHEN regexp_matches({k}, '^4|bac|4(e?m?e?annee|eme|math|sc|tech|eco)') THEN '4ème année (bac)' "
            f"WHEN regexp_matches({k}, '^1|1(e?r?e?annee|ere|eme)') THEN '1ère année' "
            f"WHEN regexp_matches({k}, '^2|2(e?m?e?annee|eme|sc|eco|tech|math|gen)') THEN '2ème année' "
            f"WHEN regexp_matches({k}, '^3|3(e?m?e?annee|eme|sc|eco|tech|math|gen)') THEN '3ème année' "
            f"ELSE 'Unknown' END")


def _branch(x: str) -> str:
    k = _key(x)
    return (f"CASE WHEN regexp_matches({k}, '^1') THEN 'General' "
            f"WHEN regexp_matches({k}, 'math') THEN 'Math' "
            f"WHEN regexp_matches({k}, 'tech') THEN 'Technique' "
            f"WHEN regexp_matches({k}, 'eco|gestion|service') THEN 'Eco' "
            f"WHEN regexp_matches({k}, 'sc|experimentale|^[234]') THEN 'Science' "
            f"ELSE 'Unknown' END")


def _semester(x: str) -> str:
    return (f"CASE WHEN contains({x}, '1') THEN 'S1' WHEN contains({x}, '2') THEN 'S2' "
            f"WHEN contains({x}, '3') THEN 'S3' ELSE 'Unknown' END")


def _zone(x: str) -> str:
    s = _strip(x)
    return (f"CASE WHEN {x} IS NULL OR {s} = '' OR lower({s}) IN ('nan', 'none') THEN 'No description' "
            f"ELSE {_title(s)} END")


def _avg_half_up(x: str) -> str:
    """Exact mean of a 2-place decimal, rounded to 6 places then 2, halves up (non-negative)."""
    s = f"CAST(sum(round({x} * 100)) AS HUGEINT)"
    n = "CAST(count(*) AS HUGEINT)"
    q6 = f"((2 * {s} * 10000 + {n}) // (2 * {n}))"
    return f"CAST(((2 * {q6} + 10000) // 20000) / 100.0 AS DECIMAL(5,2))"


def _absences() -> str:
    return "CAST(count(*) * max(nb_absence) AS BIGINT)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_C = DEFAULT_CALENDAR
_START, _END, _MONDAY = (f"DATE '{_C.start.isoformat()}'", f"DATE '{_C.end.isoformat()}'",
                         f"DATE '{_C.first_monday.isoformat()}'")
_HOLIDAY_VALUES = ", ".join(
    f"({i}, DATE '{s.isoformat()}', DATE '{e.isoformat()}', '{n.replace(chr(39), chr(39) * 2)}')"
    for i, (s, e, n) in enumerate(_C.holidays))
_DAY_LIST = "[" + ", ".join(f"'{n}'" for n in DAY_NAMES_FR) + "]"
_MONTH_LIST = "[" + ", ".join(f"'{n}'" for n in MONTH_NAMES_FR) + "]"

# ---------------------------------------------------------------- grade stages

CTE_CLEAN_GRADES = f"""clean_grades AS (
  SELECT oid, content_evaluation_grid, student, g AS grade
  FROM (SELECT *, {_num('note')} AS g FROM grid_lines)
  WHERE g BETWEEN 0 AND 20)"""

CTE_PLANS = f"""plans AS (
  SELECT oid, school_level, description, {_level('description')} AS level_name,
         {_branch('description')} AS branch_name
  FROM study_plans),
level_plans AS (
  SELECT school_level, arg_min(level_name, oid) AS level_name, arg_min(branch_name, oid) AS branch_name
  FROM plans WHERE description IS NOT NULL AND school_level IS NOT NULL GROUP BY school_level),
term_periods AS (
  SELECT oid AS period, current_school_year AS year_natural_key, {_semester('name')} AS semester_code
  FROM school_periods WHERE current_school_year IN (SELECT oid FROM school_years)),
placed AS (
  SELECT g.oid AS grid, g.content, lp.level_name, lp.branch_name, tp.semester_code, tp.year_natural_key
  FROM grids g JOIN level_plans lp ON g.school_level = lp.school_level
  JOIN term_periods tp ON g.school_year_period = tp.period
  WHERE g.content IS NOT NULL AND lp.level_name <> 'Unknown' AND lp.branch_name <> 'Unknown'),
enrich AS (
  SELECT c.oid, c.student, p.content, p.level_name, p.branch_name, p.semester_code, p.year_natural_key, c.grade
  FROM clean_grades c JOIN placed p ON c.content_evaluation_grid = p.grid)"""

CTE_GRADE_DIMS = f"""dim_year AS (
  SELECT CAST(row_number() OVER (ORDER BY oid, description NULLS FIRST) AS INTEGER) AS year_sk,
         oid AS year_natural_key, description AS year_name
  FROM (SELECT DISTINCT oid, description FROM school_years)),
dim_semester AS (
  SELECT CAST(row_number() OVER (ORDER BY year_sk, semester_code) AS INTEGER) AS semester_sk, semester_code, year_sk
  FROM (SELECT DISTINCT y.year_sk, {_semester('p.name')} AS semester_code
        FROM school_periods p JOIN dim_year y ON p.current_school_year = y.year_natural_key)
  WHERE semester_code <> 'Unknown'),
dim_level AS (
  SELECT CAST(row_number() OVER (ORDER BY level_name) AS INTEGER) AS level_sk, level_natural_key, level_name
  FROM (SELECT level_name, arg_min(school_level, oid) FILTER (WHERE school_level IS NOT NULL) AS level_natural_key
        FROM plans WHERE description IS NOT NULL AND level_name <> 'Unknown' GROUP BY level_name)),
dim_branch AS (
  SELECT CAST(row_number() OVER (ORDER BY branch_name) AS INTEGER) AS branch_sk, branch_name
  FROM (SELECT DISTINCT branch_name FROM plans WHERE description IS NOT NULL AND branch_name <> 'Unknown')),
dim_content AS (
  SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS content_sk, k AS content_natural_key,
         CASE WHEN nm IS NOT NULL AND length(nm) >= 3 THEN nm ELSE k END AS content_name
  FROM (SELECT u.k, {_strip('coalesce(s.description2, s.description)')} AS nm
        FROM (SELECT DISTINCT content AS k FROM grids WHERE content IS NOT NULL) u
        LEFT JOIN subjects s ON s.oid = u.k))"""

CTE_FACT_PERFORMANCE = """fact_performance AS (
  SELECT c.content_sk, l.level_sk, b.branch_sk, s.semester_sk,
         CAST(round_even(sum(e.grade) / count(*) * 100, 0) / 100 AS DECIMAL(5,2)) AS avg_grade,
         CAST(round_even(CAST(count_if(e.grade >= 10) AS DOUBLE) / count(*) * 100.0 * 100, 0) / 100
              AS DECIMAL(5,2)) AS success_rate,
         CAST(count(*) AS BIGINT) AS nb_students
  FROM enrich e
  JOIN dim_content c ON c.content_natural_key = e.content
  JOIN dim_level l ON l.level_name = e.level_name
  JOIN dim_branch b ON b.branch_name = e.branch_name
  JOIN dim_year y ON y.year_natural_key = e.year_natural_key
  JOIN dim_semester s ON s.year_sk = y.year_sk AND s.semester_code = e.semester_code
  GROUP BY 1, 2, 3, 4),
mart_performance AS (
  SELECT y.year_natural_key, y.year_name, s.semester_code, l.level_name, b.branch_name,
         c.content_natural_key, c.content_name, f.avg_grade, f.success_rate, f.nb_students
  FROM fact_performance f JOIN dim_content c USING (content_sk) JOIN dim_level l USING (level_sk)
  JOIN dim_branch b USING (branch_sk) JOIN dim_semester s USING (semester_sk) JOIN dim_year y ON y.year_sk = s.year_sk)"""

_GRADES = _with(CTE_CLEAN_GRADES, CTE_PLANS, CTE_GRADE_DIMS, CTE_FACT_PERFORMANCE)

CLEAN_GRADES_SQL = _with(CTE_CLEAN_GRADES) + "SELECT * FROM clean_grades"
CLASSIFY_LEVEL_SQL = f"SELECT oid, description, {_level('description')} AS level_name FROM study_plans"
CLASSIFY_BRANCH_SQL = f"SELECT oid, description, {_branch('description')} AS branch_name FROM study_plans"
NORMALIZE_SEMESTER_SQL = f"SELECT oid, name, {_semester('name')} AS semester_code FROM school_periods"
NORMALIZE_ZONE_SQL = f"SELECT oid, {_zone('description')} AS zone_description FROM zones"
CLEAN_STRINGS_SQL = (f"SELECT oid, translate(lower({_strip('description')}), 'èéêàâ', 'eeeaa') "
                     f"AS description_clean FROM zones")
DIM_YEAR_SQL = _GRADES + "SELECT * FROM dim_year"
DIM_SEMESTER_SQL = _GRADES + "SELECT * FROM dim_semester"
DIM_LEVEL_SQL = _GRADES + "SELECT * FROM dim_level"
DIM_BRANCH_SQL = _GRADES + "SELECT * FROM dim_branch"
DIM_CONTENT_SQL = _GRADES + "SELECT * FROM dim_content"
ENRICH_GRADES_SQL = _GRADES + ("SELECT oid, content, level_name, branch_name, semester_code, year_natural_key, grade "
                               "FROM enrich")
FACT_PERFORMANCE_SQL = _GRADES + "SELECT * FROM fact_performance"
MART_PERFORMANCE_SQL = _GRADES + "SELECT * FROM mart_performance"
FILTER_PERFORMANCE_SQL = MART_PERFORMANCE_SQL
PERFORMANCE_KPI_SQL = _GRADES + (f"SELECT {_avg_half_up('avg_grade')} AS avg_grade, "
                                 f"{_avg_half_up('success_rate')} AS success_rate, "
                                 f"CAST(count(*) AS BIGINT) AS total_evaluations FROM mart_performance")
GRADE_BY_SUBJECT_SQL = _GRADES + (
    f"SELECT CAST(row_number() OVER (ORDER BY avg_grade DESC, content_name) AS INTEGER) AS position, * FROM "
    f"(SELECT content_name, {_avg_half_up('avg_grade')} AS avg_grade FROM mart_performance GROUP BY content_name)")
GRADE_BY_YEAR_SQL = _GRADES + (
    f"SELECT CAST(row_number() OVER (ORDER BY year_name NULLS FIRST) AS INTEGER) AS position, * FROM "
    f"(SELECT year_name, {_avg_half_up('avg_grade')} AS avg_grade FROM mart_performance GROUP BY year_name)")
GRADE_BY_LEVEL_SQL = _GRADES + (
    f"SELECT CAST(row_number() OVER (ORDER BY level_name) AS INTEGER) AS position, * FROM "
    f"(SELECT level_name, {_avg_half_up('avg_grade')} AS avg_grade FROM mart_performance GROUP BY level_name)")
SUCCESS_BY_BRANCH_SQL = _GRADES + (f"SELECT branch_name, {_avg_half_up('success_rate')} AS success_rate "
                                   f"FROM mart_performance GROUP BY branch_name")
PERFORMANCE_SUMMARY_SQL = _GRADES + (
    "SELECT CAST(count(*) AS BIGINT) AS total_subjects, avg(CAST(avg_grade AS DOUBLE)) AS overall_avg_grade, "
    "avg(CAST(success_rate AS DOUBLE)) AS overall_success_rate, CAST(sum(nb_students) AS BIGINT) AS total_evaluations "
    "FROM fact_performance")
SUCCESS_FOR_YEAR_SQL = _GRADES + ("SELECT avg(CAST(success_rate AS DOUBLE)) AS avg_success_rate "
                                  "FROM mart_performance WHERE year_name = '2020-2021'")
COMPARE_BRANCHES_SQL = _GRADES + (
    "SELECT CAST(row_number() OVER (ORDER BY avg_success_rate DESC, branch_name) AS INTEGER) AS position, * FROM "
    "(SELECT branch_name, avg(CAST(success_rate AS DOUBLE)) AS avg_success_rate FROM mart_performance "
    "WHERE year_name = '2020-2021' AND semester_code = 'S2' GROUP BY branch_name)")
STUDENTS_BY_LEVEL_SQL = _GRADES + ("SELECT l.level_name, CAST(sum(f.nb_students) AS BIGINT) AS total_students "
                                   "FROM fact_performance f JOIN dim_level l USING (level_sk) GROUP BY l.level_name")
TOP_RESULTS_SQL = _GRADES + (
    "SELECT CAST(row_number() OVER w AS INTEGER) AS position, content_name AS subject, level_name, branch_name, "
    "year_name, semester_code, avg_grade, success_rate, nb_students FROM mart_performance "
    "WINDOW w AS (ORDER BY success_rate DESC, avg_grade DESC, content_name, level_name, branch_name, year_name NULLS FIRST, "
    "semester_code, nb_students, content_natural_key) ORDER BY position LIMIT 30")
WORST_BRANCH_SQL = _GRADES + (f"SELECT branch_name, {_avg_half_up('success_rate')} AS rate FROM mart_performance "
                              f"GROUP BY branch_name ORDER BY rate, branch_name LIMIT 1")
WORST_SUBJECT_SQL = _GRADES + (f"SELECT content_name, {_avg_half_up('avg_grade')} AS grade FROM mart_performance "
                               f"GROUP BY content_name ORDER BY grade, content_name LIMIT 1")
PERFORMANCE_FILTER_OPTIONS_SQL = _GRADES + """
SELECT 'branch' AS facet, CAST(row_number() OVER (ORDER BY branch_name) AS INTEGER) AS position, branch_name AS value FROM dim_branch
UNION ALL SELECT 'semester', CAST(row_number() OVER (ORDER BY semester_code) AS INTEGER), semester_code
  FROM (SELECT DISTINCT semester_code FROM dim_semester)
UNION ALL SELECT 'level', CAST(row_number() OVER (ORDER BY level_sk) AS INTEGER), level_name FROM dim_level
UNION ALL SELECT 'year', CAST(row_number() OVER (ORDER BY year_sk) AS INTEGER), year_name FROM dim_year"""
LABEL_DISTRIBUTION_SQL = _with(CTE_CLEAN_GRADES, CTE_PLANS) + """,
marks AS (
  SELECT lp.level_name, lp.branch_name
  FROM clean_grades c JOIN grids g ON c.content_evaluation_grid = g.oid
  LEFT JOIN level_plans lp ON lp.school_level = g.school_level
  WHERE g.school_level IS NOT NULL)
SELECT 'level' AS facet, level_name AS value, CAST(count(*) AS BIGINT) AS marks FROM marks GROUP BY level_name
UNION ALL SELECT 'branch', branch_name, CAST(count(*) AS BIGINT) FROM marks GROUP BY branch_name"""
GRADE_FUNNEL_SQL = _GRADES + """
SELECT 1 AS step_order, 'lines' AS step, CAST(count(*) AS BIGINT) AS marks FROM grid_lines
UNION ALL SELECT 2, 'valid_marks', count(*) FROM clean_grades
UNION ALL SELECT 3, 'placed', count(*) FROM clean_grades c JOIN grids g ON c.content_evaluation_grid = g.oid
  WHERE g.school_level IS NOT NULL
UNION ALL SELECT 4, 'enriched', count(*) FROM enrich
UNION ALL SELECT 5, 'in_fact', coalesce(sum(nb_students), 0) FROM fact_performance"""

# ---------------------------------------------------------------- attendance stages

CTE_CALENDAR = f"""cal_days AS (
  SELECT CAST(t.d AS DATE) AS d FROM generate_series(CAST({_START} AS TIMESTAMP), CAST({_END} AS TIMESTAMP),
         INTERVAL 1 DAY) AS t(d)),
holiday_ranges AS (SELECT * FROM (VALUES {_HOLIDAY_VALUES}) AS h(pos, s, e, name)),
holiday_days AS (
  SELECT d, arg_max(name, pos) AS holiday_name FROM (
    SELECT pos, name, CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM holiday_ranges) GROUP BY d),
dim_month AS (
  SELECT m.month_sk, m.month_number, list_extract({_MONTH_LIST}, m.month_number) AS month_name,
         CAST(s.semester_sk AS INTEGER) AS semester_sk
  FROM (VALUES (1, 9), (2, 10), (3, 11), (4, 12), (5, 1), (6, 2), (7, 3), (8, 4), (9, 5), (10, 6)) AS m(month_sk, month_number)
  JOIN (SELECT semester_code, min(semester_sk) AS semester_sk FROM dim_semester GROUP BY semester_code) s
    ON s.semester_code = CASE WHEN m.month_number IN (9, 10, 11, 12) THEN 'S1'
                              WHEN m.month_number IN (1, 2, 3) THEN 'S2' ELSE 'S3' END),
week_months AS (
  SELECT CAST((d - {_MONDAY}) // 7 + 1 AS INTEGER) AS week_number, month(d) AS month_number,
         count(*) AS n, min(d) AS first_day
  FROM cal_days GROUP BY 1, 2),
dim_week AS (
  SELECT w.week_number AS week_sk, '{_C.label}-W' || lpad(CAST(w.week_number AS VARCHAR), 2, '0') AS week_code,
         w.week_number, m.month_sk
  FROM (SELECT week_number, month_number, row_number() OVER (PARTITION BY week_number ORDER BY n DESC, first_day) AS r
        FROM week_months) w
  LEFT JOIN dim_month m ON m.month_number = w.month_number WHERE w.r = 1),
dim_day AS (
  SELECT CAST(c.d - {_START} + 1 AS INTEGER) AS day_sk, c.d AS day_natural_key,
         list_extract({_DAY_LIST}, isodow(c.d)) AS day_name, CAST(isodow(c.d) AS INTEGER) AS day_number,
         CAST(coalesce(w.week_sk, -1) AS INTEGER) AS week_sk,
         CASE WHEN isodow(c.d) = 7 OR h.holiday_name IS NOT NULL THEN 0 ELSE 1 END AS is_school_day,
         CASE WHEN isodow(c.d) = 7 OR h.holiday_name IS NOT NULL THEN 1 ELSE 0 END AS is_holiday,
         coalesce(h.holiday_name, CASE WHEN isodow(c.d) = 7 THEN 'Dimanche' END, '') AS holiday_name
  FROM cal_days c LEFT JOIN holiday_days h ON h.d = c.d
  LEFT JOIN dim_week w ON w.week_sk = CAST((c.d - {_MONDAY}) // 7 + 1 AS INTEGER))"""

_WD = r"'\d{4}-\d{2}-\d{2}([T ][0-9:.]*)?'"

CTE_ATTENDANCE = f"""journal AS (
  SELECT oid, student, start, recorded_at, CAST(start AS DATE) AS session_date
  FROM presence_journal WHERE student IS NOT NULL AND start IS NOT NULL),
wwindow AS (
  SELECT greatest(coalesce(min(session_date), {_START}), {_START}) AS window_start,
         least(coalesce(max(session_date), {_END}), {_END}) AS window_end FROM journal),
dim_zone AS (
  SELECT 1 AS zone_sk, 'UNKNOWN' AS zone_natural_key, 'Unknown Zone' AS zone_description
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY zone_description) + 1 AS INTEGER), zone_natural_key, zone_description
  FROM (SELECT {_zone('description')} AS zone_description, min({_strip('oid')}) AS zone_natural_key
        FROM zones WHERE {_strip('oid')} <> '' GROUP BY 1)),
zone_lookup AS (
  SELECT z.k AS zone_key, min(d.zone_sk) AS zone_sk
  FROM (SELECT {_strip('oid')} AS k, {_title(_strip('description'))} AS t FROM zones) z
  JOIN dim_zone d ON d.zone_description = z.t GROUP BY z.k),
dim_student AS (
  SELECT CAST(row_number() OVER (ORDER BY s.oid) AS INTEGER) AS student_sk, s.oid AS student_natural_key,
         CAST(coalesce(l.zone_sk, 1) AS INTEGER) AS zone_sk,
         CASE WHEN s.full_name_arab IS NULL OR {_strip('s.full_name_arab')} = '' THEN 'Unknown'
              ELSE {_strip('s.full_name_arab')} END AS student_full_name_arab
  FROM students s LEFT JOIN zone_lookup l ON l.zone_key = {_strip('s.zone')}),
weather_dated AS (
  SELECT *, CASE WHEN regexp_full_match(weather_date, {_WD})
                 THEN CAST(try_strptime(substring(weather_date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM weather_days),
weather_first AS (
  SELECT * FROM (
    SELECT w.*, row_number() OVER (PARTITION BY d ORDER BY weather_condition NULLS FIRST, temp_avg_f NULLS FIRST,
                                   precipitation NULLS FIRST, weather_description NULLS FIRST) AS r
    FROM weather_dated w, wwindow WHERE w.d BETWEEN wwindow.window_start AND wwindow.window_end) WHERE r = 1),
weather_real AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS weather_sk, d AS weather_date,
         coalesce(weather_condition, 'Unknown') AS weather_condition,
         round_even(({_num('temp_avg_f')} - 32) * 5 / 9 * 100, 0) / 100 AS temp_avg_c,
         coalesce({_num('precipitation')}, 0.0) AS precipitation,
         coalesce(weather_description, '') AS weather_description
  FROM weather_first),
dim_weather AS (
  SELECT weather_sk, weather_date, weather_condition, temp_avg_c, precipitation,
         CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS rain_flag,
         CASE WHEN temp_avg_c < 10 THEN 'Cold' WHEN temp_avg_c > 27 THEN 'Hot' ELSE 'Mild' END AS temp_band,
         weather_description FROM weather_real
  UNION ALL
  SELECT 1, NULL, 'Inconnu', 0.0, 0.0, 0, 'Unknown', 'API indisponible'
  WHERE NOT EXISTS (SELECT 1 FROM weather_real)),
span AS (
  SELECT day_sk, day_natural_key AS d FROM dim_day
  WHERE is_school_day = 1 AND day_natural_key BETWEEN (SELECT min(session_date) FROM journal)
                                                  AND (SELECT max(session_date) FROM journal)),
active AS (SELECT * FROM dim_student WHERE student_natural_key IN (SELECT student FROM journal)),
presence AS (SELECT DISTINCT student, session_date FROM journal),
absences AS (
  -- Brute force over every (active pupil, span day): the statement of the result for test inputs,
  -- not a plan for large ones.
  SELECT sp.day_sk, sp.d, a.student_sk
  FROM active a CROSS JOIN span sp
  WHERE NOT EXISTS (SELECT 1 FROM presence p WHERE p.student = a.student_natural_key AND p.session_date = sp.d)),
fact_absence AS (
  SELECT a.day_sk, CAST(coalesce(w.weather_sk, (SELECT min(weather_sk) FROM dim_weather
                                                 WHERE weather_condition = 'Inconnu'), 1) AS INTEGER) AS weather_sk,
         a.student_sk, 1 AS nb_absence
  FROM absences a LEFT JOIN dim_weather w ON w.weather_date = a.d),
mart_attendance AS (
  SELECT y.year_name, s.semester_code, m.month_name, m.month_number, d.day_name, d.day_number,
         d.day_natural_key AS day_date, z.zone_description, st.student_natural_key, st.student_full_name_arab,
         f.nb_absence, d.is_school_day, w.rain_flag, w.temp_band
  FROM fact_absence f JOIN dim_day d USING (day_sk) JOIN dim_week wk ON wk.week_sk = d.week_sk
  JOIN dim_month m ON m.month_sk = wk.month_sk JOIN dim_semester s ON s.semester_sk = m.semester_sk
  JOIN dim_year y ON y.year_sk = s.year_sk JOIN dim_student st ON st.student_sk = f.student_sk
  JOIN dim_zone z ON z.zone_sk = st.zone_sk JOIN dim_weather w ON w.weather_sk = f.weather_sk)"""

_ATT = _with(CTE_PLANS.split(",\nlevel_plans")[0], CTE_GRADE_DIMS, CTE_CALENDAR, CTE_ATTENDANCE)

DIM_MONTH_SQL = _ATT + "SELECT month_sk, month_number, month_name, semester_sk FROM dim_month"
DIM_WEEK_SQL = _ATT + "SELECT * FROM dim_week"
DIM_DAY_SQL = _ATT + "SELECT * FROM dim_day"
DIM_ZONE_SQL = _ATT + "SELECT * FROM dim_zone"
DIM_STUDENT_SQL = _ATT + "SELECT * FROM dim_student"
DIM_WEATHER_SQL = _ATT + "SELECT * FROM dim_weather"
WEATHER_WINDOW_SQL = _ATT + "SELECT * FROM wwindow"
WEATHER_METRICS_SQL = (f"SELECT weather_date, round_even(({_num('temp_avg_f')} - 32) * 5 / 9 * 100, 0) / 100 "
                       f"AS temp_avg_c, coalesce({_num('precipitation')}, 0.0) AS precipitation FROM weather_days")
WEATHER_FLAGS_SQL = ("SELECT weather_date, temp_avg_c, CASE WHEN precipitation > 0 THEN 1 ELSE 0 END AS rain_flag, "
                     "CASE WHEN temp_avg_c < 10 THEN 'Cold' WHEN temp_avg_c > 27 THEN 'Hot' ELSE 'Mild' END AS temp_band "
                     f"FROM ({WEATHER_METRICS_SQL})")
ACTIVE_STUDENTS_SQL = _ATT + "SELECT student_sk, student_natural_key FROM active"
FACT_ABSENCE_SQL = _ATT + "SELECT * FROM fact_absence"
MART_ATTENDANCE_SQL = _ATT + "SELECT * FROM mart_attendance"
FILTER_ATTENDANCE_SQL = MART_ATTENDANCE_SQL
ABSENCE_KPI_SQL = _ATT + f"SELECT {_absences()} AS total_absences FROM mart_attendance"
ABSENCES_BY_WEEKDAY_SQL = _ATT + (
    f"SELECT CAST(row_number() OVER (ORDER BY day_number) AS INTEGER) AS position, day_name, absences FROM "
    f"(SELECT day_name, day_number, {_absences()} AS absences FROM mart_attendance WHERE is_school_day = 1 "
    f"GROUP BY 1, 2)")
ABSENCES_BY_ZONE_SQL = _ATT + (
    f"SELECT CAST(row_number() OVER (ORDER BY absences DESC, zone_description) AS INTEGER) AS position, * FROM "
    f"(SELECT zone_description, {_absences()} AS absences FROM mart_attendance GROUP BY 1)")
ABSENCES_BY_MONTH_SQL = _ATT + (
    f"SELECT CAST(row_number() OVER (ORDER BY month_number) AS INTEGER) AS position, month_name, absences FROM "
    f"(SELECT month_name, month_number, {_absences()} AS absences FROM mart_attendance GROUP BY 1, 2)")
ABSENCES_BY_RAIN_SQL = _ATT + (f"SELECT CASE WHEN rain_flag = 1 THEN 'Rain' ELSE 'No Rain' END AS condition, "
                               f"{_absences()} AS absences FROM mart_attendance GROUP BY 1")
ABSENCES_BY_TEMP_BAND_SQL = _ATT + f"SELECT temp_band, {_absences()} AS absences FROM mart_attendance GROUP BY 1"
ABSENCE_GRID_SQL = _ATT + """
SELECT CAST(row_number() OVER (ORDER BY row_total DESC, student_full_name_arab) AS INTEGER) AS position, * FROM (
  SELECT student_full_name_arab,
    CAST(sum(CASE WHEN day_name = 'Lundi' THEN nb_absence ELSE 0 END) AS BIGINT) AS lundi,
    CAST(sum(CASE WHEN day_name = 'Mardi' THEN nb_absence ELSE 0 END) AS BIGINT) AS mardi,
    CAST(sum(CASE WHEN day_name = 'Mercredi' THEN nb_absence ELSE 0 END) AS BIGINT) AS mercredi,
    CAST(sum(CASE WHEN day_name = 'Jeudi' THEN nb_absence ELSE 0 END) AS BIGINT) AS jeudi,
    CAST(sum(CASE WHEN day_name = 'Vendredi' THEN nb_absence ELSE 0 END) AS BIGINT) AS vendredi,
    CAST(sum(CASE WHEN day_name = 'Samedi' THEN nb_absence ELSE 0 END) AS BIGINT) AS samedi,
    CAST(sum(nb_absence) AS BIGINT) AS row_total
  FROM mart_attendance GROUP BY 1)
ORDER BY position LIMIT 20"""
ATTENDANCE_FILTER_OPTIONS_SQL = _ATT + """
SELECT 'day' AS facet, CAST(row_number() OVER (ORDER BY n, day_name) AS INTEGER) AS position, day_name AS value
  FROM (SELECT day_name, min(day_number) AS n FROM dim_day WHERE is_school_day = 1 GROUP BY 1)
UNION ALL SELECT 'month', CAST(row_number() OVER (ORDER BY month_number) AS INTEGER), month_name FROM dim_month
UNION ALL SELECT 'semester', CAST(row_number() OVER (ORDER BY semester_code) AS INTEGER), semester_code
  FROM (SELECT DISTINCT semester_code FROM dim_semester)
UNION ALL SELECT 'year', CAST(row_number() OVER (ORDER BY year_sk) AS INTEGER), year_name FROM dim_year
UNION ALL SELECT 'zone', CAST(row_number() OVER (ORDER BY zone_description) AS INTEGER), zone_description
  FROM dim_zone WHERE zone_description <> 'Unknown Zone'"""
TOP_ZONES_SQL = _ATT + (
    "SELECT CAST(row_number() OVER (ORDER BY total_absences DESC, zone_description) AS INTEGER) AS position, * FROM "
    "(SELECT zone_description, CAST(sum(nb_absence) AS BIGINT) AS total_absences FROM mart_attendance GROUP BY 1) "
    "ORDER BY position LIMIT 5")
WORST_ZONE_SQL = _ATT + (f"SELECT zone_description, {_absences()} AS absences FROM mart_attendance GROUP BY 1 "
                         f"ORDER BY absences DESC, zone_description LIMIT 1")
WORST_MONTH_SQL = _ATT + (f"SELECT month_name, {_absences()} AS absences FROM mart_attendance GROUP BY 1 "
                          f"ORDER BY absences DESC, month_name LIMIT 1")
PRESENCE_COUNTS_SQL = _ATT + """
SELECT CAST((SELECT count(*) FROM active) * (SELECT count(*) FROM span) AS BIGINT) AS expected,
       CAST((SELECT count(*) FROM active) * (SELECT count(*) FROM span) - (SELECT count(*) FROM fact_absence) AS BIGINT)
         AS present,
       CAST((SELECT count(*) FROM fact_absence) AS BIGINT) AS absent"""
DAILY_PRESENCE_SQL = _ATT + ("SELECT student, session_date, CAST(count(*) AS BIGINT) AS nb_records FROM journal "
                             "WHERE session_date IN (SELECT d FROM span) GROUP BY 1, 2")
JOURNAL_PROFILE_SQL = ("SELECT min(CAST(start AS DATE)) AS min_date, max(CAST(start AS DATE)) AS max_date, "
                       "CAST(count(*) AS BIGINT) AS total_records FROM presence_journal WHERE start IS NOT NULL")
MATCHED_STUDENTS_SQL = """
WITH j AS (SELECT DISTINCT student FROM presence_journal WHERE student IS NOT NULL AND start IS NOT NULL),
     s AS (SELECT DISTINCT oid FROM students)
SELECT (SELECT count(*) FROM j) AS journal_keys, (SELECT count(*) FROM s) AS student_keys,
       (SELECT count(*) FROM j JOIN s ON j.student = s.oid) AS matched"""
UNMATCHED_STUDENTS_SQL = """
SELECT student, journal_rows, row_number() OVER (ORDER BY student) <= 5 AS in_sample FROM (
  SELECT student, CAST(count(*) AS BIGINT) AS journal_rows FROM presence_journal
  WHERE student IS NOT NULL AND start IS NOT NULL AND student NOT IN (SELECT oid FROM students)
  GROUP BY student)"""
LATE_JOURNAL_ROWS_SQL = """
SELECT DISTINCT oid, student, start, recorded_at,
       (epoch_us(recorded_at) - epoch_us(start)) / 3600000000.0 AS delay_hours
FROM presence_journal
WHERE start IS NOT NULL AND recorded_at IS NOT NULL AND recorded_at > start + INTERVAL 24 HOUR"""
SUBJECT_TREND_SQL = _GRADES + f"""
SELECT content_name, year_name, avg_grade,
       lag(avg_grade) OVER (PARTITION BY content_name ORDER BY year_name NULLS FIRST) AS previous_avg_grade,
       CAST(avg_grade - lag(avg_grade) OVER (PARTITION BY content_name ORDER BY year_name NULLS FIRST)
            AS DECIMAL(6,2)) AS change
FROM (SELECT content_name, year_name, {_avg_half_up('avg_grade')} AS avg_grade FROM mart_performance GROUP BY 1, 2)"""

# Brute force over all pairs: the statement of the result, not a plan for large inputs.
RETRIEVE_TOP_K_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, len(embedding) AS n FROM embeddings
           WHERE embedding IS NOT NULL)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, distance FROM (
  SELECT a.vec_id, b.vec_id AS neighbour_id,
         list_reduce(list_transform(list_zip(a.e, b.e), lambda p: (p[1] - p[2]) * (p[1] - p[2])),
                     lambda x, y: x + y) AS distance,
         row_number() OVER (PARTITION BY a.vec_id ORDER BY distance, b.vec_id) AS rank
  FROM v a JOIN v b ON a.n = b.n AND a.vec_id <> b.vec_id)
WHERE rank <= 3"""

APPROX_GRADE_QUANTILES_COUNTS_SQL = _GRADES + """
SELECT c.content_name, CAST(count(*) AS BIGINT) AS n FROM enrich e
JOIN dim_content c ON c.content_natural_key = e.content GROUP BY 1"""

STORED_ABSENCES_SQL = _ATT + """
SELECT st.student_natural_key, d.day_natural_key AS absence_date, w.weather_date, f.nb_absence
FROM fact_absence f JOIN dim_student st USING (student_sk) JOIN dim_day d USING (day_sk)
JOIN dim_weather w USING (weather_sk)"""
ABSENCE_PAIRS_SQL = _ATT + """
SELECT st.student_natural_key, d.day_natural_key AS absence_date
FROM fact_absence f JOIN dim_student st USING (student_sk) JOIN dim_day d USING (day_sk)"""
FACT_BY_NAMES_SQL = _GRADES + """
SELECT year_natural_key, semester_code, level_name, branch_name, content_natural_key, avg_grade, success_rate,
       nb_students FROM mart_performance"""
DISTINCT_JOURNAL_SQL = "SELECT DISTINCT oid, student, start, recorded_at FROM presence_journal"
DAILY_SESSIONS_SQL = """
SELECT student, CAST(start AS DATE) AS session_date, CAST(count(DISTINCT oid) AS BIGINT) AS sessions
FROM presence_journal WHERE student IS NOT NULL AND start IS NOT NULL GROUP BY 1, 2"""

ZONE_SPELLINGS_SQL = f"""
SELECT zone_description, CAST(count(*) AS BIGINT) AS zones,
       coalesce(string_agg(DISTINCT description, ' | ' ORDER BY description), '') AS spellings
FROM (SELECT {_zone('description')} AS zone_description, description FROM zones WHERE {_strip('oid')} <> '')
GROUP BY 1"""
LATE_MARK_EDITS_SQL = """
SELECT l.oid, l.content_evaluation_grid, l.student, g.created_on, l.modified_on,
       (epoch_us(l.modified_on) - epoch_us(g.created_on)) / 86400000000.0 AS delay_days
FROM grid_lines l JOIN grids g ON g.oid = l.content_evaluation_grid
WHERE l.modified_on IS NOT NULL AND g.created_on IS NOT NULL
  AND (epoch_us(l.modified_on) - epoch_us(g.created_on)) / 86400000000.0 > 30"""

HOLIDAY_DAYS_SQL = """
SELECT holiday_date, holiday_name FROM (
  SELECT CAST(d AS DATE) AS holiday_date, name AS holiday_name,
         row_number() OVER (PARTITION BY d ORDER BY listed_on DESC NULLS LAST, oid DESC) AS position
  FROM (SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d
        FROM holidays WHERE first_day <= last_day))
WHERE position = 1"""

TEACHER_LOAD_SQL = f"""
SELECT l.grid, l.week_start, s.teacher, l.marks,
       CAST(date_diff('day', date_trunc('week', g.created_on), l.week_start) / 7 AS INTEGER) AS weeks_after
FROM (SELECT content_evaluation_grid AS grid, CAST(date_trunc('week', modified_on) AS DATE) AS week_start,
             count(*) AS marks
      FROM grid_lines
      WHERE content_evaluation_grid IS NOT NULL AND modified_on IS NOT NULL AND {_strip('note')} <> ''
      GROUP BY ALL) l
LEFT JOIN grids g ON g.oid = l.grid LEFT JOIN grid_staff s ON s.grid = l.grid"""

REPORT_CARDS_SQL = _GRADES + """, cards AS (
  SELECT l.student, s.school_class, e.year_natural_key, e.semester_code, e.content,
         round(avg(e.grade), 6) AS avg_grade, count(*) AS marks
  FROM enrich e JOIN grid_lines l ON l.oid = e.oid LEFT JOIN grid_staff s ON s.grid = l.content_evaluation_grid
  WHERE l.student IS NOT NULL AND e.semester_code IN ('S1', 'S2', 'S3')
  GROUP BY ALL)
SELECT *, count(*) OVER g AS pupils, avg(avg_grade) OVER g AS class_avg, min(avg_grade) OVER g AS class_min,
       max(avg_grade) OVER g AS class_max,
       rank() OVER (PARTITION BY school_class, year_natural_key, semester_code, content
                    ORDER BY avg_grade DESC) AS class_rank
FROM cards WINDOW g AS (PARTITION BY school_class, year_natural_key, semester_code, content)"""

_DAYS_IN_CLASS = _ATT + """, class_days AS (
  SELECT DISTINCT a.student_sk, sp.day_sk, sp.d, e.school_class
  FROM active a JOIN enrolments e ON e.student = a.student_natural_key
  JOIN span sp ON sp.d >= e.enrolled_on AND (e.left_on IS NULL OR sp.d <= e.left_on)
  WHERE e.school_class IS NOT NULL)
SELECT school_class, CASE WHEN month(d) >= 9 THEN 'S1' WHEN month(d) <= 3 THEN 'S2' ELSE 'S3' END AS semester_code,
       count(DISTINCT c.student_sk) AS pupils, count(*) AS expected, count(f.day_sk) AS absences
FROM class_days c LEFT JOIN fact_absence f ON f.student_sk = c.student_sk AND f.day_sk = c.day_sk GROUP BY 1, 2"""
_CLASS_MARKS = _GRADES + """
SELECT s.school_class, e.semester_code, avg(e.grade) AS avg_grade, avg(CASE WHEN e.grade >= 10 THEN 100.0 ELSE 0 END) AS success_rate
FROM enrich e JOIN grid_lines l ON l.oid = e.oid JOIN grid_staff s ON s.grid = l.content_evaluation_grid
WHERE s.school_class IS NOT NULL AND e.semester_code IN ('S1', 'S2', 'S3')
  AND e.year_natural_key IN (SELECT oid FROM school_years WHERE description = '2020-2021') GROUP BY 1, 2"""
CLASS_COUNCIL_REPORT_SQL = f"""
SELECT school_class, semester_code, coalesce(pupils, 0) AS pupils, coalesce(expected, 0) AS expected,
       coalesce(absences, 0) AS absences, absences / expected AS absence_rate, avg_grade, success_rate
FROM ({_DAYS_IN_CLASS}) FULL JOIN ({_CLASS_MARKS}) USING (school_class, semester_code)"""

_FILTERS = ("day_name", "month_name", "semester_code", "year_name", "zone_description")
_CHOICES = ", ".join(f"min(nullif({c}, '')) OVER (PARTITION BY lower({c})) AS {c}" for c in _FILTERS)
_CAN_BE_SET = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in _FILTERS)
ABSENCE_CUBE_SQL = _ATT + f"""
SELECT {", ".join(_FILTERS)}, count(*) AS absences, count(*) FILTER (rain_flag = 1) AS rainy_absences
FROM (SELECT {_CHOICES}, rain_flag FROM mart_attendance) GROUP BY CUBE ({", ".join(_FILTERS)}) HAVING {_CAN_BE_SET}"""
