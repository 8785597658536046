"""One job per report or table: each reads a folder of raw extracts and returns a DataFrame.

``root`` is the folder holding the source tables (one ``<name>.parquet`` per
extract).  Jobs build what they need lazily from the sources, so each one's
work grows with the tables it reads.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyceum.functions import rules, weather
from lyceum.functions.text import clean_text
from lyceum.operators import analytics as an
from lyceum.operators import attendance as att
from lyceum.operators import constraints as cc
from lyceum.operators import calendar as cal
from lyceum.operators import classes as cl
from lyceum.operators import difficulty as dy
from lyceum.operators import grades as gr
from lyceum.operators import quality as qa
from lyceum.operators import models as ml
from lyceum.operators import neighbours as nb
from lyceum.operators import reports as rp
from lyceum.operators import text as tx
from lyceum.plans import dashboards as db
from lyceum.plans.model import AttendanceModel, GradeModel, span_rain, span_weeks
from lyceum.plans.storage import TableStore
from lyceum.plans.warehouse import TABLES, Warehouse, run_nightly
from lyceum.session import checkpoint_root, fresh_folder
from lyceum.settings import DEFAULT_CALENDAR, DEFAULT_SCALE, GradeScale, SchoolCalendar
from lyceum.sources.school import SchoolSources

# Example parameters of the assistant's sample questions.
EXAMPLE_YEAR = "2020-2021"
EXAMPLE_SEMESTER = "S2"


def sources(spark: SparkSession, root: str) -> SchoolSources:
    return SchoolSources(spark, root)


def grades(spark: SparkSession, root: str, scale: GradeScale = DEFAULT_SCALE) -> GradeModel:
    return GradeModel(sources(spark, root), scale)


def attendance(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> AttendanceModel:
    return AttendanceModel(spark, sources(spark, root), calendar)


def performance_mart(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The performance mart as stored in warehouse ``folder``, or built from the extracts."""
    return Warehouse(spark, folder).table("mart_performance") if folder else grades(spark, root).mart


def attendance_mart(spark: SparkSession, root: str, folder: str | None = None,
                    calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """The attendance mart as stored in warehouse ``folder``, or built from the extracts by ``calendar``."""
    return Warehouse(spark, folder).table("mart_attendance") if folder else attendance(spark, root, calendar).mart


# ---------------------------------------------------------------- column rules

def clean_grades(spark: SparkSession, root: str) -> DataFrame:
    return gr.clean_grades(sources(spark, root).grid_lines)


def clean_strings(spark: SparkSession, root: str) -> DataFrame:
    z = sources(spark, root).zones
    return z.select("oid", clean_text(F.col("description")).alias("description_clean"))


def classify_level(spark: SparkSession, root: str) -> DataFrame:
    p = sources(spark, root).study_plans
    return p.select("oid", "description", rules.classify_level(F.col("description")).alias("level_name"))


def classify_branch(spark: SparkSession, root: str) -> DataFrame:
    p = sources(spark, root).study_plans
    return p.select("oid", "description", rules.classify_branch(F.col("description")).alias("branch_name"))


def normalize_semester(spark: SparkSession, root: str) -> DataFrame:
    p = sources(spark, root).school_periods
    return p.select("oid", "name", rules.normalize_semester(F.col("name")).alias("semester_code"))


def normalize_zone(spark: SparkSession, root: str) -> DataFrame:
    z = sources(spark, root).zones
    return z.select("oid", rules.normalize_zone(F.col("description")).alias("zone_description"))


def weather_metrics(spark: SparkSession, root: str) -> DataFrame:
    w = sources(spark, root).weather_days
    return w.select("weather_date", weather.temp_avg_celsius(F.col("temp_avg_f")).alias("temp_avg_c"),
                    weather.precipitation_value(F.col("precipitation")).alias("precipitation"))


def weather_flags(spark: SparkSession, root: str) -> DataFrame:
    m = weather_metrics(spark, root)
    return m.select("weather_date", "temp_avg_c", weather.rain_flag(F.col("precipitation")).alias("rain_flag"),
                    weather.temp_band(F.col("temp_avg_c")).alias("temp_band"))


# ---------------------------------------------------------------- grade model

def dim_year(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).dims.year


def dim_semester(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).dims.semester


def dim_level(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).dims.level


def dim_branch(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).dims.branch


def dim_content(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).dims.content


def enrich_grades(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).enriched.drop("student")


def fact_performance(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).fact


def mart_performance(spark: SparkSession, root: str) -> DataFrame:
    return grades(spark, root).mart


def filter_performance(spark: SparkSession, root: str, branch: str | None = None, level: str | None = None,
                       semester: str | None = None, year: str | None = None, folder: str | None = None) -> DataFrame:
    return rp.filter_performance(performance_mart(spark, root, folder), branch, level, semester, year)


def performance_kpi(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.performance_kpi(filter_performance(spark, root, **filters))


def grade_by_subject(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.grade_by_subject(filter_performance(spark, root, **filters))


def grade_by_year(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.grade_by_year(filter_performance(spark, root, **filters))


def grade_by_level(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.grade_by_level(filter_performance(spark, root, **filters))


def success_by_branch(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.success_by_branch(filter_performance(spark, root, **filters))


def performance_filter_options(spark: SparkSession, root: str) -> DataFrame:
    d = grades(spark, root).dims
    return rp.performance_filter_options(d.branch, d.semester, d.level, d.year)


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    return rp.performance_summary(grades(spark, root).fact)


def success_for_year(spark: SparkSession, root: str, year: str = EXAMPLE_YEAR, folder: str | None = None) -> DataFrame:
    return rp.success_for_year(performance_mart(spark, root, folder), year)


def compare_branches(spark: SparkSession, root: str, year: str = EXAMPLE_YEAR,
                     semester: str = EXAMPLE_SEMESTER, folder: str | None = None) -> DataFrame:
    return rp.compare_branches(performance_mart(spark, root, folder), year, semester)


def students_by_level(spark: SparkSession, root: str) -> DataFrame:
    g = grades(spark, root)
    return rp.students_by_level(g.fact, g.dims.level)


def top_results(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return rp.top_results(performance_mart(spark, root, folder))


def worst_branch(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return rp.worst_branch(performance_mart(spark, root, folder))


def worst_subject(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return rp.worst_subject(performance_mart(spark, root, folder))


# ---------------------------------------------------------------- attendance model

def weather_window(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return att.weather_window(sources(spark, root).presence_journal, calendar)


def dim_weather(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    src = sources(spark, root)
    row = att.weather_window(src.presence_journal, calendar).first()
    return att.dim_weather(src.weather_days, row["window_start"], row["window_end"])


def dim_zone(spark: SparkSession, root: str) -> DataFrame:
    return att.dim_zone(sources(spark, root).zones)


def dim_student(spark: SparkSession, root: str) -> DataFrame:
    return attendance(spark, root).student


def dim_month(spark: SparkSession, root: str) -> DataFrame:
    return attendance(spark, root).month


def dim_week(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return attendance(spark, root, calendar).week


def dim_day(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return attendance(spark, root, calendar).day


def active_students(spark: SparkSession, root: str) -> DataFrame:
    m = attendance(spark, root)
    seen = att.seen_dates(m.src.presence_journal)
    return att.active_students(m.student, seen).select("student_sk", "student_natural_key")


def fact_absence(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return attendance(spark, root, calendar).fact


def mart_attendance(spark: SparkSession, root: str, calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return attendance(spark, root, calendar).mart


def filter_attendance(spark: SparkSession, root: str, student: str | None = None, day: str | None = None,
                      month: str | None = None, semester: str | None = None, year: str | None = None,
                      zone: str | None = None, folder: str | None = None,
                      calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    return rp.filter_attendance(attendance_mart(spark, root, folder, calendar), student, day, month, semester, year, zone)


def absence_kpi(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absence_kpi(filter_attendance(spark, root, **filters))


def absences_by_weekday(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absences_by_weekday(filter_attendance(spark, root, **filters))


def absences_by_zone(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absences_by_zone(filter_attendance(spark, root, **filters))


def absences_by_month(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absences_by_month(filter_attendance(spark, root, **filters))


def absences_by_rain(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absences_by_rain(filter_attendance(spark, root, **filters))


def absences_by_temp_band(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absences_by_temp_band(filter_attendance(spark, root, **filters))


def absence_grid(spark: SparkSession, root: str, **filters) -> DataFrame:
    return rp.absence_grid(filter_attendance(spark, root, **filters))


def attendance_filter_options(spark: SparkSession, root: str) -> DataFrame:
    m = attendance(spark, root)
    return rp.attendance_filter_options(m.day, m.month, m.semester, m.year, m.zone)


def top_zones(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return rp.top_zones(attendance_mart(spark, root, folder))


def worst_zone(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return rp.worst_zone(attendance_mart(spark, root, folder))


def worst_month(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return rp.worst_month(attendance_mart(spark, root, folder))


# ---------------------------------------------------------------- audits

def journal_profile(spark: SparkSession, root: str) -> DataFrame:
    return qa.journal_profile(sources(spark, root).presence_journal)


def daily_presence(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_presence(sources(spark, root).presence_journal, cal.school_days(spark))


def presence_counts(spark: SparkSession, root: str) -> DataFrame:
    m = attendance(spark, root)
    return qa.presence_counts(m.inputs, m.pupils)


def matched_students(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    return qa.matched_students(src.presence_journal, src.students)


def unmatched_students(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    return qa.unmatched_students(src.presence_journal, src.students)


def late_journal_rows(spark: SparkSession, root: str, lateness_hours: float = 24.0) -> DataFrame:
    return qa.late_journal_rows(sources(spark, root).presence_journal, lateness_hours)


def rejected_source_rows(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store every mark and journal row that the loads leave out, with the reason, and return the stored table.

    Table ``rejected_rows`` of the warehouse in ``folder`` is replaced as a whole.
    """
    model, src = grades(spark, root), sources(spark, root)
    placed = gr.placed_grids(src.grids, src.study_plans, src.school_periods, src.school_years)
    marks = qa.rejected_marks(src.grid_lines, src.grids, src.study_plans, gr.keyed_grids(placed, model.dims))
    sessions = qa.rejected_sessions(src.presence_journal, src.students, cal.school_days(spark))
    rows = reduce(DataFrame.unionByName, [part.select(F.lit(name).alias("table_name"), "oid", "reason")
                                          for name, part in (("grid_lines", marks), ("presence_journal", sessions))])
    store = TableStore(spark, folder or fresh_folder(spark, "rejected-rows"))
    store.replace("rejected_rows", rows)
    return store.read("rejected_rows", rows.schema)


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    src = sources(spark, root)
    return qa.label_distribution(src.grid_lines, src.grids, src.study_plans)


def grade_funnel(spark: SparkSession, root: str) -> DataFrame:
    g = grades(spark, root)
    s = g.src
    return qa.grade_funnel(spark, s.grid_lines, s.grids, s.study_plans, s.school_periods, s.school_years, g.dims)


# ---------------------------------------------------------------- analyses

def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    m = attendance(spark, root)
    return an.absence_streaks(m.rows, m.inputs.span)


def weekly_absence_rate(spark: SparkSession, root: str) -> DataFrame:
    m = attendance(spark, root)
    active = att.active_students(m.pupils, m.inputs.seen)
    return an.weekly_absence_rate(m.rows, active, m.zone, span_weeks(m))


def rain_effect_by_zone(spark: SparkSession, root: str) -> DataFrame:
    m = attendance(spark, root)
    active = att.active_students(m.pupils, m.inputs.seen)
    return an.rain_effect_by_zone(m.rows, active, m.zone, span_rain(m))


def subject_trend(spark: SparkSession, root: str) -> DataFrame:
    return an.subject_trend(grades(spark, root).mart)


def student_term_report(spark: SparkSession, root: str, year_name: str = EXAMPLE_YEAR) -> DataFrame:
    g = grades(spark, root)
    m = AttendanceModel(spark, g.src)
    return an.student_term_report(g.enriched, g.src.school_years, m.rows, year_name)


def approx_daily_active_pupils(spark: SparkSession, root: str) -> DataFrame:
    return an.approx_daily_active_pupils(sources(spark, root).presence_journal)


def approx_grade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    g = grades(spark, root)
    return an.approx_grade_quantiles(g.enriched, g.dims.content)


def duplicate_student_clusters(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return an.duplicate_student_clusters(sources(spark, root).students)


def assessment_difficulty(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    return dy.assessment_difficulty(sources(spark, root).grid_lines)


# ---------------------------------------------------------------- text and retrieval

def route_questions(spark: SparkSession, root: str) -> DataFrame:
    return tx.route_questions(sources(spark, root).questions)


def question_route_counts(spark: SparkSession, root: str) -> DataFrame:
    return tx.question_route_counts(sources(spark, root).questions)


def extract_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return tx.extract_suggestions(sources(spark, root).replies)


def suggestion_mix(spark: SparkSession, root: str) -> DataFrame:
    return tx.suggestion_mix(sources(spark, root).replies)


def retrieve_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    checkpoint_root(spark)
    return nb.retrieve_top_k(sources(spark, root).embeddings, k)


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    return tx.chunk_documents(sources(spark, root).documents)


def index_chunks(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Chunk and embed every document, persist the chunk table and return it as stored."""
    chunks = tx.embed_text(tx.chunk_documents(sources(spark, root).documents))
    path = folder or fresh_folder(spark, "chunk-index")
    chunks.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def knowledge_index_build(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Read the knowledge documents, chunk, embed and persist them; the stored chunk table."""
    return index_chunks(spark, root, folder)


def answer_questions(spark: SparkSession, root: str, k: int = 3, index: DataFrame | None = None) -> DataFrame:
    """Route every question, retrieve its k nearest chunks and assemble the answer context."""
    src = sources(spark, root)
    chunks = index if index is not None else tx.embed_text(tx.chunk_documents(src.documents))
    # Storing the chunks fixes their numbers, which only identify them within this run.
    path = fresh_folder(spark, "numbered-chunks")
    (chunks.select("text", "source", "embedding", F.monotonically_increasing_id().alias("chunk_key"))
     .write.mode("errorifexists").parquet(path))
    chunks = spark.read.parquet(path)
    questions = src.questions
    hits = nb.nearest(tx.embed_text(questions, "question"), chunks, k, "question_id", "chunk_key", "embedding")
    texts = hits.join(chunks.select("chunk_key", "text", "source").withColumnRenamed("chunk_key", "neighbour_id"),
                      "neighbour_id")
    context = tx.assemble_context(texts)
    return (tx.route_questions(questions).join(context, "question_id", "left")
            .select("question_id", "route", "is_ambiguous", "context", "sources"))


def assemble_context(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return answer_questions(spark, root, k).select("question_id", "context", "sources")


# Example statement of the assistant: mean pass percentage per branch in one term.
EXAMPLE_SQL = ("SELECT branch_name, AVG(CAST(success_rate AS DOUBLE)) AS avg_success_rate "
               "FROM mart_performance WHERE year_name = '2020-2021' AND semester_code = 'S2' "
               "GROUP BY branch_name ORDER BY avg_success_rate DESC")


def fresh_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All warehouse tables and marts, built lazily from the extracts."""
    g, m = grades(spark, root), attendance(spark, root)
    return {"dim_year": g.dims.year, "dim_semester": g.dims.semester, "dim_level": g.dims.level,
            "dim_branch": g.dims.branch, "dim_content": g.dims.content, "fact_performance": g.fact,
            "mart_performance": g.mart, "dim_zone": m.zone, "dim_student": m.student, "dim_month": m.month,
            "dim_week": m.week, "dim_day": m.day, "dim_weather": m.weather, "fact_absence": m.fact,
            "mart_attendance": m.mart}


#: Functions that run any static method of the JVM.
UNSAFE_FUNCTIONS = ("java_method", "reflect", "try_reflect")


def _nodes(tree: object) -> Iterator[dict]:
    if isinstance(tree, dict):
        yield tree
    for part in tree.values() if isinstance(tree, dict) else tree if isinstance(tree, list) else ():
        yield from _nodes(part)


def check_query(spark: SparkSession, statement: str) -> None:
    """Raise ``ValueError`` unless the statement is a pure query over the warehouse tables.

    It is only parsed, subqueries included; nothing in it runs.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        plan = parser.parsePlan(f"SELECT * FROM (\n{statement}\n)")  # the grammar admits nothing but a query here
    except ParseException as error:
        raise ValueError("only SELECT statements are run") from error
    nodes = list(_nodes(json.loads(plan.toJSON())))
    known = {f"[{name}]" for name in TABLES} | {f"[{part['_1'].lower()}]" for n in nodes for part in n.get("cteRelations", ())}
    for node in nodes:
        kind = node.get("class", "").rpartition(".")[2]
        if kind == "UnresolvedRelation" and node["multipartIdentifier"].lower() not in known:
            raise ValueError(f"no warehouse table: {node['multipartIdentifier']}")
        if kind == "UnresolvedFunction" and node["nameParts"].strip("[]").rpartition(", ")[2].lower() in UNSAFE_FUNCTIONS:
            raise ValueError(f"not allowed here: {node['nameParts']}")


def adhoc_sql(spark: SparkSession, root: str, statement: str = EXAMPLE_SQL, folder: str | None = None) -> DataFrame:
    """Run a caller's SELECT over the warehouse tables and marts (registered as temp views).

    They are those stored in warehouse ``folder``, or built from the extracts.
    Use ``preview(df)`` for the first 20 rows.  Refused are statements that are
    no query, read any other table or a file, or call methods of the JVM.
    """
    check_query(spark, statement)
    views = {name: Warehouse(spark, folder).table(name) for name in TABLES} if folder else fresh_tables(spark, root)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def preview(df: DataFrame, n: int = 20) -> list[dict]:
    return [r.asDict() for r in df.limit(n).collect()]


# ---------------------------------------------------------------- dashboards

def performance_dashboard(spark: SparkSession, root: str, folder: str | None = None, **filters) -> DataFrame:
    """All performance panels and filter options, from warehouse ``folder`` if one is given."""
    d = Warehouse(spark, folder).grade_dimensions() if folder else grades(spark, root).dims
    options = rp.performance_filter_options(d.branch, d.semester, d.level, d.year)
    return db.performance_dashboard(filter_performance(spark, root, folder=folder, **filters), options)


def attendance_dashboard(spark: SparkSession, root: str, folder: str | None = None,
                         calendar: SchoolCalendar = DEFAULT_CALENDAR, **filters) -> DataFrame:
    """All attendance panels and filter options, from warehouse ``folder`` if one is given."""
    if folder:
        wh = Warehouse(spark, folder)
        mart = wh.table("mart_attendance")
        dims = [wh.table(f"dim_{name}") for name in ("day", "month", "semester", "year", "zone")]
    else:
        m = attendance(spark, root, calendar)
        mart, dims = m.mart, [m.day, m.month, m.semester, m.year, m.zone]
    return db.attendance_dashboard(rp.filter_attendance(mart, **filters), rp.attendance_filter_options(*dims))


def suggestion_digest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The figures behind a suggestion request, from warehouse ``folder`` if one is given."""
    return db.suggestion_digest(performance_mart(spark, root, folder), attendance_mart(spark, root, folder))


# ---------------------------------------------------------------- stored warehouse

def warehouse(spark: SparkSession, folder: str | None = None) -> Warehouse:
    """A warehouse in ``folder``, or in a new folder below the checkpoint root."""
    return Warehouse(spark, folder or fresh_folder(spark, "warehouse"))


def grade_warehouse_load(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Grade load into a warehouse; the stored fact labelled by its members."""
    wh = warehouse(spark, folder)
    wh.ensure_tables()
    wh.load_grades(sources(spark, root))
    return wh.mart_performance()


def attendance_warehouse_load(spark: SparkSession, root: str, folder: str | None = None,
                              calendar: SchoolCalendar = DEFAULT_CALENDAR) -> DataFrame:
    """Attendance load into a warehouse; stored absences by natural values."""
    wh = warehouse(spark, folder)
    wh.ensure_tables()
    wh.load_attendance(sources(spark, root), calendar)
    return wh.labelled_absences()


def nightly_warehouse_run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Both loads and the mart refresh; stored row count per table."""
    return run_nightly(warehouse(spark, folder), sources(spark, root))


def check_constraints(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Run the nightly load, then audit keys, references and required values of the stored tables."""
    wh = warehouse(spark, folder)
    run_nightly(wh, sources(spark, root))
    return cc.check_constraints({name: wh.table(name) for name in cc.PRIMARY_KEYS})


# ---------------------------------------------------------------- learning jobs

def dropout_risk_model(spark: SparkSession, root: str) -> DataFrame:
    g = grades(spark, root)
    m = AttendanceModel(spark, g.src)
    feats = ml.dropout_features(g.src.students, g.src.presence_journal, g.enriched, m.rows)
    return ml.dropout_risk_model(feats)


def grade_forecast(spark: SparkSession, root: str) -> DataFrame:
    return ml.grade_forecast(grades(spark, root).enriched)


def zone_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Raw zone spellings folded into each zone member."""
    return qa.zone_spellings(sources(spark, root).zones)


def late_mark_edits(spark: SparkSession, root: str, days: float = 30.0) -> DataFrame:
    """Marks edited more than ``days`` after their assessment was created."""
    src = sources(spark, root)
    return qa.late_mark_edits(src.grid_lines, src.grids, days)


def holiday_days(spark: SparkSession, root: str) -> DataFrame:
    """Every announced holiday date with the name that wins where announcements overlap."""
    return cal.announced_holidays(sources(spark, root).holidays)


def teacher_load(spark: SparkSession, root: str) -> DataFrame:
    """Marks entered per assessment and week, with the teacher in charge."""
    src = sources(spark, root)
    return cl.teacher_load(src.grid_lines, src.grids, src.grid_staff)


def report_cards(spark: SparkSession, root: str) -> DataFrame:
    """Each pupil's mean per subject and term, set against the class."""
    src = sources(spark, root)
    placed = gr.placed_grids(src.grids, src.study_plans, src.school_periods, src.school_years)
    return cl.report_cards(src.grid_lines, placed, src.grid_staff)


def class_council_report(spark: SparkSession, root: str, year_name: str = EXAMPLE_YEAR) -> DataFrame:
    """Attendance and results of every class and term of a school year, for the class council."""
    m = attendance(spark, root)
    src = m.src
    years = src.school_years.where(F.col("description") == year_name).select(F.col("oid").alias("year_natural_key"))
    placed = (gr.placed_grids(src.grids, src.study_plans, src.school_periods, src.school_years)
              .where(F.col("semester_code").isin("S1", "S2", "S3")).join(F.broadcast(years), "year_natural_key", "left_semi"))
    days = cl.class_attendance(src.enrolments, m.pupils, m.inputs.seen, [d for _, d in m.inputs.span])
    return cl.class_council_report(days, cl.class_results(src.grid_lines, placed, src.grid_staff))


def absence_cube(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Absence totals for every choice of the dashboard's list filters, after a nightly run."""
    wh = warehouse(spark, folder)
    run_nightly(wh, sources(spark, root))
    return rp.absence_cube(wh.table("mart_attendance"))


def warehouse_profile(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Profile of every stored column after a nightly run, for those who write statements for ``adhoc_sql``."""
    wh = warehouse(spark, folder)
    run_nightly(wh, sources(spark, root))
    return qa.column_profile({name: wh.table(name) for name in TABLES})
