"""College tables: cleaned and linked, with class enrolment and admissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.sources.tables import read_table
from wavelake.sources.warehouse import Warehouse

NAMESPACE = "college_clean"


def clean_classes(classes: DataFrame) -> DataFrame:
    """One row per class, its title without surrounding spaces."""
    return classes.dropDuplicates(["class_id"]).withColumn("title", F.trim("title"))


def clean_students(students: DataFrame) -> DataFrame:
    """One row per student, the major trimmed and in lower case."""
    return students.dropDuplicates(["student_id"]).withColumn("major", F.lower(F.trim("major")))


def clean_applicants(applicants: DataFrame) -> DataFrame:
    """One row per applicant, major and decision trimmed and in lower case."""
    return applicants.dropDuplicates(["applicant_id"]).withColumns(
        {c: F.lower(F.trim(c)) for c in ("intended_major", "decision")})


def enrolments(students: DataFrame) -> DataFrame:
    """Distinct pairs of student and class; NULL entries name no class."""
    pairs = students.select("student_id", F.explode("enrolled_class_ids").alias("class_id"))
    return pairs.where(F.col("class_id").isNotNull()).distinct()


def enrolment_by_class(classes: DataFrame, students: DataFrame) -> DataFrame:
    """Students per class against its capacity; seats_left is negative when over-full."""
    taken = enrolments(students).groupBy("class_id").agg(F.count(F.lit(1)).alias("enrolled"))
    rows = classes.select("class_id", "course_code", "term", "capacity").dropDuplicates(["class_id"])
    return rows.join(taken, "class_id", "left").withColumn(
        "enrolled", F.coalesce("enrolled", F.lit(0))).withColumn(
        "seats_left", F.col("capacity") - F.col("enrolled"))


def class_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled students against capacity for every class."""
    return enrolment_by_class(read_table(spark, data_dir, "college_classes"),
                              read_table(spark, data_dir, "current_students"))


def yield_by_major(applicants: DataFrame) -> DataFrame:
    """Applicants, admitted and enrolled ones per term and intended major (NULL is a group)."""
    admitted = F.col("decision") == "admit"
    return clean_applicants(applicants).groupBy("admit_term", F.col("intended_major").alias("major")).agg(
        F.count(F.lit(1)).alias("applicants"), F.count_if(admitted).alias("admitted"),
        F.count_if(admitted & F.col("student_id").isNotNull()).alias("enrolled")).withColumn(
        "yield", F.when(F.col("admitted") > 0, F.col("enrolled") / F.col("admitted")))


def admissions_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applicants were admitted and how many of those enrolled."""
    return yield_by_major(read_table(spark, data_dir, "new_students"))


def refresh_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the four clean tables and the links that lead nowhere, and report their sizes.

    Rows with a broken link stay in their table and are listed in ``broken_links``.
    """
    wh = Warehouse.for_input(spark, data_dir)
    students = wh.save(clean_students(read_table(spark, data_dir, "current_students")), NAMESPACE, "students")
    stored = {
        "classes": wh.save(clean_classes(read_table(spark, data_dir, "college_classes")), NAMESPACE, "classes"),
        "students": students,
        "enrolments": wh.save(enrolments(students), NAMESPACE, "enrolments"),
        "applicants": wh.save(clean_applicants(read_table(spark, data_dir, "new_students")), NAMESPACE, "applicants"),
    }
    no_class = stored["enrolments"].join(stored["classes"], "class_id", "left_anti").select(
        F.lit("enrolments").alias("table_name"), F.col("student_id").alias("row_id"), F.col("class_id").alias("missing_id"))
    no_student = stored["applicants"].where(F.col("student_id").isNotNull()).join(
        students, "student_id", "left_anti").select(F.lit("applicants"), "applicant_id", "student_id")
    broken = wh.save(no_class.union(no_student), NAMESPACE, "broken_links")
    sizes = None
    for name, rows in stored.items():
        size = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.union(size)
    links = broken.groupBy("table_name").agg(F.count(F.lit(1)).alias("broken_links"))
    return sizes.join(links, "table_name", "left").select(
        "table_name", "rows", F.coalesce("broken_links", F.lit(0)).alias("broken_links"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_ENROLMENTS = """(SELECT DISTINCT student_id, class_id
  FROM (SELECT student_id, unnest(enrolled_class_ids) AS class_id FROM current_students)
  WHERE class_id IS NOT NULL)"""

CLASS_ENROLMENT_SQL = f"""
SELECT c.class_id, c.course_code, c.term, c.capacity, COUNT(e.student_id) AS enrolled,
       c.capacity - COUNT(e.student_id) AS seats_left
FROM (SELECT DISTINCT class_id, course_code, term, capacity FROM college_classes) c
LEFT JOIN {_ENROLMENTS} e ON e.class_id = c.class_id
GROUP BY c.class_id, c.course_code, c.term, c.capacity"""

ADMISSIONS_YIELD_SQL = """
SELECT admit_term, lower(trim(intended_major)) AS major, COUNT(*) AS applicants,
       COUNT(*) FILTER (WHERE lower(trim(decision)) = 'admit') AS admitted,
       COUNT(student_id) FILTER (WHERE lower(trim(decision)) = 'admit') AS enrolled,
       CASE WHEN COUNT(*) FILTER (WHERE lower(trim(decision)) = 'admit') > 0
            THEN COUNT(student_id) FILTER (WHERE lower(trim(decision)) = 'admit')
                 / COUNT(*) FILTER (WHERE lower(trim(decision)) = 'admit') END AS yield
FROM (SELECT DISTINCT * FROM new_students)
GROUP BY 1, 2"""

REFRESH_COLLEGE_SQL = f"""
SELECT 'classes' AS table_name, COUNT(DISTINCT class_id) AS rows, 0 AS broken_links FROM college_classes
UNION ALL SELECT 'students', COUNT(DISTINCT student_id), 0 FROM current_students
UNION ALL SELECT 'enrolments', COUNT(*),
  COUNT(*) FILTER (WHERE class_id NOT IN (SELECT class_id FROM college_classes)) FROM {_ENROLMENTS}
UNION ALL SELECT 'applicants', COUNT(DISTINCT applicant_id), COUNT(DISTINCT applicant_id) FILTER (
  WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM current_students)) FROM new_students"""
