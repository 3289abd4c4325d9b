"""Healthcare star: staged tables, keyed dimensions, a 90-day calendar and the
admission fact, with the reports that read it.

An admission enters the fact when its patient, doctor, hospital and
department ids each equal an id on file as exact text (case and blanks
matter, NULL never matches) and its admission date lies in the calendar.
Every other staged admission is returned as dropped, with the reason, so that
staged = loaded + dropped always holds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.calendar import date_dimension
from starkit.operators.quality import row_counts
from starkit.operators.keys import assign_keys, load_dimension
from starkit.session import run_folder, write_table, write_tables
from starkit.sources.tables import read_table

CALENDAR_START = dt.date(2026, 1, 1)
CALENDAR_DAYS = 90
CALENDAR_END = CALENDAR_START + dt.timedelta(days=CALENDAR_DAYS - 1)

# (dimension table, natural key, surrogate key) referenced by admissions.
ADMISSION_LOOKUPS = [
    ("patients", "patient_id", "patient_key"),
    ("doctors", "doctor_id", "doctor_key"),
    ("hospitals", "hospital_id", "hospital_key"),
    ("departments", "department_id", "department_key"),
]
# Reference tables the data keeps small (fixed row counts in the thousands at most).
SMALL_DIMENSIONS = {"doctors", "hospitals", "departments", "treatments"}


def staged(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table without verbatim repeats."""
    return read_table(spark, root, name).distinct()


def stay_days(admitted: str = "admission_date", discharged: str = "discharge_date"):
    """Days from admission to discharge; NULL while still admitted, negative if reversed."""
    return F.datediff(F.col(discharged), F.col(admitted)).cast("bigint")


def _in_calendar(col: str):
    return F.col(col).between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))


def classified_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Staged admissions with ``drop_reason`` (NULL for rows that enter the fact).

    Each lookup is a left join against the distinct ids of a dimension with a
    presence marker. One pass both loads and explains the drops.
    """
    adm = staged(spark, root, "admissions")
    reason = None
    for table, nat, _ in ADMISSION_LOOKUPS:
        ids = read_table(spark, root, table).select(nat).distinct().withColumn(f"_has_{nat}", F.lit(True))
        adm = adm.join(ids, nat, "left")
    checks = [(f"_has_{nat}", f"unknown {nat}") for _, nat, _ in ADMISSION_LOOKUPS]
    for flag, text in checks:
        cond = F.col(flag).isNull()
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    reason = reason.when(~_in_calendar("admission_date"), F.lit("admission date outside calendar"))
    return adm.withColumn("drop_reason", reason).drop(*[f for f, _ in checks])


def admission_fact(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The admission fact on natural ids, with count = 1 and length of stay.

    Rows sharing an admission_id are verbatim copies, so only the columns a
    report reads (plus the id and the lookup keys) are selected before the
    distinct. Semi joins keep admissions whose ids exist; the calendar test
    is pushed into the Parquet scan.
    """
    cols = ["admission_id", *[nat for _, nat, _ in ADMISSION_LOOKUPS], "admission_date"]
    if not columns or "length_of_stay" in columns or "discharge_date" in columns:
        cols.append("discharge_date")
    adm = read_table(spark, root, "admissions").where(_in_calendar("admission_date")).select(*cols).distinct()
    for table, nat, _ in ADMISSION_LOOKUPS:
        ids = read_table(spark, root, table).select(nat)
        adm = adm.join(ids, nat, "left_semi")
    adm = adm.withColumn("admission_count", F.lit(1).cast("bigint"))
    if "discharge_date" in cols:
        adm = adm.withColumn("length_of_stay", stay_days())
    return adm


FACT_SQL_CTE = """
stg AS (SELECT DISTINCT * FROM admissions),
fact AS (
  SELECT *, datediff('day', admission_date, discharge_date) AS los FROM stg
  WHERE patient_id IN (SELECT patient_id FROM patients) AND doctor_id IN (SELECT doctor_id FROM doctors)
    AND hospital_id IN (SELECT hospital_id FROM hospitals) AND department_id IN (SELECT department_id FROM departments)
    AND admission_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31')
"""

HEALTHCARE_ADMISSIONS_BUILD_SQL = "WITH " + FACT_SQL_CTE + """
SELECT admission_id, patient_id, doctor_id, hospital_id, department_id,
       CAST(strftime(admission_date, '%Y%m%d') AS INT) AS date_key, CAST(1 AS BIGINT) AS admission_count,
       CAST(los AS BIGINT) AS length_of_stay
FROM fact
"""


@dataclass
class AdmissionsStar:
    """Everything one build writes, read back from the written tables."""

    staging: dict[str, DataFrame]
    dimensions: dict[str, DataFrame]
    calendar: DataFrame
    fact: DataFrame
    fact_natural: DataFrame
    dropped: DataFrame
    row_counts: DataFrame
    control_totals: DataFrame


def build_admissions_star(spark: SparkSession, root: str, out: str | None = None) -> AdmissionsStar:
    """Load the healthcare star into ``out`` (a fresh run folder by default)."""
    out = out or run_folder(spark, "admissions_star")
    stg = write_tables(
        {
            name: (staged(spark, root, name), f"{out}/stg_{name}")
            for name in ["patients", "doctors", "hospitals", "departments", "treatments", "admissions"]
        }
    )
    keyed_dims = {}
    for name, nat in [
        ("patients", "patient_id"),
        ("doctors", "doctor_id"),
        ("hospitals", "hospital_id"),
        ("departments", "department_id"),
        ("treatments", "treatment_id"),
    ]:
        key = nat.replace("_id", "_key")
        keyed = load_dimension(stg[name], nat, key, bounded=name in SMALL_DIMENSIONS)
        keyed_dims[name] = (keyed, f"{out}/dim_{name.rstrip('s')}")
    keyed_dims["calendar"] = (date_dimension(spark, CALENDAR_START, CALENDAR_DAYS), f"{out}/dim_date")
    dims = write_tables(keyed_dims)
    calendar = dims.pop("calendar")

    adm = stg["admissions"]
    for table, nat, key in ADMISSION_LOOKUPS:
        lookup = dims[table].select(nat, key)
        adm = adm.join(lookup, nat, "left")
    cal = calendar.select(F.col("full_date").alias("admission_date"), "date_key")
    adm = adm.join(cal, "admission_date", "left")
    reason = None
    for _, nat, key in ADMISSION_LOOKUPS:
        cond = F.col(key).isNull()
        reason = F.when(cond, F.lit(f"unknown {nat}")) if reason is None else reason.when(cond, F.lit(f"unknown {nat}"))
    reason = reason.when(F.col("date_key").isNull(), F.lit("admission date outside calendar"))
    classified = write_table(
        adm.withColumn("drop_reason", reason)
        .withColumn("admission_count", F.lit(1).cast("bigint"))
        .withColumn("length_of_stay", stay_days()),
        f"{out}/stg_admissions_classified",
    )
    loaded = classified.where(F.col("drop_reason").isNull())
    keyed_fact = assign_keys(loaded, ["admission_id"], "admission_key")
    fact = write_table(
        keyed_fact.select(
            "admission_key", "admission_id", "patient_key", "doctor_key", "hospital_key", "department_key",
            "date_key", "admission_count", "length_of_stay",
        ),
        f"{out}/fact_admission",
    )
    dropped = classified.where(F.col("drop_reason").isNotNull()).select(*stg["admissions"].columns, "drop_reason")
    written = {**{f"stg_{k}": v for k, v in stg.items()}, **{f"dim_{k}": v for k, v in dims.items()}}
    written.update({"dim_date": calendar, "fact_admission": fact})
    audits = write_tables(
        {
            "row_counts": (row_counts(written), f"{out}/row_counts"),
            "control_totals": (control_totals_of(classified), f"{out}/control_totals"),
        }
    )
    fact_natural = loaded.select(
        "admission_id", "patient_id", "doctor_id", "hospital_id", "department_id", "date_key",
        "admission_count", "length_of_stay",
    )
    return AdmissionsStar(
        stg, dims, calendar, fact, fact_natural, dropped, audits["row_counts"], audits["control_totals"]
    )


def control_totals_of(classified: DataFrame) -> DataFrame:
    """Staged, loaded and dropped rows and the measure sums, from classified staging rows."""
    in_fact = F.col("drop_reason").isNull()
    return classified.agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(in_fact).alias("fact_rows"),
        F.count_if(~in_fact).alias("dropped_rows"),
        F.sum(F.when(in_fact, F.lit(1))).cast("bigint").alias("admission_count"),
        F.sum(F.when(in_fact, stay_days())).cast("bigint").alias("total_length_of_stay"),
    )


def healthcare_admissions_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the healthcare star; return the fact on natural ids."""
    return build_admissions_star(spark, root).fact_natural


ADMISSIONS_DROPPED_SQL = """
WITH stg AS (SELECT DISTINCT * FROM admissions)
SELECT * FROM (SELECT *, CASE
    WHEN patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown patient_id'
    WHEN doctor_id IS NULL OR doctor_id NOT IN (SELECT doctor_id FROM doctors) THEN 'unknown doctor_id'
    WHEN hospital_id IS NULL OR hospital_id NOT IN (SELECT hospital_id FROM hospitals) THEN 'unknown hospital_id'
    WHEN department_id IS NULL OR department_id NOT IN (SELECT department_id FROM departments) THEN 'unknown department_id'
    WHEN admission_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' THEN 'admission date outside calendar'
  END AS drop_reason
FROM stg)
WHERE drop_reason IS NOT NULL
ORDER BY admission_id
"""


def admissions_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Staged admissions the fact load left out, with the first check each one failed."""
    cols = read_table(spark, root, "admissions").columns
    return (
        classified_admissions(spark, root)
        .where(F.col("drop_reason").isNotNull())
        .select(*cols, "drop_reason")
        .orderBy("admission_id")
    )


AUDIT_CONTROL_TOTALS_SQL = "WITH " + FACT_SQL_CTE + """
SELECT (SELECT count(*) FROM stg)::BIGINT AS staged_rows, (SELECT count(*) FROM fact)::BIGINT AS fact_rows,
       ((SELECT count(*) FROM stg) - (SELECT count(*) FROM fact))::BIGINT AS dropped_rows,
       (SELECT count(*) FROM fact)::BIGINT AS admission_count,
       (SELECT sum(los) FROM fact)::BIGINT AS total_length_of_stay
"""


def audit_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the admission fact load: staged = fact + dropped."""
    return control_totals_of(classified_admissions(spark, root))


# ---------------------------------------------------------------- reports


def _named(fact: DataFrame, spark: SparkSession, root: str, table: str, nat: str, name: str) -> DataFrame:
    names = read_table(spark, root, table).select(nat, name)
    return fact.join(names, nat)


ADMISSIONS_BY_HOSPITAL_SQL = "WITH " + FACT_SQL_CTE + """
SELECT f.hospital_id, h.hospital_name, count(*)::BIGINT AS admissions
FROM fact f JOIN hospitals h USING (hospital_id)
GROUP BY f.hospital_id, h.hospital_name ORDER BY admissions DESC, f.hospital_id
"""


def admissions_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact admissions per hospital, most first."""
    per = admission_fact(spark, root, "hospital_id").groupBy("hospital_id").agg(F.count(F.lit(1)).alias("admissions"))
    return (
        _named(per, spark, root, "hospitals", "hospital_id", "hospital_name")
        .select("hospital_id", "hospital_name", "admissions")
        .orderBy(F.col("admissions").desc(), "hospital_id")
    )


ADMISSIONS_BY_DEPARTMENT_SQL = "WITH " + FACT_SQL_CTE + """
SELECT f.department_id, d.department_name, count(*)::BIGINT AS admissions
FROM fact f JOIN departments d USING (department_id)
GROUP BY f.department_id, d.department_name ORDER BY admissions DESC, f.department_id
"""


def admissions_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact admissions per department, most first."""
    per = admission_fact(spark, root, "department_id").groupBy("department_id").agg(F.count(F.lit(1)).alias("admissions"))
    return (
        _named(per, spark, root, "departments", "department_id", "department_name")
        .select("department_id", "department_name", "admissions")
        .orderBy(F.col("admissions").desc(), "department_id")
    )


ADMISSIONS_BY_DOCTOR_SQL = "WITH " + FACT_SQL_CTE + """
SELECT f.doctor_id, d.doctor_name, count(*)::BIGINT AS admissions
FROM fact f JOIN doctors d USING (doctor_id)
GROUP BY f.doctor_id, d.doctor_name ORDER BY admissions DESC, f.doctor_id
"""


def admissions_by_doctor(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact admissions per doctor (namesakes apart), most first."""
    per = admission_fact(spark, root, "doctor_id").groupBy("doctor_id").agg(F.count(F.lit(1)).alias("admissions"))
    return (
        _named(per, spark, root, "doctors", "doctor_id", "doctor_name")
        .select("doctor_id", "doctor_name", "admissions")
        .orderBy(F.col("admissions").desc(), "doctor_id")
    )


ADMISSIONS_BY_MONTH_SQL = "WITH " + FACT_SQL_CTE + """
SELECT strftime(admission_date, '%Y-%m') AS month, count(*)::BIGINT AS admissions
FROM fact GROUP BY month ORDER BY month
"""


def admissions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Number of fact admissions per calendar month (yyyy-MM) of admission."""
    return (
        admission_fact(spark, root, "admission_date")
        .groupBy(F.date_format("admission_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("admissions"))
        .orderBy("month")
    )


AVERAGE_STAY_SQL = "WITH " + FACT_SQL_CTE + """
SELECT avg(los)::DOUBLE AS avg_length_of_stay FROM fact
"""


def average_stay(spark: SparkSession, root: str) -> DataFrame:
    """Mean length of stay over fact admissions with a discharge date."""
    return admission_fact(spark, root, "length_of_stay").agg(F.avg("length_of_stay").cast("double").alias("avg_length_of_stay"))


STAY_BY_HOSPITAL_SQL = "WITH " + FACT_SQL_CTE + """
SELECT f.hospital_id, h.hospital_name, sum(los)::BIGINT AS total_days, avg(los)::DOUBLE AS avg_days
FROM fact f JOIN hospitals h USING (hospital_id)
GROUP BY f.hospital_id, h.hospital_name ORDER BY total_days DESC NULLS LAST, f.hospital_id
"""


def stay_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Total and mean patient days per hospital, by total days descending."""
    per = (
        admission_fact(spark, root, "hospital_id", "length_of_stay")
        .groupBy("hospital_id")
        .agg(F.sum("length_of_stay").cast("bigint").alias("total_days"), F.avg("length_of_stay").alias("avg_days"))
    )
    return (
        _named(per, spark, root, "hospitals", "hospital_id", "hospital_name")
        .select("hospital_id", "hospital_name", "total_days", "avg_days")
        .orderBy(F.col("total_days").desc_nulls_last(), "hospital_id")
    )


ADMISSIONS_WIDE_SQL = "WITH " + FACT_SQL_CTE + """
SELECT f.admission_id, p.patient_name, d.doctor_name, h.hospital_name, dp.department_name,
       f.admission_date, f.discharge_date, los::BIGINT AS length_of_stay
FROM fact f JOIN (SELECT DISTINCT * FROM patients) p USING (patient_id) JOIN doctors d USING (doctor_id)
JOIN hospitals h USING (hospital_id) JOIN departments dp USING (department_id)
"""


def admissions_wide(spark: SparkSession, root: str) -> DataFrame:
    """One readable row per fact admission with names, dates and stay."""
    fact = admission_fact(spark, root)
    patients = staged(spark, root, "patients").select("patient_id", "patient_name")
    wide = fact.join(patients, "patient_id")
    for table, nat, name in [
        ("doctors", "doctor_id", "doctor_name"),
        ("hospitals", "hospital_id", "hospital_name"),
        ("departments", "department_id", "department_name"),
    ]:
        wide = _named(wide, spark, root, table, nat, name)
    return wide.select(
        "admission_id", "patient_name", "doctor_name", "hospital_name", "department_name",
        "admission_date", "discharge_date", "length_of_stay",
    )


PATIENT_DIMENSION_LOAD_SQL = """
SELECT row_number() OVER (ORDER BY patient_id)::BIGINT AS patient_key, patient_id, patient_name, gender, city, state
FROM (SELECT DISTINCT * FROM patients) ORDER BY patient_key
"""


def patient_dimension_load(spark: SparkSession, root: str) -> DataFrame:
    """Patient dimension with dense surrogate keys in ascending patient_id order.

    A later load passes this dimension as ``existing`` to ``load_dimension``,
    which keys only new patients, after the current maximum.
    """
    dim = load_dimension(staged(spark, root, "patients"), "patient_id", "patient_key")
    return dim.select("patient_key", "patient_id", "patient_name", "gender", "city", "state").orderBy("patient_key")
