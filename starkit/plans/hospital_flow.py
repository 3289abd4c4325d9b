"""Patients in house day by day, and those who came back soon after their discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.functions.money import exact_ratio
from starkit.plans.healthcare import CALENDAR_END, CALENDAR_START
from starkit.plans.sqltext import ratio
from starkit.sources.tables import read_table

#: Days after a discharge within which a new admission is a readmission.
READMISSION_DAYS = 30

HOSPITAL_DAILY_CENSUS_SQL = """
WITH a AS (SELECT DISTINCT * FROM admissions WHERE discharge_date IS NULL OR discharge_date >= admission_date),
d AS (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-03-31', INTERVAL 1 DAY))::DATE AS day)
SELECT h.hospital_id, day, hospital_name, count(a.hospital_id) FILTER (admission_date = day)::BIGINT AS admitted,
       count(a.hospital_id) FILTER (discharge_date = day)::BIGINT AS discharged,
       count(a.hospital_id) FILTER (admission_date <= day AND (discharge_date IS NULL OR discharge_date > day))::BIGINT AS in_house
FROM hospitals h CROSS JOIN d LEFT JOIN a ON a.hospital_id = h.hospital_id AND admission_date <= day
GROUP BY ALL ORDER BY h.hospital_id, day
"""


def _admissions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "admissions").distinct()


def hospital_daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Admitted, discharged and present patients per hospital and calendar day.

    Admissions and discharges are counted per day; who is in house follows from the running
    difference. What happened before the calendar counts at its first day.
    """
    first, last = F.lit(CALENDAR_START).cast("date"), F.lit(CALENDAR_END).cast("date")
    stays = _admissions(spark, root).where("discharge_date is null or discharge_date >= admission_date")
    move = lambda day, n: F.struct(F.col(day).alias("on"), F.lit(n).alias("n"))
    moves = stays.select("hospital_id", F.inline(F.array(move("admission_date", 1), move("discharge_date", -1))))
    on_day = F.col("on") == F.col("day")
    counts = (
        moves.where(F.col("on") <= last)
        .withColumn("day", F.greatest("on", first))
        .groupBy("hospital_id", "day")
        .agg(
            F.count_if(on_day & (F.col("n") > 0)).alias("admitted"),
            F.count_if(on_day & (F.col("n") < 0)).alias("discharged"),
            F.sum("n").alias("change"),
        )
    )
    hospitals = read_table(spark, root, "hospitals").select("hospital_id", "hospital_name")
    days = hospitals.withColumn("day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy("hospital_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(counts, ["hospital_id", "day"], "left").select(
        "hospital_id",
        "day",
        "hospital_name",
        F.coalesce("admitted", F.lit(0)).alias("admitted"),
        F.coalesce("discharged", F.lit(0)).alias("discharged"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("in_house"),
    ).orderBy("hospital_id", "day")


HOSPITAL_READMISSIONS_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (
  SELECT x.hospital_id,
         EXISTS (SELECT 1 FROM a y WHERE y.patient_id = x.patient_id AND y.admission_date - x.discharge_date BETWEEN 1 AND 30) AS again,
         EXISTS (SELECT 1 FROM a y WHERE y.patient_id = x.patient_id AND y.hospital_id = x.hospital_id
                   AND y.admission_date - x.discharge_date BETWEEN 1 AND 30) AS same
  FROM a x WHERE discharge_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND discharge_date >= admission_date)
SELECT hospital_id, hospital_name, count(*)::BIGINT AS discharges, count(*) FILTER (again)::BIGINT AS readmitted,
       count(*) FILTER (same)::BIGINT AS same_hospital, {ratio('100 * count(*) FILTER (again)', 'count(*)', 2, 5)} AS readmission_pct
FROM d JOIN hospitals USING (hospital_id) GROUP BY hospital_id, hospital_name ORDER BY hospital_id
"""


def hospital_readmissions(spark: SparkSession, root: str) -> DataFrame:
    """Discharges per hospital in the calendar, and how many led to a new admission within 30 days.

    Admissions and discharges are summed per patient, hospital and day, and a window looks
    30 days ahead: no admission is paired with another.
    """
    stays = _admissions(spark, root)
    counts = lambda day, admitted, discharged: F.struct(
        F.col(day).alias("day"), F.lit(admitted).alias("admitted"), F.lit(discharged).alias("discharged")
    )
    left = (F.col("discharge_date") >= F.col("admission_date")) & F.col("discharge_date").between(CALENDAR_START, CALENDAR_END)
    events = F.when(left, F.array(counts("admission_date", 1, 0), counts("discharge_date", 0, 1)))
    days = (
        stays.select("patient_id", "hospital_id", F.inline(events.otherwise(F.array(counts("admission_date", 1, 0)))))
        .groupBy("patient_id", "hospital_id", "day")
        .agg(F.sum("admitted").alias("admitted"), F.sum("discharged").alias("discharged"))
    )
    ahead = lambda *keys: Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(1, READMISSION_DAYS)
    followed = days.select(
        "hospital_id",
        "discharged",
        (F.sum("admitted").over(ahead("patient_id")) > 0).alias("again"),
        (F.sum("admitted").over(ahead("patient_id", "hospital_id")) > 0).alias("same"),
    ).where("discharged > 0")
    per_hospital = followed.groupBy("hospital_id").agg(
        F.sum("discharged").alias("discharges"),
        F.sum(F.when(F.col("again"), F.col("discharged")).otherwise(0)).alias("readmitted"),
        F.sum(F.when(F.col("same"), F.col("discharged")).otherwise(0)).alias("same_hospital"),
    )
    names = read_table(spark, root, "hospitals").select("hospital_id", "hospital_name")
    share = exact_ratio((F.col("readmitted") * 100).cast("decimal(22,2)"), "discharges", 2, 5).alias("readmission_pct")
    return per_hospital.join(names, "hospital_id").select(
        "hospital_id", "hospital_name", "discharges", "readmitted", "same_hospital", share
    ).orderBy("hospital_id")
