"""Facilities over time: versions of their records, spells of low staffing, and staffing around penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.operators.models import STAFFING_DAILY_SQL, staffing_hours

#: What a facility's history keeps track of.
TRACKED = ("provider_name", "ownership_type", "number_of_certified_beds", "overall_rating", "special_focus_status")

REPORTED_HPRD = "reported_total_nurse_staffing_hours_per_resident_per_day"

#: A day is understaffed below this share of the state's average.
LOW_SHARE = 0.8

#: Days before and after a penalty, the day itself being the first one after it.
PENALTY_REACH = 91


def latest_of(rows: DataFrame, keys: list[str], columns: tuple[str, ...], *order: str) -> DataFrame:
    """Per key the ``columns`` of the row that comes last in ``order``."""
    last = F.max_by(F.struct(*columns), F.struct(*order)).alias("_last")
    return rows.groupBy(*keys).agg(last).select(*keys, "_last.*")


def _versions(records: DataFrame) -> DataFrame:
    """Join records that follow one another without a change; ``records`` has one row per ``ccn`` and ``valid_from``."""
    in_order = Window.partitionBy("ccn").orderBy("valid_from")
    tracked = F.struct(*TRACKED)
    marked = records.withColumn("_same", F.lag(tracked).over(in_order).eqNullSafe(tracked) & F.lag("valid_from").over(in_order).isNotNull())
    valid_to = F.lead("valid_from").over(in_order)
    versions = marked.where("not _same").withColumn("valid_to", valid_to)
    return versions.select("ccn", *TRACKED, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def provider_history(provider: DataFrame) -> DataFrame:
    """Every version of each facility's record, with the dates between which it held.

    A facility's record in a delivery is the one loaded last.  A delivery
    without the facility ends nothing.
    """
    records = latest_of(provider, ["ccn", "load_dt"], TRACKED, "_load_time", "_source_file", "_load_id")
    return _versions(records.withColumnRenamed("load_dt", "valid_from"))


def extend_history(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """The history after further deliveries, all of them later than those it was built from; the same as building it anew."""
    return _versions(history.select("ccn", *TRACKED, "valid_from").unionByName(provider_history(delivered).select("ccn", *TRACKED, "valid_from")))


def understaffing_spells(pbj: DataFrame, provider: DataFrame, state_averages: DataFrame) -> DataFrame:
    """Longest runs of consecutive dates on which a facility had less than LOW_SHARE of its state's staffing level."""
    # Several provider records of a state weigh a day's hours and its census alike, so days are added up before the join.
    days = staffing_hours(pbj).groupBy(F.col("provnum").alias("facility_id"), "work_date").agg((F.sum("total_nursing_hours") / F.sum("daily_census")).alias("hprd"))
    norms = latest_of(state_averages, ["state_or_nation"], (REPORTED_HPRD,), "load_dt", "_source_file", "_load_id")
    norms = norms.select(F.col("state_or_nation").alias("state"), F.col(REPORTED_HPRD).alias("state_hprd"))
    facilities = provider.select(F.col("ccn").alias("facility_id"), "state").distinct().join(norms, "state")
    low = days.join(facilities, "facility_id").where((F.col("hprd") < LOW_SHARE * F.col("state_hprd")) & F.col("work_date").isNotNull())
    # Within a spell, date and row number grow together.
    number = F.row_number().over(Window.partitionBy("facility_id", "state").orderBy("work_date"))
    spells = low.withColumn("_spell", F.date_sub("work_date", number)).groupBy("facility_id", "state", "_spell", "state_hprd")
    return spells.agg(
        F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day"), F.count("*").alias("days"), F.avg("hprd").alias("mean_hprd")
    ).select("facility_id", "state", "first_day", "last_day", "days", "mean_hprd", "state_hprd")


def staffing_around_penalties(pbj: DataFrame, provider: DataFrame, penalties: DataFrame) -> DataFrame:
    """Mean staffing and contractor share per week before and after a penalty, over all penalised facilities.

    Events and days meet by facility and stretch of PENALTY_REACH days, so
    an event meets only the days near it, and a facility with many rows a day
    has one row a day by then.
    """
    hours = staffing_hours(pbj)
    share = F.when(F.col("total_nursing_hours") > 0, F.col("total_contractor_hours") / F.col("total_nursing_hours") * 100)
    days = hours.groupBy(F.col("provnum").alias("ccn"), "work_date").agg(
        F.sum(F.col("total_nursing_hours") / F.col("daily_census")).alias("hprd"), F.count("*").alias("rows"), F.sum(share).alias("share"), F.count(share).alias("shares")
    )
    stretch = F.floor(F.unix_date("work_date") / PENALTY_REACH)
    records = provider.groupBy("ccn").agg(F.count("*").alias("records"))
    days = days.join(records, "ccn").withColumn("stretch", stretch)
    events = penalties.where("penalty_date is not null").select("ccn", "penalty_date").distinct()
    first, last = (F.floor((F.unix_date("penalty_date") + d) / PENALTY_REACH) for d in (-PENALTY_REACH, PENALTY_REACH - 1))
    near = events.withColumn("stretch", F.explode(F.sequence(first, last))).join(days, ["ccn", "stretch"])
    apart = F.datediff("work_date", "penalty_date")
    weeks = near.where(apart.between(-PENALTY_REACH, PENALTY_REACH - 1)).withColumn("week", F.floor(apart / 7).cast("int"))
    sums = [F.sum(F.col(c) * F.col("records")).alias(c) for c in ("hprd", "rows", "share", "shares")]
    per_event = weeks.groupBy("week", "ccn", "penalty_date").agg(*sums)
    per_facility = per_event.groupBy("week", "ccn").agg(F.count("*").alias("events"), *(F.sum(c).alias(c) for c in ("hprd", "rows", "share", "shares")))
    return per_facility.groupBy("week").agg(
        F.sum("events").alias("events"),
        F.count("*").alias("facilities"),
        (F.sum("hprd") / F.sum("rows")).alias("mean_hprd"),
        F.try_divide(F.sum("share"), F.sum("shares")).alias("mean_contractor_pct"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.
# ---------------------------------------------------------------------------

_TRACKED_SQL = ", ".join(TRACKED)

PROVIDER_HISTORY_SQL = f"""
WITH records AS (
  SELECT * FROM provider_info
  QUALIFY row_number() OVER (PARTITION BY ccn, load_dt ORDER BY _load_time DESC, _source_file DESC, _load_id DESC) = 1
),
marked AS (SELECT *, lag(row({_TRACKED_SQL})) OVER w IS NOT DISTINCT FROM row({_TRACKED_SQL}) AND lag(ccn) OVER w IS NOT NULL AS same
           FROM records WINDOW w AS (PARTITION BY ccn ORDER BY load_dt))
SELECT ccn, {_TRACKED_SQL}, load_dt AS valid_from, lead(load_dt) OVER w AS valid_to, lead(load_dt) OVER w IS NULL AS is_current
FROM marked WHERE NOT same WINDOW w AS (PARTITION BY ccn ORDER BY load_dt)"""

UNDERSTAFFING_SPELLS_SQL = f"""
WITH daily AS ({STAFFING_DAILY_SQL}),
norms AS (SELECT state_or_nation, arg_max(row({REPORTED_HPRD}), row(load_dt, _source_file, _load_id))[1] AS b FROM state_averages GROUP BY ALL),
days AS (SELECT facility_id, state, work_date, sum(total_nursing_hours) / sum(daily_census) AS v FROM daily GROUP BY ALL),
low AS (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY facility_id, state ORDER BY work_date) AS INTEGER) AS spell
        FROM days JOIN norms ON state = state_or_nation WHERE v < {LOW_SHARE} * b AND work_date IS NOT NULL)
SELECT facility_id, state, min(work_date) AS first_day, max(work_date) AS last_day, count(*) AS days, avg(v) AS mean_hprd, b AS state_hprd
FROM low GROUP BY facility_id, state, spell, b"""

STAFFING_AROUND_PENALTIES_SQL = f"""
WITH daily AS ({STAFFING_DAILY_SQL}),
pairs AS (
  SELECT CAST(floor((work_date - penalty_date) / 7.0) AS INTEGER) AS week, ccn, penalty_date, total_nursing_hprd, contractor_pct
  FROM (SELECT DISTINCT ccn, penalty_date FROM penalties) JOIN daily ON ccn = facility_id
  WHERE work_date - penalty_date BETWEEN -91 AND 90
)
SELECT week, count(DISTINCT (ccn, penalty_date)) AS events, count(DISTINCT ccn) AS facilities, avg(total_nursing_hprd) AS mean_hprd,
       avg(contractor_pct) AS mean_contractor_pct
FROM pairs GROUP BY week"""
