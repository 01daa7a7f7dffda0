"""Facilities under common control, directly or through chains of shared majority owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.session import materialize

#: An owner with at least this percentage controls a facility.
MAJORITY = 50

_PERCENTAGE = r"^ *([0-9]+(?:[.][0-9]+)?)% *$"


def majority_links(ownership: DataFrame, majority: float = MAJORITY) -> DataFrame:
    """Distinct facilities ``ccn`` and the organisations that hold a majority of them.

    People are left out, as different people share names.
    """
    share = F.regexp_extract("ownership_percentage", _PERCENTAGE, 1).try_cast("double")
    return ownership.where((F.col("owner_type") != "Individual") & F.col("owner_name").isNotNull() & (share >= majority)).select("ccn", "owner_name").distinct()


def ownership_networks(ownership: DataFrame, majority: float = MAJORITY) -> DataFrame:
    """Per facility its network, named by the smallest facility id in it, with the network's facilities and owners.

    Facilities hand the smallest id they know of to their owners and get back
    the smallest of all their owners' facilities.  Each then takes over what
    the facility of that id knows, so long chains shrink quickly.  A facility
    without links is a network of its own.
    """
    links = materialize(majority_links(ownership, majority))
    known = links.select("ccn", F.col("ccn").alias("network_id")).distinct()
    changed = True
    while changed:
        per_owner = links.join(known, "ccn").groupBy("owner_name").agg(F.min("network_id").alias("_near"))
        near = materialize(links.join(per_owner, "owner_name").groupBy("ccn").agg(F.min("_near").alias("_near")))
        onward = near.select(F.col("ccn").alias("_near"), F.col("_near").alias("_next"))
        step = materialize(near.join(onward, "_near").join(known, "ccn").select("ccn", F.col("_next").alias("network_id"), F.col("network_id").alias("_before")))
        changed = not step.where("network_id <> _before").isEmpty()
        known = step.select("ccn", "network_id")
    facilities = ownership.select("ccn").distinct().join(known, "ccn", "left").withColumn("network_id", F.coalesce("network_id", "ccn"))
    sizes = facilities.groupBy("network_id").agg(F.count("*").alias("facilities"))
    owners = links.join(known, "ccn").select("network_id", "owner_name").distinct().groupBy("network_id").agg(F.count("*").alias("owners"))
    counted = facilities.join(sizes, "network_id").join(owners, "network_id", "left")
    return counted.select("ccn", "network_id", "facilities", F.coalesce("owners", F.lit(0)).alias("owners"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests.
# ---------------------------------------------------------------------------

OWNERSHIP_NETWORKS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT ccn, owner_name FROM ownership
  WHERE owner_type <> 'Individual' AND owner_name IS NOT NULL
    AND TRY_CAST(regexp_extract(ownership_percentage, '{_PERCENTAGE}', 1) AS DOUBLE) >= {MAJORITY}
),
reach AS (
  SELECT DISTINCT ccn, ccn AS other FROM ownership
  UNION SELECT r.ccn, b.ccn FROM reach r JOIN links a ON r.other = a.ccn JOIN links b ON a.owner_name = b.owner_name
)
SELECT r.ccn, min(other) AS network_id, count(DISTINCT other) AS facilities, count(DISTINCT owner_name) AS owners
FROM reach r LEFT JOIN links l ON r.other = l.ccn GROUP BY r.ccn"""
