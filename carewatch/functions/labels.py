"""Label rules shared by the models, marts and reports.

Each rule is a Column expression; a NULL input falls through to the last
(least favourable) label, as the model definitions do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Benchmark categories of the monthly staffing mart.
AT_OR_ABOVE = "At or Above Benchmark"
SLIGHTLY_BELOW = "Slightly Below Benchmark"
SIGNIFICANTLY_BELOW = "Significantly Below Benchmark"
BENCHMARK_CATEGORIES = (AT_OR_ABOVE, SLIGHTLY_BELOW, SIGNIFICANTLY_BELOW)

# Quality tiers by overall star rating.
QUALITY_TIERS = ("High Quality", "Medium Quality", "Low Quality", "Very Low Quality")

# Staffing-quality quadrants.
QUADRANTS = (
    "High Staffing, High Quality",
    "High Staffing, Low Quality",
    "Low Staffing, High Quality",
    "Low Staffing, Low Quality",
)

# Staffing flexibility and occupancy utilisation labels.
FLEXIBILITY = ("High Flexibility", "Medium Flexibility", "Low Flexibility")
UTILIZATION = ("High Utilization", "Medium Utilization", "Low Utilization")

# Workforce staffing models by contractor share.
STAFFING_MODELS = ("Contractor Dependent", "Mixed Model", "Primarily Employee", "Employee Only")

# Risk categories, most severe first.
RISK_CATEGORIES = ("Critical Risk", "High Risk", "Medium Risk", "Low Risk", "Minimal Risk")

# Risk flag columns and their display labels, in the same order.
RISK_FLAGS = (
    "risk_low_staffing",
    "risk_high_turnover",
    "risk_low_rating",
    "risk_high_penalties",
    "risk_high_readmissions",
    "risk_abuse_deficiencies",
)
RISK_FACTOR_LABELS = (
    "Low Staffing",
    "High Turnover",
    "Low Rating",
    "High Penalties",
    "High Readmissions",
    "Abuse Deficiencies",
)

# US state codes plus DC and the territories accepted for provider records.
STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC", "PR", "VI", "GU", "AS",
)


def benchmark_category(value: Column, benchmark: Column) -> Column:
    """At or above the benchmark, at least 90 % of it, or significantly below (NULL included)."""
    return (
        F.when(value >= benchmark, AT_OR_ABOVE)
        .when(value >= benchmark * 0.9, SLIGHTLY_BELOW)
        .otherwise(SIGNIFICANTLY_BELOW)
    )


def quality_tier(rating: Column) -> Column:
    """Quality tier by overall rating: >= 4 High, >= 3 Medium, >= 2 Low, else Very Low."""
    return (
        F.when(rating >= 4, QUALITY_TIERS[0])
        .when(rating >= 3, QUALITY_TIERS[1])
        .when(rating >= 2, QUALITY_TIERS[2])
        .otherwise(QUALITY_TIERS[3])
    )


def staffing_quality_quadrant(hprd: Column, rating: Column) -> Column:
    """Quadrant from reported HPRD (>= 4.0) and overall rating (>= 4); a NULL gives Low, Low."""
    return (
        F.when((hprd >= 4.0) & (rating >= 4), QUADRANTS[0])
        .when((hprd >= 4.0) & (rating < 4), QUADRANTS[1])
        .when((hprd < 4.0) & (rating >= 4), QUADRANTS[2])
        .otherwise(QUADRANTS[3])
    )


def staffing_flexibility(high_minus_low: Column) -> Column:
    """Flexibility by the high-minus-low-occupancy HPRD gap: > 0.5 High, > 0.2 Medium, else Low."""
    return (
        F.when(high_minus_low > 0.5, FLEXIBILITY[0])
        .when(high_minus_low > 0.2, FLEXIBILITY[1])
        .otherwise(FLEXIBILITY[2])
    )


def occupancy_utilization(avg_occupancy: Column) -> Column:
    """Utilisation by mean occupancy: >= 85 High, >= 70 Medium, else Low."""
    return (
        F.when(avg_occupancy >= 85, UTILIZATION[0])
        .when(avg_occupancy >= 70, UTILIZATION[1])
        .otherwise(UTILIZATION[2])
    )


def staffing_model(contractor_pct: Column) -> Column:
    """Staffing model by contractor share: >= 50, >= 25, >= 10, else Employee Only."""
    return (
        F.when(contractor_pct >= 50, STAFFING_MODELS[0])
        .when(contractor_pct >= 25, STAFFING_MODELS[1])
        .when(contractor_pct >= 10, STAFFING_MODELS[2])
        .otherwise(STAFFING_MODELS[3])
    )


def risk_category(score: Column) -> Column:
    """Risk category by score: >= 4 Critical, 3 High, 2 Medium, 1 Low, 0 Minimal."""
    return (
        F.when(score >= 4, RISK_CATEGORIES[0])
        .when(score == 3, RISK_CATEGORIES[1])
        .when(score == 2, RISK_CATEGORIES[2])
        .when(score == 1, RISK_CATEGORIES[3])
        .otherwise(RISK_CATEGORIES[4])
    )


def intervention_priority(category: Column) -> Column:
    """Priority 1, 2, 3 for Critical, High, Medium risk, else 4."""
    return (
        F.when(category == RISK_CATEGORIES[0], 1)
        .when(category == RISK_CATEGORIES[1], 2)
        .when(category == RISK_CATEGORIES[2], 3)
        .otherwise(4)
    )


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it fails or is NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def category_rank(category: Column, order: tuple[str, ...]) -> Column:
    """Position of a label in ``order`` (0-based); unknown labels sort last."""
    expr = F.when(F.lit(False), F.lit(0))
    for i, label in enumerate(order):
        expr = expr.when(category == label, F.lit(i))
    return expr.otherwise(F.lit(len(order)))
