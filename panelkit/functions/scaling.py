"""Per-capita scaling rules.

Two rules exist.  The guarded rule treats a null or zero population as 1, so a
value is never lost (it is inflated instead).  The plain rule gives null for a
null or zero population, so one bad denominator cannot distort a statistic.
Rate metrics are already relative and are left unscaled by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER = 1_000_000.0

# Metrics that are already ratios and are not divided by population.
RATE_METRICS = ("reproduction_rate", "positive_rate", "tests_per_case")

# The sixteen metrics a dashboard can ask for: twelve counts, doses per
# hundred (handled like a count) and the three rates.
COUNT_METRICS = (
    "total_cases", "new_cases", "total_deaths", "new_deaths", "icu_patients",
    "hosp_patients", "total_tests", "new_tests", "total_vaccinations",
    "people_vaccinated", "people_fully_vaccinated", "new_vaccinations",
)
DASHBOARD_METRICS = COUNT_METRICS + ("vaccinations_per_hundred",) + RATE_METRICS


def per_million_guarded(value: Column, population: Column) -> Column:
    """value / population * 1e6, a null or zero population counting as 1."""
    denominator = F.coalesce(F.nullif(population, F.lit(0.0)), F.lit(1.0))
    return value / denominator * F.lit(PER)


def per_million_plain(value: Column, population: Column) -> Column:
    """value / population * 1e6, null when the population is null or zero."""
    return F.try_divide(value, F.nullif(population, F.lit(0.0))) * F.lit(PER)


def check_metric(metric: str, allowed=DASHBOARD_METRICS) -> str:
    if metric not in allowed:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(allowed)}")
    return metric
