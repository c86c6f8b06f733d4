"""A two-week forecast of daily new cases per country, with a test on the last known days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiframe.operators.repair import country_days, repaired_series


def daily_cases(current: DataFrame, last_day: Column) -> DataFrame:
    """New cases per country and calendar day of the repaired series up to ``last_day``."""
    w = Window.partitionBy("country_region").orderBy("obs_date")
    return country_days(repaired_series(current.where(F.col("obs_date") <= last_day), last_day)).select(
        "country_region", "obs_date", (F.col("confirmed") - F.lag("confirmed", 1, 0).over(w)).alias("new_cases"))


def trend_forecast(days: DataFrame, last_day: Column, horizon: int = 14, damping: float = 0.25) -> DataFrame:
    """(country_region, obs_date, forecast_new_cases) for the ``horizon`` days after ``last_day``.

    The mean of a country's last seven days is carried on, with a share (``damping``) of the
    growth since the week before; weekly growth counts as at most a doubling or halving,
    and as none where the week before had no cases.
    """
    age = F.datediff(last_day, "obs_date")
    fitted = days.where(age < 14).groupBy("country_region").agg(
        F.avg(F.when(age < 7, F.col("new_cases"))).alias("level"),
        F.avg(F.when(age >= 7, F.col("new_cases"))).alias("before"))
    growth = F.when(F.col("before") > 0, F.greatest(F.lit(0.5), F.least(F.lit(2.0), F.col("level") / F.col("before"))))
    ahead = fitted.select("country_region", "level", F.coalesce(growth, F.lit(1.0)).alias("growth"),
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return ahead.select("country_region", F.date_add(last_day, F.col("step")).alias("obs_date"),
                        (F.col("level") * F.pow("growth", F.col("step") * damping / 7)).alias("forecast_new_cases"))


def case_forecast(current: DataFrame, last_day: Column, horizon: int = 14) -> DataFrame:
    """Forecasts for the last ``horizon`` known days (``test``) and for as many after them (``future``).

    Test forecasts are fitted on the series as repaired from reports of earlier days alone, since
    the repair lowers totals by later ones.  Countries need a report before the test days.
    """
    split = F.date_sub(last_day, horizon)
    before, known = daily_cases(current, split), daily_cases(current, last_day)
    test = (trend_forecast(before, split, horizon).withColumn("part", F.lit("test"))
            .join(known.withColumnRenamed("new_cases", "actual_new_cases"), ["country_region", "obs_date"], "left"))
    future = (trend_forecast(known, last_day, horizon)
              .join(test.select("country_region").distinct(), "country_region", "left_semi")
              .withColumns({"part": F.lit("future"), "actual_new_cases": F.lit(None).cast("long")}))
    return test.unionByName(future).select("country_region", "obs_date", "part", "forecast_new_cases", "actual_new_cases")
