"""Each week's local outbreaks, from the case reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiframe.operators import outbreaks
from epiframe.operators.series import PLACE, current_series
from epiframe.plans.situation import SQL_REPAIRED, repaired
from epiframe.plans.trends import series
from epiframe.session import work_path
from epiframe.sql_text import SQL_CURRENT


def local_outbreaks_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Groups of neighbouring places whose weekly new cases at least doubled, across borders too.

    Writes ``hot_places``, the places with such growth, and ``outbreak_places``,
    the same with the outbreak that each belongs to; returns one row per Sunday and outbreak.
    """
    out = out_dir or work_path(spark, "local_outbreaks_job")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    current = current_series(series(spark, data_dir), columns=[*PLACE, "obs_date", "lat", "long"])
    hot = outbreaks.located(outbreaks.hot_places(repaired(spark, data_dir)), outbreaks.latest_positions(current))
    places = outbreaks.outbreak_places(written(hot, "hot_places"))
    return outbreaks.outbreak_summary(written(places, "outbreak_places"))


SQL_LOCAL_OUTBREAKS = f"""
WITH RECURSIVE t AS (
  SELECT country_region, province_state, obs_date, coalesce(confirmed, 0) AS total FROM ({SQL_REPAIRED}) r),
n AS (SELECT *, total - lag(total, 7, 0) OVER (PARTITION BY country_region, province_state ORDER BY obs_date) AS new_cases FROM t),
w AS (SELECT *, lag(new_cases, 7, 0) OVER (PARTITION BY country_region, province_state ORDER BY obs_date) AS previous FROM n),
p AS (SELECT country_region, province_state, arg_max(radians(lat), obs_date) AS lat, arg_max(radians(long), obs_date) AS long
      FROM ({SQL_CURRENT}) c WHERE lat IS NOT NULL AND long IS NOT NULL GROUP BY ALL),
h AS MATERIALIZED (
  SELECT w.*, lat, long, row_number() OVER (
           ORDER BY obs_date, new_cases DESC, w.country_region, w.province_state NULLS FIRST) AS id
  FROM w JOIN p ON w.country_region = p.country_region AND w.province_state IS NOT DISTINCT FROM p.province_state
  WHERE dayofweek(obs_date) = 0 AND new_cases >= 20 AND new_cases >= 2 * previous),
l AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM h a JOIN h b ON a.obs_date = b.obs_date
  WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2
        + cos(a.lat) * cos(b.lat) * sin((a.long - b.long) / 2) ** 2))) <= 100),
r AS (SELECT id, id AS root FROM h UNION SELECT l.other, r.root FROM r JOIN l ON l.id = r.id),
g AS (SELECT id, min(root) AS root FROM r GROUP BY 1)
SELECT f.obs_date AS week_end, f.country_region, f.province_state, count(*) AS n_places,
       count(DISTINCT h.country_region) AS n_countries, CAST(sum(h.new_cases) AS BIGINT) AS new_cases,
       CAST(sum(h.previous) AS BIGINT) AS previous_new_cases
FROM g JOIN h ON h.id = g.id JOIN h f ON f.id = g.root GROUP BY ALL"""
