"""Ad hoc SQL over the stored lake.

The lake's five tables are exposed as temporary views named after them
(``trip``, ``weather``, ``datetime``, ``hvl``, ``location``) and queried with
Spark SQL, the way analysts reach the lake from a notebook. The trip view
reads the year/month folders, so a filter on ``year`` or ``month`` prunes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.sources import lake as L

# Winter demand by borough: trips and mean base fare of each pickup borough in January to March.
# The zone lookup lists a zone twice after a revision, so it is reduced to one borough per zone first.
WINTER_FARES_BY_BOROUGH = """
WITH zones AS (SELECT location_id, max(borough) AS borough FROM location GROUP BY location_id)
SELECT borough, month, count(*) AS trips, round(avg(base_passenger_fare), 4) AS mean_fare
FROM trip INNER JOIN zones ON zones.location_id = string(trip.PULocationID)
WHERE year = 2023 AND month <= 3
GROUP BY borough, month
ORDER BY borough, month
"""


def sql_over_lake(spark: SparkSession, lake_root: str, statement: str) -> DataFrame:
    """Register the lake tables under ``lake_root`` as views and run ``statement`` on them."""
    L.register_views(spark, lake_root)
    return spark.sql(statement)
