"""One current row per restaurant, user and review, kept from the landing deliveries.

Deliveries repeat rows of earlier ones with newer values. The row of the latest export hour wins:
paths begin with that hour, so the newest row has the greatest path, then the greatest offset,
whenever its file arrived. Merging is therefore free of order, and merging a file twice is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import stage
from revlens.sources import landing
from revlens.sources.versions import current, publish_rows

#: Tables kept current, with the key that names their rows.
KEYS = {"users": "user_id", "reviews": "review_id", "business": "business_id"}
_SOURCE = ("file_path", "offset")


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """The newest row of every key; partial results are combined before the shuffle."""
    newest = F.max_by(F.struct(*rows.columns), F.struct(*_SOURCE))
    return (rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
            .agg(newest.alias("row")).select("row.*"))


def merge_landed_tables(lines: DataFrame, database: str) -> dict[str, DataFrame]:
    """Merge files not merged before into the current tables of ``database``; returns all tables.

    Each table also keeps the file path and offset that its rows came from. The list of merged
    files is published last, so a run that breaks off is made up for by the next. Without new
    files nothing is written.
    """
    spark = lines.sparkSession
    routes = [landing.ROUTES_BY_TARGET[target] for target in KEYS]
    fresh = lines.where(F.col("file_name").isin([r.file_name for r in routes]))
    merged = current(spark, f"{database}.merged_files")
    if merged is not None:
        fresh = fresh.join(merged, "file_path", "left_anti").select(*lines.columns)
    parsed = stage(landing.parse_lines(fresh, routes))
    if not parsed.isEmpty():
        for target, key in KEYS.items():
            rows = landing.route_rows(parsed, target, keep=_SOURCE)
            known = current(spark, f"{database}.{target}")
            if known is not None:
                rows = known.unionByName(rows)
            publish_rows(newest_rows(rows, key), f"{database}.{target}")
        files = parsed.select("file_path").distinct()
        publish_rows(files if merged is None else merged.unionByName(files),
                     f"{database}.merged_files")
    return {target: _table(lines, database, target) for target in KEYS}


def _table(lines: DataFrame, database: str, target: str) -> DataFrame:
    table = current(lines.sparkSession, f"{database}.{target}")
    if table is None:
        table = landing.route_rows(landing.parse_lines(lines.where("false")), target, _SOURCE)
    return table.drop(*_SOURCE)


MERGED_RESTAURANTS_SQL = landing.parsed_sql() + """
SELECT v[1] AS business_id, v[2] AS name, v[3] AS address, v[4] AS city, v[5] AS state,
       v[6] AS postal_code, TRY_CAST(v[7] AS DOUBLE) AS latitude,
       TRY_CAST(v[8] AS DOUBLE) AS longitude, TRY_CAST(v[9] AS DOUBLE) AS stars,
       TRY_CAST(v[10] AS INTEGER) AS review_count, TRY_CAST(v[11] AS INTEGER) AS is_open
FROM parsed WHERE target = 'business' AND status = 'accept' AND v[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY file_path DESC, "offset" DESC) = 1"""
