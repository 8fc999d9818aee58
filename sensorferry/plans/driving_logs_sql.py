"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.driving_logs`.

Queries that compare or traverse JSON values are tested against plain Python instead.
"""

from sensorferry.plans import shared_sql as sql

MIGRATE_DRIVING_LOGS = f"""
SELECT hit_index AS target_index, count(*) AS exported, count(*) AS delivered,
    count(DISTINCT body) AS distinct_bodies, sum(strlen(body))::BIGINT AS body_bytes
FROM {sql.exported("leaf")} GROUP BY hit_index
"""
