"""Fragments of the reference SQL (DuckDB dialect) that the jobs' SQL constants share."""

# Trailing 1/4/24-row rain totals per station over the whole observation history.
TOTALS_CTE = """
acc AS (
  SELECT *,
    CAST(coalesce(precip, 0) AS DECIMAL(15,2)) AS precip_1h,
    CAST(sum(coalesce(precip, 0)) OVER (PARTITION BY station_id ORDER BY captured_at, id
         ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS DECIMAL(15,2)) AS precip_4h,
    CAST(sum(coalesce(precip, 0)) OVER (PARTITION BY station_id ORDER BY captured_at, id
         ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS DECIMAL(15,2)) AS precip_24h
  FROM {source}
)"""

# The station-hours that hindsight counts, each once.
COUNTED_HOURS_CTE = """
h AS (SELECT * FROM observations WHERE observed_at <= captured_at - INTERVAL 3 HOUR
      QUALIFY row_number() OVER (PARTITION BY station_id, observed_at ORDER BY id) = 1)"""


def rank_1h(c: str) -> str:
    return f"(CASE WHEN {c} >= 100 THEN 5 WHEN {c} >= 70 THEN 4 WHEN {c} >= 50 THEN 3 WHEN {c} >= 35 THEN 2 ELSE 1 END)"


def rank_4h(c: str) -> str:
    return f"(CASE WHEN {c} >= 130 THEN 5 WHEN {c} >= 90 THEN 4 WHEN {c} >= 65 THEN 3 WHEN {c} >= 50 THEN 2 ELSE 1 END)"


def rank_24h(c: str) -> str:
    return f"(CASE WHEN {c} >= 220 THEN 5 WHEN {c} >= 150 THEN 4 WHEN {c} >= 100 THEN 3 WHEN {c} >= 75 THEN 2 ELSE 1 END)"


RANK = f"greatest({rank_1h('precip_1h')}, {rank_4h('precip_4h')}, {rank_24h('precip_24h')})"
LEVEL_ARRAY = "['MUITO_BAIXO', 'BAIXO', 'MODERADO', 'ALTO', 'MUITO_ALTO']"


def level_of(rank_sql: str) -> str:
    return f"{LEVEL_ARRAY}[{rank_sql}]"


AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"
