"""DuckDB reference queries that define the exact results of `plans.traffic`."""

from shoppulse.plans.shared_sql import floor_to, hour_end, shop_day, window_ends

_VISITS = f"""
SELECT *, {hour_end("epoch_s")} AS window_end, {shop_day("epoch_s")} AS day
FROM user_behavior
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
"""


def _bitmap_position(bits: str) -> str:
    char_codes = (
        "[ascii(letter)::BIGINT FOR letter IN string_split(user_id::VARCHAR, '')]"
    )
    return f"list_reduce({char_codes}, lambda h, code: (h * 31 + code) % (1::BIGINT << {bits}), 0)"


PAGE_VIEW_ROWS = "SELECT * FROM user_behavior WHERE behavior = 'pv'"

PAGE_VIEWS = f"""
SELECT {hour_end("epoch_s")} AS window_end, count(*) AS cnt
FROM ({PAGE_VIEW_ROWS})
WHERE epoch_s IS NOT NULL
GROUP BY ALL
"""

PAGE_VIEWS_ON_TIME = f"""
SELECT window_end, count(*) FILTER (reached IS NULL OR reached < window_end) AS cnt,
       count(*) FILTER (reached >= window_end) AS late_cnt
FROM (
    SELECT behavior, {hour_end("epoch_s")} AS window_end,
           max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS reached
    FROM user_behavior
    WHERE epoch_s IS NOT NULL
)
WHERE behavior = 'pv'
GROUP BY ALL
"""

UNIQUE_VISITORS = f"""
SELECT window_end, count(DISTINCT user_id) AS cnt FROM ({_VISITS}) GROUP BY ALL
"""

UNIQUE_POSITIONS = f"""
SELECT window_end, count(DISTINCT {_bitmap_position("29")}) AS cnt FROM ({_VISITS}) GROUP BY window_end
"""

RUNNING_POSITIONS = f"""
SELECT seq, window_end,
       count(DISTINCT {_bitmap_position("29")}) OVER (PARTITION BY window_end ORDER BY seq) AS cnt
FROM ({_VISITS})
"""

BITMAP_UNDERCOUNT = f"""
SELECT window_end, bits::BIGINT AS bits, count(DISTINCT user_id) AS visitors,
       count(DISTINCT spot) AS positions, visitors - positions AS lost
FROM (
    SELECT *, {_bitmap_position("bits")} AS spot
    FROM (SELECT *, unnest([8, 16, 24, 29]) AS bits FROM ({_VISITS}))
)
GROUP BY window_end, bits
"""

SLIDING_UNIQUE_VISITORS = f"""
SELECT window_end, count(DISTINCT user_id) AS cnt
FROM (SELECT user_id, {window_ends("epoch_s", 3600, 300)} AS window_end FROM ({_VISITS}))
GROUP BY ALL
"""

TRAFFIC_ROLLUP = f"""
SELECT grain, period_start, count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
       views / nullif(visitors, 0) AS views_per_visitor
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([
               {floor_to("epoch_s", 3600)}, {floor_to("epoch_s + 28800", 86400)} - 28800, NULL
           ]) AS period_start
    FROM user_behavior
    WHERE epoch_s IS NOT NULL
)
GROUP BY grain, period_start
"""

VISIT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS gap
    FROM ({_VISITS})
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq)
              AS visit
    FROM gaps
)
SELECT user_id, min(epoch_s) AS start_ts, max(epoch_s) AS end_ts, count(*) AS event_cnt,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered
GROUP BY user_id, visit
"""

VISITOR_RETENTION = f"""
WITH cohorts AS (SELECT user_id, min(day) AS cohort_day FROM ({_VISITS}) GROUP BY ALL),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_day, day - cohort_day AS day_offset, count(DISTINCT user_id) AS visitors,
       cohort_size, visitors / cohort_size AS retention
FROM ({_VISITS}) JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
"""

DEDUPLICATED_BEHAVIOR = """
SELECT *
FROM user_behavior
WHERE epoch_s IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id, category_id, behavior, epoch_s ORDER BY seq
) = 1
"""

KEYED_WINDOW_COUNTS = f"""
WITH timed AS (SELECT event_type, {floor_to("epoch_us(ts)", 1000000)} // 1000000 AS t FROM events)
SELECT slide_s::BIGINT AS slide_s, event_type, window_end, count(*) AS cnt
FROM (
    SELECT 3600 AS slide_s, event_type, {window_ends("t", 3600, 3600)} AS window_end FROM timed
    UNION ALL
    SELECT 300, event_type, {window_ends("t", 3600, 300)} FROM timed
)
GROUP BY ALL
"""
