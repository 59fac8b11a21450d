"""DuckDB reference queries that define the exact results of `plans.urls`."""

from shoppulse.plans.feeds_sql import PARSED_REQUESTS
from shoppulse.plans.shared_sql import floor_to, hour_end, window_ends

GET_REQUESTS = f"SELECT * FROM ({PARSED_REQUESTS}) WHERE method = 'GET'"

_WATERMARKED_REQUESTS = f"""
SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
          AS watermark
FROM ({PARSED_REQUESTS})
QUALIFY method = 'GET'
"""

_WINDOWED_REQUESTS = f"""
SELECT url, watermark, {window_ends("ts", 600, 5)} AS window_end FROM ({_WATERMARKED_REQUESTS})
"""

URL_VIEW_COUNTS = (
    f"SELECT url, window_end, count(*) AS cnt FROM ({_WINDOWED_REQUESTS}) GROUP BY ALL"
)

URL_COUNTS_WITH_LATENESS = f"""
SELECT url, window_end, count(*) AS cnt, count(*) FILTER (window_end <= watermark) AS late_cnt
FROM ({_WINDOWED_REQUESTS})
WHERE watermark IS NULL OR window_end + 60 > watermark
GROUP BY ALL
"""


def _ranking(count_expr: str) -> str:
    return f"""
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY {count_expr} DESC, url) AS rank,
           url, {count_expr} AS cnt
    FROM ({URL_COUNTS_WITH_LATENESS})
    WHERE {count_expr} > 0
    QUALIFY rank <= 5
    """


HOT_URLS = _ranking("cnt")

HOT_URL_CORRECTIONS = f"""
SELECT window_end, rank, a.url AS first_url, a.cnt AS first_cnt,
       z.url AS final_url, z.cnt AS final_cnt
FROM ({HOT_URLS}) z LEFT JOIN ({_ranking("cnt - late_cnt")}) a USING (window_end, rank)
WHERE a.url IS DISTINCT FROM z.url OR a.cnt IS DISTINCT FROM z.cnt
"""

LATE_REQUESTS = f"""
SELECT seq, ip, user_id, ts, url, watermark
FROM ({_WATERMARKED_REQUESTS})
WHERE {floor_to("ts", 5)} + 600 + 60 <= watermark
"""

HOT_PAGES = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, page) AS rank,
       page, count(*) AS cnt, count(DISTINCT ip) AS ip_cnt
FROM (
    SELECT ip, {hour_end("ts")} AS window_end, regexp_extract(url, '^[^?#]*') AS page
    FROM ({GET_REQUESTS})
)
WHERE page <> '' AND NOT regexp_matches(lower(page), '[.](css|js|ico|png|jpg|gif)$')
GROUP BY window_end, page
QUALIFY rank <= 5
"""
