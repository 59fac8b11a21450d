"""DuckDB SQL equivalents of the queries in `plans.items`."""

from shoppulse.plans.feeds_sql import TYPED_BEHAVIOR
from shoppulse.plans.marketing_sql import AD_BLACKLIST
from shoppulse.plans.shared_sql import hour_end, shop_day, window_ends

_VIEWS = """
SELECT * FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
"""

_WINDOWED_VIEWS = (
    f"SELECT *, {window_ends('epoch_s', 3600, 300)} AS window_end FROM ({_VIEWS})"
)

ITEM_VIEW_COUNTS = f"""
SELECT item_id, window_end, count(*) AS cnt FROM ({_WINDOWED_VIEWS}) GROUP BY ALL
"""

HOT_ITEMS = f"""
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank,
       item_id, cnt
FROM ({ITEM_VIEW_COUNTS})
QUALIFY rank <= 5
"""

HOT_ITEMS_REPORT = f"""
SELECT window_end, count(*) AS entry_cnt, string_agg(item_id, ',' ORDER BY rank) AS item_ids,
       strftime(make_timestamp(window_end * 1000000), 'Window ending %Y-%m-%d %H:%M:%S UTC')
       || string_agg(
           chr(10) || 'TOP' || rank || ' item_id=' || item_id || ' views=' || cnt, '' ORDER BY rank
       ) AS report
FROM ({HOT_ITEMS})
GROUP BY window_end
"""

BACKFILLED_HOT_ITEMS = f"""
WITH user_behavior AS ({TYPED_BEHAVIOR})
SELECT window_end, rank, {shop_day("window_end")} AS day, item_id, cnt FROM ({HOT_ITEMS})
"""

HOT_ITEMS_BY_CATEGORY = f"""
SELECT window_end, category_id,
       row_number() OVER (PARTITION BY window_end, category_id ORDER BY viewers DESC, item_id)
           AS rank,
       item_id, viewers
FROM (
    SELECT window_end, category_id, item_id, count(DISTINCT user_id) AS viewers
    FROM ({_WINDOWED_VIEWS})
    WHERE user_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 5
"""

HOT_ITEMS_WITHOUT_FRAUD = f"""
WITH blacklist AS (SELECT DISTINCT user_id, day FROM ({AD_BLACKLIST})),
counts AS (
    SELECT window_end, item_id, count(*) - count(b.day) AS cnt, count(b.day) AS removed_cnt
    FROM ({_WINDOWED_VIEWS}) v
    LEFT JOIN blacklist b ON b.user_id = v.user_id AND b.day = {shop_day("v.epoch_s")}
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rank,
       item_id, cnt, removed_cnt
FROM counts
WHERE cnt > 0
QUALIFY rank <= 5
"""

HOT_ITEM_STREAKS = f"""
WITH flagged AS (
    SELECT *, lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end)
              IS DISTINCT FROM window_end - 300 AS starts
    FROM ({HOT_ITEMS})
),
numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
    FROM flagged
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS window_cnt, min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM numbered
GROUP BY item_id, streak
"""

RISING_ITEMS = f"""
WITH counts AS ({ITEM_VIEW_COUNTS}),
gains AS (
    SELECT c.*, coalesce(p.cnt, 0) AS previous_cnt, c.cnt - coalesce(p.cnt, 0) AS gain
    FROM counts c
    LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - 3600
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rank,
       item_id, cnt, previous_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 5
"""

ITEM_ACTIVITY = f"""
SELECT {hour_end("epoch_s")} AS window_end, item_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       max(seq) AS last_seq
FROM user_behavior
WHERE item_id IS NOT NULL AND epoch_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL
"""

PURCHASE_FUNNEL = f"""
WITH viewed AS (
    SELECT user_id, item_id, min(epoch_s) AS view_s
    FROM ({_VIEWS})
    WHERE user_id IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT *, (
        SELECT min(epoch_s) FROM user_behavior b
        WHERE b.user_id = v.user_id AND b.item_id = v.item_id
          AND behavior IN ('cart', 'fav') AND epoch_s >= view_s
    ) AS keep_s
    FROM viewed v
),
bought AS (
    SELECT *, (
        SELECT min(epoch_s) FROM user_behavior b
        WHERE b.user_id = k.user_id AND b.item_id = k.item_id
          AND behavior = 'buy' AND epoch_s >= keep_s
    ) AS buy_s
    FROM kept k
)
SELECT item_id, count(*) AS viewers, count(keep_s) AS keepers, count(buy_s) AS buyers,
       count(buy_s) / count(*) AS conversion
FROM bought
GROUP BY item_id
"""

_BROWSE_STEPS = f"""
SELECT item_id, next_item_id, count(*) AS cnt
FROM (
    SELECT item_id, lead(item_id) OVER path AS next_item_id,
           lead(epoch_s) OVER path - epoch_s AS gap
    FROM ({_VIEWS})
    WHERE user_id IS NOT NULL
    WINDOW path AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
WHERE item_id <> next_item_id AND gap <= 1800
GROUP BY ALL
"""

NEXT_VIEWED_ITEMS = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id) AS rank,
       next_item_id, cnt, cnt / sum(cnt) OVER (PARTITION BY item_id) AS share
FROM ({_BROWSE_STEPS})
QUALIFY rank <= 5
"""

ITEM_BROWSE_RANK = f"""
WITH RECURSIVE moves AS (
    SELECT item_id, next_item_id, cnt / sum(cnt) OVER (PARTITION BY item_id) AS share
    FROM ({_BROWSE_STEPS})
),
nodes AS (
    SELECT item_id, count(*) OVER () AS n, item_id NOT IN (SELECT item_id FROM moves) AS dead_end
    FROM (SELECT item_id FROM moves UNION SELECT next_item_id FROM moves)
),
scores(iteration, item_id, dead_end, score) AS (
    SELECT 0, item_id, dead_end, 1 / n FROM nodes
    UNION ALL
    SELECT s.iteration + 1, s.item_id, s.dead_end,
           0.15 / n + 0.85 * (
               coalesce(received, 0) + sum(if(s.dead_end, s.score, 0)) OVER () / n
           )
    FROM scores s
    JOIN nodes USING (item_id)
    LEFT JOIN (
        SELECT next_item_id, sum(score * share) AS received
        FROM scores JOIN moves USING (item_id)
        GROUP BY ALL
    ) ON next_item_id = s.item_id
    WHERE s.iteration < 20
)
SELECT item_id, score FROM scores WHERE iteration = 20
"""

CROSS_SELLING_RULES = """
WITH RECURSIVE bought AS (
    SELECT DISTINCT user_id, item_id FROM user_behavior
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
),
total AS (SELECT count(DISTINCT user_id) AS baskets FROM bought),
held(user_id, items) AS (
    SELECT user_id, [item_id] FROM bought
    UNION ALL
    SELECT user_id, list_append(items, item_id)
    FROM held JOIN bought USING (user_id), total
    WHERE item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(2, baskets / 1000)
),
supports AS (SELECT items, count(*) AS cnt FROM held GROUP BY items),
rules AS (SELECT *, unnest(items) AS item_id FROM supports WHERE len(items) > 1)
SELECT array_to_string(given.items, ',') AS given_items, item_id, rules.cnt,
       rules.cnt / given.cnt AS confidence, confidence * baskets / single.cnt AS lift
FROM rules
JOIN supports given ON given.items = [item FOR item IN rules.items IF item <> item_id]
JOIN supports single ON single.items = [item_id], total
"""

PURCHASE_PATHS = """
WITH acts AS (
    SELECT *, lead({'seq': seq, 'behavior': behavior, 'ts': epoch_s})
                  OVER (PARTITION BY user_id, item_id ORDER BY epoch_s, seq) AS following
    FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), attempts AS (
    SELECT seq AS start_seq, user_id, item_id, epoch_s + 900 AS deadline,
           CASE WHEN following.ts < epoch_s + 900 THEN following END AS kept
    FROM acts
    WHERE behavior = 'pv'
)
SELECT start_seq, a.user_id, a.item_id, deadline, kept.seq AS second_seq, b.seq AS third_seq,
       CASE WHEN b.seq IS NULL THEN 'timeout' ELSE 'matched' END AS status
FROM attempts a
LEFT JOIN (FROM acts WHERE behavior = 'buy') b
    ON a.user_id = b.user_id AND a.item_id = b.item_id AND b.epoch_s < deadline
    AND (b.epoch_s > kept.ts OR b.epoch_s = kept.ts AND b.seq > kept.seq)
WHERE kept IS NULL OR kept.behavior IN ('cart', 'fav')
QUALIFY row_number() OVER (PARTITION BY start_seq ORDER BY b.epoch_s, b.seq) = 1
"""
