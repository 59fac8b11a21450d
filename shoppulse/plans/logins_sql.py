"""DuckDB SQL equivalents of the queries in `plans.logins`."""

from shoppulse.plans.marketing_sql import AD_BLACKLIST
from shoppulse.plans.shared_sql import hour_end

_ATTEMPTS = """
SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed
FROM login_events
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
"""

_ON_TIME_ATTEMPTS = f"""
SELECT * FROM ({_ATTEMPTS}) QUALIFY max(epoch_s) OVER (ORDER BY seq) < epoch_s + 3
"""

_IN_TIME_ORDER = "(PARTITION BY user_id ORDER BY epoch_s, seq)"
_NUMBERED_ATTEMPTS = (
    f"SELECT *, row_number() OVER {_IN_TIME_ORDER} AS turn FROM ({_ATTEMPTS})"
)


def _adjacent_failures(attempts_sql: str, order_by: str, gap_condition: str) -> str:
    return f"""
    SELECT user_id, lag(seq) OVER turn AS first_seq, seq AS last_seq,
           lag(epoch_s) OVER turn AS first_ts, epoch_s AS last_ts
    FROM ({attempts_sql})
    WINDOW turn AS (PARTITION BY user_id ORDER BY {order_by})
    QUALIFY failed AND lag(failed) OVER turn AND last_ts - first_ts {gap_condition}
    """


FAIL_PAIRS_BY_ARRIVAL = _adjacent_failures(_ATTEMPTS, "seq", "<= 2")
FAIL_PAIRS_BY_EVENT_TIME = _adjacent_failures(_ATTEMPTS, "epoch_s, seq", "<= 2")
FAIL_PATTERN = _adjacent_failures(_ATTEMPTS, "epoch_s, seq", "< 5")
FAIL_PATTERN_ON_TIME = _adjacent_failures(_ON_TIME_ATTEMPTS, "epoch_s, seq", "< 5")

FAIL_PATTERN_OF_THREE = f"""
SELECT user_id, lag(seq, 2) OVER turn AS first_seq, seq AS last_seq,
       lag(epoch_s, 2) OVER turn AS first_ts, epoch_s AS last_ts
FROM ({_ATTEMPTS})
WINDOW turn AS {_IN_TIME_ORDER}
QUALIFY failed AND lag(failed) OVER turn AND lag(failed, 2) OVER turn AND last_ts - first_ts < 5
"""

FAIL_PERIODS = f"""
WITH RECURSIVE numbered AS ({_NUMBERED_ATTEMPTS}),
walk(user_id, turn, epoch_s, failed, first_seq, first_ts) AS (
    SELECT user_id, turn, epoch_s, failed, seq, epoch_s FROM numbered WHERE turn = 1
    UNION ALL
    SELECT n.user_id, n.turn, n.epoch_s, n.failed,
           if(w.failed AND n.epoch_s <= w.first_ts + 2, w.first_seq, n.seq),
           if(w.failed AND n.epoch_s <= w.first_ts + 2, w.first_ts, n.epoch_s)
    FROM walk w JOIN numbered n ON n.user_id = w.user_id AND n.turn = w.turn + 1
)
SELECT user_id, first_seq, first_ts, max(epoch_s) AS last_ts, count(*) AS cnt
FROM walk
GROUP BY ALL
HAVING bool_and(failed) AND cnt >= 2
"""

FAIL_BURSTS = f"SELECT user_id, first_ts, last_ts, cnt FROM ({FAIL_PERIODS})"

FAIL_INCIDENTS = f"""
WITH flagged AS (
    SELECT *, failed AND lag(failed) OVER turn AND epoch_s - lag(epoch_s) OVER turn < 5 AS goes_on
    FROM ({_ATTEMPTS})
    WINDOW turn AS {_IN_TIME_ORDER}
),
numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER {_IN_TIME_ORDER} AS incident FROM flagged
)
SELECT user_id, first(seq ORDER BY epoch_s, seq) AS first_seq, min(epoch_s) AS first_ts,
       max(epoch_s) AS last_ts, count(*) AS fail_cnt, count(DISTINCT nullif(ip, '')) AS ip_cnt
FROM numbered
GROUP BY user_id, incident
HAVING fail_cnt >= 2
"""

SPRAYING_ADDRESSES = f"""
SELECT ip, {hour_end("epoch_s")} AS window_end,
       count(DISTINCT user_id) FILTER (failed) AS account_cnt,
       count(*) FILTER (failed) AS fail_cnt, count(*) AS attempt_cnt,
       min(epoch_s) FILTER (failed) AS first_ts, max(epoch_s) FILTER (failed) AS last_ts
FROM ({_ATTEMPTS})
WHERE ip <> ''
GROUP BY ALL
HAVING account_cnt >= 5
"""

TAKEOVER_SUSPECTS = f"""
WITH numbered AS ({_NUMBERED_ATTEMPTS}),
judged AS (
    SELECT *, epoch_s - lag(epoch_s) OVER {_IN_TIME_ORDER} AS gap,
           turn - 1 - coalesce(max(turn) FILTER (NOT failed) OVER earlier, 0) AS fail_cnt,
           row_number() OVER (PARTITION BY user_id, ip, event_type ORDER BY turn) AS use_no
    FROM numbered
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT j.seq, j.user_id, j.ip, j.epoch_s AS ts, j.fail_cnt, n.epoch_s AS first_fail_ts
FROM judged j JOIN numbered n ON n.user_id = j.user_id AND n.turn = j.turn - j.fail_cnt
WHERE j.event_type = 'success' AND j.ip <> '' AND j.use_no = 1 AND j.fail_cnt >= 2 AND j.gap < 5
"""

ATTACK_RINGS = """
WITH RECURSIVE used AS (SELECT * FROM login_events WHERE user_id IS NOT NULL AND ip <> ''),
links AS (
    SELECT DISTINCT ip, user_id
    FROM used
    WHERE event_type = 'fail' AND ip IN (
        SELECT ip FROM used GROUP BY ip HAVING 2 * count(*) FILTER (event_type = 'fail') > count(*)
    )
),
overlaps_with AS (SELECT DISTINCT a.ip, b.ip AS other FROM links a JOIN links b USING (user_id)),
reach(ip, account) AS (
    SELECT ip, min(user_id) FROM links GROUP BY ip
    UNION
    SELECT other, account FROM reach JOIN overlaps_with USING (ip)
),
members AS (
    SELECT * FROM links JOIN (SELECT ip, min(account) AS ring_id FROM reach GROUP BY ip) USING (ip)
)
SELECT DISTINCT user_id, ring_id,
       count(DISTINCT user_id) OVER (PARTITION BY ring_id) AS account_cnt,
       count(DISTINCT ip) OVER (PARTITION BY ring_id) AS address_cnt
FROM members
QUALIFY account_cnt >= 2
"""

BLACKLIST_PROXIMITY = f"""
WITH RECURSIVE homes AS (
    SELECT DISTINCT user_id, ip
    FROM login_events
    WHERE event_type = 'success' AND user_id IS NOT NULL AND ip <> ''
),
paths(user_id, hops, source) AS (
    SELECT DISTINCT user_id, 0::BIGINT, user_id FROM ({AD_BLACKLIST})
    UNION
    SELECT b.user_id, hops + 1, source
    FROM paths p JOIN homes a ON a.user_id = p.user_id JOIN homes b ON b.ip = a.ip
    WHERE hops < 3
)
SELECT user_id, hops, source AS source_user_id
FROM paths
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY hops, source) = 1
"""

USER_RISK_PROFILE = f"""
SELECT user_id,
       count(*) FILTER (fact = 'alert') AS login_alerts,
       count(*) FILTER (fact = 'flood') AS blacklist_days,
       count(*) FILTER (fact = 'fail') AS login_fails,
       count(*) FILTER (fact = 'click') AS ad_clicks,
       count(*) FILTER (fact = 'pv') AS views,
       count(*) FILTER (fact = 'buy') AS buys
FROM (
    SELECT user_id, 'alert' AS fact FROM ({FAIL_PATTERN})
    UNION ALL SELECT user_id, 'flood' FROM ({AD_BLACKLIST}) GROUP BY user_id, day
    UNION ALL SELECT user_id, 'fail' FROM ({_ATTEMPTS}) WHERE failed
    UNION ALL SELECT user_id, 'click' FROM ad_click_log WHERE epoch_s IS NOT NULL
    UNION ALL SELECT user_id, behavior FROM user_behavior
              WHERE epoch_s IS NOT NULL AND behavior IN ('pv', 'buy')
)
GROUP BY user_id
HAVING login_alerts + blacklist_days > 0
"""
