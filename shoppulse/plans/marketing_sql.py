"""DuckDB SQL equivalents of the `plans.marketing` queries that have exact results."""

from shoppulse.plans.shared_sql import floor_to, shop_day, window_ends

NON_UNINSTALL_EVENTS = (
    "SELECT * FROM market_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'"
)


def _channel_counts(time_ms_col: str) -> str:
    return f"""
    SELECT channel, behavior, window_end, count(*) AS cnt
    FROM (
        SELECT channel, behavior, {window_ends("t", 3600, 5)} AS window_end
        FROM (SELECT *, {floor_to(time_ms_col, 1000)} // 1000 AS t FROM ({NON_UNINSTALL_EVENTS}))
    )
    GROUP BY ALL
    """


CHANNEL_COUNTS_BY_ARRIVAL = _channel_counts("received_ms")
CHANNEL_COUNTS_BY_EVENT_TIME = _channel_counts("epoch_ms")

_DEVICE_EVENTS = (
    "SELECT * FROM market_events WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL"
)


def _next_step_time(behavior: str, prev_ts_col: str) -> str:
    return f"""(
        SELECT min(e.epoch_ms) FROM market_events e
        WHERE e.user_id = d.user_id AND e.behavior = '{behavior}' AND e.epoch_ms >= d.{prev_ts_col}
    )"""


CHANNEL_FUNNEL = f"""
WITH clicks AS (
    SELECT user_id, channel, epoch_ms AS click_ms
    FROM ({_DEVICE_EVENTS})
    WHERE behavior = 'CLICK'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) = 1
),
downloads AS (SELECT *, {_next_step_time("DOWNLOAD", "click_ms")} AS download_ms FROM clicks d),
installs AS (SELECT *, {_next_step_time("INSTALL", "download_ms")} AS install_ms FROM downloads d),
removals AS (SELECT *, {_next_step_time("UNINSTALL", "install_ms")} AS uninstall_ms FROM installs d)
SELECT channel, count(*) AS clicked, count(download_ms) AS downloaded,
       count(install_ms) AS installed, count(uninstall_ms) AS uninstalled,
       installed / clicked AS install_rate
FROM removals
GROUP BY channel
"""

INSTALL_ATTRIBUTION = f"""
SELECT i.seq AS install_seq, i.user_id, i.epoch_ms AS install_ms, c.seq AS click_seq, c.channel,
       i.epoch_ms - c.epoch_ms AS lag_ms
FROM ({_DEVICE_EVENTS}) i
LEFT JOIN (SELECT * FROM market_events WHERE behavior = 'CLICK') c
    ON c.user_id = i.user_id AND c.epoch_ms BETWEEN i.epoch_ms - 86400000 AND i.epoch_ms
WHERE i.behavior = 'INSTALL'
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY c.epoch_ms DESC, c.seq DESC) = 1
"""

_NUMBERED_CLICKS = f"""
SELECT *, {shop_day("epoch_s")} AS day,
       row_number() OVER (PARTITION BY user_id, ad_id, day ORDER BY epoch_s, seq) AS click_no,
       count(*) OVER (PARTITION BY user_id, ad_id, day) AS day_cnt
FROM ad_click_log
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
"""

BILLABLE_CLICKS = f"""
SELECT seq, user_id, ad_id, province, city, epoch_s AS ts
FROM ({_NUMBERED_CLICKS})
WHERE click_no < 100
"""

AD_BLACKLIST = f"""
SELECT user_id, ad_id, day, seq, epoch_s AS ts, day_cnt - 99 AS dropped_cnt
FROM ({_NUMBERED_CLICKS})
WHERE click_no = 100
"""

PROVINCE_AD_CLICKS = f"""
SELECT province, window_end, count(*) AS cnt
FROM (SELECT province, {window_ends("ts", 3600, 5)} AS window_end FROM ({BILLABLE_CLICKS}))
GROUP BY ALL
"""

TOP_ADS_BY_PROVINCE = f"""
SELECT day, province,
       row_number() OVER (PARTITION BY day, province ORDER BY count(*) DESC, ad_id) AS rank,
       ad_id, count(*) AS cnt, count(DISTINCT user_id) AS clickers
FROM ({_NUMBERED_CLICKS})
WHERE click_no < 100
GROUP BY day, province, ad_id
QUALIFY rank <= 5
"""

AD_FRAUD_GEO_ROLLUP = f"""
SELECT CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'day' END
           AS grain,
       day, province, city,
       count(*) FILTER (click_no < 100) AS kept_cnt,
       count(*) FILTER (click_no >= 100) AS dropped_cnt,
       count(DISTINCT user_id) FILTER (click_no >= 100) AS blacklisted_users
FROM ({_NUMBERED_CLICKS})
GROUP BY day, ROLLUP (province, city)
"""

AD_CLICK_CONVERSIONS = f"""
WITH clicks AS ({BILLABLE_CLICKS}),
credits AS (
    SELECT c.seq AS credited_seq
    FROM user_behavior b
    JOIN clicks c ON c.user_id = b.user_id AND c.ts BETWEEN b.epoch_s - 3600 AND b.epoch_s
    WHERE b.behavior = 'buy'
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
)
SELECT ad_id, count(DISTINCT seq) AS click_cnt, count(credited_seq) AS purchase_cnt,
       count(DISTINCT credited_seq) AS converted_cnt, converted_cnt / click_cnt AS conversion
FROM clicks LEFT JOIN credits ON credited_seq = seq
GROUP BY ad_id
"""

WINDOW_LEDGER = f"""
WITH timed AS (
    SELECT seq, channel, {floor_to("epoch_ms", 1000)} // 1000 AS t
    FROM market_events WHERE epoch_ms <= received_ms
),
reaching AS (SELECT t, min(min(seq)) OVER (ORDER BY t DESC) AS closed_seq FROM timed GROUP BY t),
placed AS (
    SELECT seq, channel, unnest(generate_series({floor_to("t", 7)}, t - 3599, -7)) AS window_start
    FROM timed
)
SELECT channel, window_start, window_start + 3600 AS window_end, closed_seq,
       count(*) - count(*) FILTER (seq > closed_seq) AS cnt,
       count(*) FILTER (seq > closed_seq) AS late_cnt
FROM placed ASOF LEFT JOIN reaching ON window_start + 3603 <= t
GROUP BY ALL
"""

INSTALL_SURVIVAL = """
WITH credible AS (
    FROM market_events WHERE user_id IS NOT NULL AND epoch_ms <= received_ms
), installs AS (
    FROM credible WHERE behavior = 'INSTALL'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, seq) = 1
), lives AS (
    SELECT channel, epoch_ms AS start_ms, (
        SELECT min(epoch_ms) FROM credible
        WHERE behavior = 'UNINSTALL' AND user_id = i.user_id AND epoch_ms >= i.epoch_ms
    ) AS end_ms
    FROM installs i
), ages AS (
    SELECT channel,
           (coalesce(end_ms, (SELECT max(epoch_ms) FROM credible)) - start_ms) // 3600000 AS age_h,
           count(end_ms) AS lost_cnt, count(*) - count(end_ms) AS censored_cnt
    FROM lives
    GROUP BY ALL
)
SELECT *, product(1 - lost_cnt / at_risk) OVER (PARTITION BY channel ORDER BY age_h) AS survival
FROM (
    SELECT channel, age_h,
           sum(lost_cnt + censored_cnt) OVER (PARTITION BY channel ORDER BY age_h DESC)::BIGINT
               AS at_risk,
           lost_cnt, censored_cnt
    FROM ages
)
"""
