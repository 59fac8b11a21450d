"""DuckDB reference queries for `plans.feeds`."""

from shoppulse.sources.feeds import MARKET_EVENTS, TYPED_FEEDS, Feed


def _invalid_number_case(position: int, sql_type: str = "BIGINT") -> str:
    field = f"f[{position + 1}]"
    return (
        f"WHEN NOT regexp_full_match({field}, '[+-]?[0-9]+')"
        f" OR try_cast({field} AS {sql_type}) IS NULL THEN {position}"
    )


_CHECKED_LINES = f"""
SELECT *, CASE WHEN needed IS NULL THEN 'unknown_feed' WHEN len(f) < needed THEN 'too_few_fields'
               WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason
FROM (
    SELECT *,
           CASE WHEN feed IN ('behavior', 'ad_clicks') THEN 5
                WHEN feed IN ('logins', 'orders') THEN 4
                WHEN feed = 'receipts' THEN 3 END AS needed,
           CASE feed
               WHEN 'behavior' THEN
                   CASE {_invalid_number_case(0)} {_invalid_number_case(1)} {_invalid_number_case(2, "INTEGER")} {_invalid_number_case(4)} END
               WHEN 'ad_clicks' THEN CASE {_invalid_number_case(0)} {_invalid_number_case(1)} {_invalid_number_case(4)} END
               WHEN 'receipts' THEN CASE {_invalid_number_case(2)} END
               ELSE CASE {_invalid_number_case(0)} {_invalid_number_case(3)} END
           END AS first_bad
    FROM (SELECT *, string_split(line, ',') AS f, count(*) AS copies FROM feed_lines GROUP BY ALL)
)
"""


def _valid_lines(feed_name: str) -> str:
    return f"({_CHECKED_LINES}) WHERE feed = '{feed_name}' AND reason IS NULL"


TYPED_BEHAVIOR = f"""
SELECT seq, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
       try_cast(f[3] AS BIGINT) AS category_id, f[4] AS behavior,
       try_cast(f[5] AS BIGINT) AS epoch_s
FROM {_valid_lines("behavior")}
"""

TYPED_AD_CLICKS = f"""
SELECT seq, f[1]::BIGINT AS user_id, f[2]::BIGINT AS ad_id, f[3] AS province, f[4] AS city,
       f[5]::BIGINT AS epoch_s
FROM {_valid_lines("ad_clicks")}
"""

TYPED_LOGINS = f"""
SELECT seq, f[1]::BIGINT AS user_id, f[2] AS ip, f[3] AS event_type, f[4]::BIGINT AS epoch_s
FROM {_valid_lines("logins")}
"""

TYPED_ORDER_EVENTS = f"""
SELECT seq, f[1]::BIGINT AS order_id, f[2] AS event_type, f[3] AS tx_id, f[4]::BIGINT AS epoch_s
FROM {_valid_lines("orders")}
"""

TYPED_RECEIPTS = f"""
SELECT seq, f[1] AS tx_id, f[2] AS pay_channel, f[3]::BIGINT AS epoch_s
FROM {_valid_lines("receipts")}
"""

QUARANTINED_LINES = f"""
SELECT seq, feed, file_name, line, reason,
       CASE WHEN reason = 'bad_number' THEN first_bad::BIGINT END AS bad_field
FROM ({_CHECKED_LINES})
WHERE reason IS NOT NULL
"""

FILE_VERDICTS = f"""
SELECT feed, file_name, count(*) AS line_cnt, count(reason) AS bad_cnt,
       min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
       sum(copies)::BIGINT - count(*) AS repeated_cnt, count(reason) = 0 AS accepted
FROM ({_CHECKED_LINES})
GROUP BY feed, file_name
"""

PARSED_REQUESTS = """
SELECT seq, f[1] AS ip, f[2] AS user_id, epoch(moment)::BIGINT AS ts, f[6] AS method, f[7] AS url
FROM (
    SELECT seq, string_split(line, ' ') AS f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS moment
    FROM access_log
)
WHERE f[7] <> '' AND strftime(moment, '%d/%m/%Y:%H:%M:%S') = f[4]
"""

VALID_MARKET_EVENTS = """
SELECT seq, user_id, behavior, channel, make_timestamp(epoch_ms * 1000) AS ts,
       received_ms - epoch_ms AS delay_ms
FROM market_events
WHERE user_id IS NOT NULL AND channel <> ''
  AND behavior IN ('CLICK', 'DOWNLOAD', 'INSTALL', 'UNINSTALL')
  AND epoch_ms BETWEEN 0 AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
"""


def _column_profile(feed: Feed, name: str) -> str:
    empty = padded = "NULL::BIGINT"
    if feed.columns[name] == "string":
        empty = f"count(*) FILTER ({name} = '')"
        padded = f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')"
    return f"""
    SELECT '{feed.table}' AS table_name, '{name}' AS column_name, count(*) AS row_cnt,
           count(*) - count({name}) AS null_cnt, count(DISTINCT {name}) AS distinct_cnt,
           {empty} AS empty_cnt, {padded} AS padded_cnt
    FROM {feed.table}
    """


QUALITY_PROFILE = "UNION ALL".join(
    _column_profile(feed, name) for feed in TYPED_FEEDS for name in feed.fields
)


def _event_lags(feed: Feed) -> str:
    time_ms = "epoch_ms" if feed is MARKET_EVENTS else "epoch_s * 1000"
    return f"""
    SELECT '{feed.table}' AS table_name, max({time_ms}) OVER (ORDER BY seq) - {time_ms} AS lag_ms
    FROM {feed.table}
    WHERE {time_ms} IS NOT NULL
    """


DISORDER_PROFILE = f"""
SELECT table_name, wait_s::BIGINT AS wait_s, count(*) AS row_cnt,
       count(*) FILTER (lag_ms > wait_s * 1000) AS beyond_cnt, max(lag_ms) AS max_lag_ms
FROM (
    SELECT *, unnest([0, 1, 2, 3, 60]) AS wait_s
    FROM ({"UNION ALL".join(map(_event_lags, TYPED_FEEDS))})
)
GROUP BY table_name, wait_s
"""

MISTIMED_EVENTS = """
WITH witnessed AS (
    SELECT seq, epoch_ms, times[len(times) // 2 + 1] AS median_ms,
           coalesce(epoch_ms - median_ms > 3000, false) AS is_early
    FROM (
        SELECT *, list_sort(
            list(epoch_ms) OVER (ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND 9 FOLLOWING)
        ) AS times
        FROM market_events
        WHERE epoch_ms IS NOT NULL
    )
)
SELECT seq, CASE WHEN is_early THEN 'too_early' ELSE 'too_late' END AS reason, epoch_ms, median_ms,
       max(CASE WHEN NOT is_early THEN epoch_ms END)
           OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000
           AS watermark_ms
FROM witnessed
QUALIFY is_early OR epoch_ms <= watermark_ms
UNION ALL
SELECT seq, 'no_time', NULL, NULL, NULL FROM market_events WHERE epoch_ms IS NULL
"""
