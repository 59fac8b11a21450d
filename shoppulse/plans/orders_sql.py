"""DuckDB SQL equivalents of the `plans.orders` queries that have exact results."""

from shoppulse.plans.logins_sql import FAIL_PERIODS
from shoppulse.plans.marketing_sql import AD_BLACKLIST
from shoppulse.plans.shared_sql import floor_to, hour_end, shop_day

_CREATE_AND_PAY_EVENTS = """
SELECT *
FROM order_events
WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
"""

ORDER_OUTCOMES = f"""
WITH steps AS ({_CREATE_AND_PAY_EVENTS})
SELECT c.seq AS create_seq, c.order_id, c.epoch_s AS create_ts, c.epoch_s + 900 AS deadline,
       if(count(p.seq) > 0, 'payed', 'timeout') AS status, min(p.epoch_s) AS pay_ts
FROM steps c
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'pay') p
    ON p.order_id = c.order_id
    AND (p.epoch_s, p.seq) > (c.epoch_s, c.seq)
    AND p.epoch_s < c.epoch_s + 900
WHERE c.event_type = 'create'
GROUP BY c.seq, c.order_id, c.epoch_s
"""

ORDERS_PAID_IN_TIME = f"""
SELECT create_seq, order_id, create_ts, pay_ts FROM ({ORDER_OUTCOMES}) WHERE status = 'payed'
"""

ORDERS_TIMED_OUT = f"""
SELECT create_seq, order_id, create_ts, deadline FROM ({ORDER_OUTCOMES}) WHERE status = 'timeout'
"""

PAYMENT_STATUSES = f"""
WITH steps AS (
    SELECT *, lag(event_type) OVER turn AS type_before,
           epoch_s - lag(epoch_s) OVER turn AS gap_before,
           lead(epoch_s) OVER turn - epoch_s AS gap_after
    FROM ({_CREATE_AND_PAY_EVENTS})
    WINDOW turn AS (PARTITION BY order_id ORDER BY epoch_s, seq)
)
SELECT seq, order_id,
       if(type_before = 'create' AND gap_before <= 900, 'payed', 'payed timeout') AS status,
       epoch_s AS ts
FROM steps
WHERE event_type = 'pay'
UNION ALL
SELECT seq, order_id, 'pay timeout', epoch_s + 900
FROM steps
WHERE event_type = 'create' AND (gap_after IS NULL OR gap_after > 900)
"""

ORDER_STATES = """
SELECT order_id,
       min(epoch_s) FILTER (event_type = 'create') AS created_ts,
       min(epoch_s) FILTER (event_type = 'pay') AS paid_ts,
       last(event_type ORDER BY epoch_s, seq) AS last_event_type,
       max(epoch_s) AS last_ts,
       last(tx_id ORDER BY epoch_s, seq) FILTER (tx_id <> '') AS tx_id,
       count(*) AS event_cnt
FROM order_events
WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL
GROUP BY order_id
"""

_CREATED_ORDERS = f"""
WITH steps AS ({_CREATE_AND_PAY_EVENTS}),
creations AS (
    SELECT order_id, min(epoch_s) AS create_ts FROM steps WHERE event_type = 'create' GROUP BY ALL
)
SELECT c.order_id, create_ts, p.epoch_s AS pay_ts, p.tx_id, p.epoch_s - create_ts AS wait
FROM creations c
LEFT JOIN (SELECT * FROM steps WHERE event_type = 'pay') p
    ON p.order_id = c.order_id AND p.epoch_s >= create_ts
QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY p.epoch_s, p.seq) = 1
"""

PAY_LATENCY = f"""
SELECT * EXCLUDE (waits),
       waits[(len(waits) * 50 + 99) // 100] AS p50_s,
       waits[(len(waits) * 90 + 99) // 100] AS p90_s,
       waits[(len(waits) * 99 + 99) // 100] AS p99_s
FROM (
    SELECT {hour_end("create_ts")} AS window_end, count(*) AS order_cnt,
           count(*) FILTER (wait <= 900) AS in_time_cnt, count(*) FILTER (wait > 900) AS late_cnt,
           count(*) - count(wait) AS unpaid_cnt,
           list(wait ORDER BY wait) FILTER (wait IS NOT NULL) AS waits
    FROM ({_CREATED_ORDERS})
    GROUP BY ALL
)
"""

OPEN_ORDERS_BACKLOG = f"""
WITH created AS ({_CREATED_ORDERS}),
changes AS (
    SELECT create_ts AS t, 'opened' AS change FROM created
    UNION ALL
    SELECT if(wait <= 900, pay_ts, create_ts + 900), if(wait <= 900, 'paid', 'expired') FROM created
),
minutes AS (
    SELECT {floor_to("t", 60)} + 60 AS minute_end,
           count(*) FILTER (change = 'opened') AS opened,
           count(*) FILTER (change = 'paid') AS paid,
           count(*) FILTER (change = 'expired') AS expired
    FROM changes
    GROUP BY ALL
)
SELECT *, (sum(opened - paid - expired) OVER (ORDER BY minute_end))::BIGINT AS open_cnt FROM minutes
"""

PAYMENT_ROWS = "SELECT * FROM order_events WHERE tx_id <> ''"

PAY_RECEIPT_PAIRS = f"""
SELECT p.seq AS pay_seq, r.seq AS receipt_seq, p.tx_id, p.order_id, p.epoch_s AS pay_ts,
       r.pay_channel, r.epoch_s AS receipt_ts
FROM ({PAYMENT_ROWS}) p
JOIN receipt_events r ON r.tx_id = p.tx_id AND r.epoch_s BETWEEN p.epoch_s - 3 AND p.epoch_s + 5
"""

RECONCILIATION = f"""
WITH RECURSIVE pays AS (SELECT * FROM ({PAYMENT_ROWS}) WHERE epoch_s IS NOT NULL),
receipts AS (SELECT * FROM receipt_events WHERE epoch_s IS NOT NULL),
entries AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, side, seq) AS turn
    FROM (
        SELECT tx_id, epoch_s, 'pay' AS side, seq FROM pays
        UNION ALL
        SELECT tx_id, epoch_s, 'receipt', seq FROM receipts WHERE tx_id <> ''
    )
),
walk(tx_id, turn, epoch_s, side, seq, partner) AS (
    SELECT tx_id, turn, epoch_s, side, seq, NULL::BIGINT FROM entries WHERE turn = 1
    UNION ALL
    SELECT e.tx_id, e.turn, e.epoch_s, e.side, e.seq,
           CASE WHEN w.partner IS NULL AND w.side <> e.side
                AND e.epoch_s - w.epoch_s <= if(w.side = 'pay', 5, 3) THEN w.seq END
    FROM walk w JOIN entries e ON e.tx_id = w.tx_id AND e.turn = w.turn + 1
),
matches AS (
    SELECT if(side = 'pay', seq, partner) AS paid, if(side = 'pay', partner, seq) AS received
    FROM walk
    WHERE partner IS NOT NULL
)
SELECT p.seq AS pay_seq, r.seq AS receipt_seq,
       CASE WHEN r.seq IS NULL THEN 'payButNoReceipt' WHEN p.seq IS NULL THEN 'receiptButNoPay'
            ELSE 'payAndReceipt' END AS status,
       coalesce(p.tx_id, r.tx_id) AS tx_id, p.order_id, p.epoch_s AS pay_ts, r.pay_channel,
       r.epoch_s AS receipt_ts
FROM pays p LEFT JOIN matches ON paid = p.seq FULL JOIN receipts r ON r.seq = received
"""

PAYMENTS_WITHOUT_RECEIPT = f"""
SELECT pay_seq, p.tx_id, order_id, pay_ts, r.epoch_s - pay_ts AS nearest_offset_s
FROM ({RECONCILIATION}) p LEFT JOIN receipt_events r ON r.tx_id = p.tx_id
WHERE status = 'payButNoReceipt'
QUALIFY row_number() OVER (
    PARTITION BY pay_seq ORDER BY abs(r.epoch_s - pay_ts) NULLS LAST, r.epoch_s
) = 1
"""

RECEIPTS_WITHOUT_PAYMENT = f"""
SELECT receipt_seq, r.tx_id, pay_channel, receipt_ts, p.epoch_s AS nearest_pay_ts,
       p.order_id AS nearest_order_id
FROM ({RECONCILIATION}) r
LEFT JOIN (SELECT * FROM ({PAYMENT_ROWS}) WHERE epoch_s IS NOT NULL) p ON p.tx_id = r.tx_id
WHERE status = 'receiptButNoPay'
QUALIFY row_number() OVER (
    PARTITION BY receipt_seq ORDER BY abs(p.epoch_s - receipt_ts), p.epoch_s, p.seq
) = 1
"""

DAILY_RECONCILIATION = f"""
SELECT {shop_day("coalesce(pay_ts, receipt_ts)")} AS day, pay_channel,
       count(*) FILTER (status = 'payAndReceipt') AS matched_cnt,
       count(*) FILTER (status = 'payButNoReceipt') AS pay_only_cnt,
       count(*) FILTER (status = 'receiptButNoPay') AS receipt_only_cnt,
       avg(receipt_ts - pay_ts) AS mean_offset_s
FROM ({RECONCILIATION})
GROUP BY ALL
"""

ORDER_SETTLEMENT = f"""
SELECT order_id, create_ts, pay_ts, o.tx_id, r.epoch_s AS receipt_ts, r.pay_channel,
       CASE WHEN pay_ts IS NULL THEN 'unpaid' WHEN wait > 900 THEN 'paid_late'
            WHEN r.seq IS NULL THEN 'unconfirmed' ELSE 'settled' END AS stage
FROM ({_CREATED_ORDERS}) o
LEFT JOIN (SELECT * FROM receipt_events WHERE tx_id <> '') r
    ON r.tx_id = o.tx_id AND r.epoch_s BETWEEN pay_ts - 3 AND pay_ts + 5
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.epoch_s, r.seq) = 1
"""

REUSED_TRANSACTIONS = """
SELECT tx_id, count(*) FILTER (side = 'pay') AS pay_cnt, count(DISTINCT order_id) AS order_cnt,
       count(*) FILTER (side = 'receipt') AS receipt_cnt,
       min(epoch_s) AS first_ts, max(epoch_s) AS last_ts
FROM (
    SELECT DISTINCT 'pay' AS side, * EXCLUDE (seq) FROM order_events WHERE event_type = 'pay'
    UNION ALL BY NAME
    SELECT DISTINCT 'receipt' AS side, * EXCLUDE (seq) FROM receipt_events
)
WHERE tx_id <> '' AND epoch_s IS NOT NULL
GROUP BY tx_id
HAVING pay_cnt > 1 OR receipt_cnt > 1
"""

ROUTED_OUTPUTS = f"""
SELECT status AS label, count(*) AS cnt, min(ts) AS first_ts, max(ts) AS last_ts
FROM (
    SELECT status, ts FROM ({PAYMENT_STATUSES})
    UNION ALL
    SELECT status, coalesce(pay_ts, receipt_ts) FROM ({RECONCILIATION})
)
GROUP BY ALL
"""

ALERTS_WITHOUT_MESSAGES = f"""
SELECT 'login_burst' AS kind, first_seq AS seq, user_id::VARCHAR AS subject, first_ts AS ts
FROM ({FAIL_PERIODS})
UNION ALL
SELECT 'ad_blacklist', seq, user_id || ':' || ad_id, ts FROM ({AD_BLACKLIST})
UNION ALL
SELECT status, coalesce(pay_seq, receipt_seq), tx_id, coalesce(pay_ts, receipt_ts)
FROM ({RECONCILIATION})
WHERE status <> 'payAndReceipt'
"""

CHANNEL_OUTAGES = f"""
WITH paid AS (SELECT tx_id, min(epoch_s) AS pay_ts FROM order_events GROUP BY tx_id),
received AS (
    FROM receipt_events WHERE tx_id <> '' AND epoch_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, seq) = 1
),
periods AS (
    SELECT pay_channel, {floor_to("pay_ts", 300)} AS period, count(*) AS n,
           count(*) FILTER (epoch_s - pay_ts > 5) AS slow
    FROM paid JOIN received USING (tx_id) WHERE pay_ts IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (2 * slow <= n) OVER (PARTITION BY pay_channel ORDER BY period) AS run
    FROM periods
)
SELECT pay_channel, min(period) AS start_ts, max(period) + 300 AS end_ts,
       sum(n)::BIGINT AS tx_cnt, sum(slow)::BIGINT AS slow_cnt
FROM runs WHERE 2 * slow > n
GROUP BY pay_channel, run
HAVING slow_cnt >= 3
"""

OPEN_TRANSACTIONS = f"""
WITH entries AS (
    SELECT *, {shop_day("epoch_s")} AS own_day
    FROM (
        SELECT seq, tx_id, epoch_s, 'receipt' AS missing, order_id, NULL AS pay_channel
        FROM order_events
        UNION ALL
        SELECT seq, tx_id, epoch_s, 'payment', NULL, pay_channel FROM receipt_events
    )
    WHERE epoch_s IS NOT NULL AND tx_id <> ''
)
SELECT day, tx_id, missing, epoch_s AS since_ts, order_id, pay_channel, day - own_day AS age_days
FROM (SELECT DISTINCT own_day AS day FROM entries) JOIN entries ON own_day <= day
QUALIFY count(DISTINCT missing) OVER (PARTITION BY day, tx_id) = 1
    AND row_number() OVER (PARTITION BY day, tx_id ORDER BY epoch_s, seq) = 1
"""

DEADLINES_AND_SILENCES = f"""
WITH heard AS (
    SELECT 'order_events' AS feed, epoch_s FROM order_events WHERE epoch_s IS NOT NULL
    UNION
    SELECT 'receipt_events', epoch_s FROM receipt_events WHERE epoch_s IS NOT NULL
), silences AS (
    SELECT feed, epoch_s AS silent_since_ts, epoch_s + 301 AS alarm,
           lead(epoch_s) OVER (PARTITION BY feed ORDER BY epoch_s) AS resumed
    FROM heard
    QUALIFY coalesce(resumed > alarm, alarm <= (SELECT max(epoch_s) FROM heard))
), missed AS (
    SELECT status AS kind, 'order_events' AS feed, create_seq AS seq, deadline AS ts
    FROM ({ORDER_OUTCOMES}) WHERE status = 'timeout'
    UNION ALL
    SELECT status, CASE WHEN pay_seq IS NULL THEN 'order_events' ELSE 'receipt_events' END,
           coalesce(pay_seq, receipt_seq), coalesce(pay_ts + 5, receipt_ts + 3)
    FROM ({RECONCILIATION}) WHERE status <> 'payAndReceipt'
)
SELECT m.*, silent_since_ts
FROM missed m
LEFT JOIN silences s ON m.feed = s.feed AND ts >= alarm AND ts < coalesce(resumed, ts + 1)
UNION ALL
SELECT 'silent', feed, NULL, alarm, silent_since_ts FROM silences
UNION ALL
SELECT 'resumed', feed, NULL, resumed, silent_since_ts FROM silences WHERE resumed IS NOT NULL
"""
