"""Small test tables dense with edge cases. All data, including malformed lines, is synthetic.

Each table has a hot key with at least a third of its rows, nulls, misspellings, duplicate events,
time gaps at and around every rule's boundaries, out-of-order events, and a date rollover midway.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from shoppulse.sources import feeds
from shoppulse.sources.feeds import Feed
from tests.support import add_file, split_into_chunks

MIDNIGHT = 1709654400
MAX_DISORDER_S = 700
RESET_CLOCK_TIMES = (-86401, -3600, -1, 0, 0, 1, 946684800)

GENERAL_EVENTS = Feed(
    "events", {"event_id": "bigint", "event_type": "string", "ts": "timestamp_ntz"}
)


class _FeedGenerator:
    def __init__(self, seed: int, reset_clocks: bool) -> None:
        self.random = random.Random(seed)
        self.reset_clocks = reset_clocks
        self.now = MIDNIGHT

    def pick(self, common_values: list, *edge_cases: object) -> object:
        return self.random.choice(
            [*edge_cases, None] if self.random.random() < 0.06 else common_values
        )

    def key(self, count: int) -> int | None:
        return self.pick(
            [7] * (count // 2 + 1) + list(range(-2, count - 2)), 2**63 - 1, -(2**63)
        )

    def log(self, count: int, gaps: list[int], make_event) -> list[tuple]:
        """Generate `count` events plus duplicates, in arrival order with non-contiguous `seq`."""
        intervals = [self.random.choice(gaps) for _ in range(count)]
        ts, arrivals = MIDNIGHT - sum(intervals) // 2, []
        for interval in intervals:
            self.now = ts = ts + interval
            outlier_times = RESET_CLOCK_TIMES if self.reset_clocks else ()
            fields = make_event(self.pick([ts], ts, *outlier_times))
            for _ in range(self.random.choice([1] * 12 + [2])):
                delay = self.random.choice(
                    [0] * 25 + [1, 2, 3, 4, 30, 62, 300, MAX_DISORDER_S]
                )
                arrivals.append((ts + delay, self.random.random(), fields))
        arrivals.sort(key=lambda arrival: arrival[:2])
        return [
            (3 * index - 50, *fields) for index, (_, _, fields) in enumerate(arrivals)
        ]

    def behavior(self, ts: int | None) -> tuple:
        behavior = self.pick(["pv"] * 6 + ["cart", "fav", "buy"], "PV", "pv ", "")
        return self.key(25), self.key(12), self.pick([1, 1, 2, 3]), behavior, ts

    def ad_click(self, ts: int | None) -> tuple:
        user_id = self.pick([7] * 9 + [1, 2, 3], 4)
        ad_id = self.pick([7] * 30 + [1, 2, 3, 4, 5, 6])
        return (
            user_id,
            ad_id,
            self.pick(["north", "south"], "North", ""),
            self.pick(["a", "b"], ""),
            ts,
        )

    def market_event(self, ts: int | None) -> tuple:
        behavior = self.pick(
            ["CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL"], "uninstall", ""
        )
        event_ms = (
            None if ts is None else ts * 1000 + self.random.choice([0, 0, 1, 999])
        )
        received_ms = self.now * 1000 + self.random.choice([-5, 0, 4999])
        return (
            self.key(30),
            behavior,
            self.pick(["store", "chat"], "Chat", ""),
            event_ms,
            received_ms,
        )

    def login(self, ts: int | None) -> tuple:
        ip = self.pick(
            ["10.0.0.1"] * 30 + [f"10.0.1.{n}" for n in range(90)], "", "::1"
        )
        return (
            self.key(14),
            ip,
            self.pick(["fail"] * 3 + ["success"], "FAIL", "fail "),
            ts,
        )

    def transaction(self) -> str | None:
        return self.pick(
            ["hot"] * 6 + [f"t{n}" for n in range(5)], "", " ", "HOT", "once"
        )

    def order_event(self, ts: int | None) -> tuple:
        event_type = self.pick(["create", "pay", "pay"], "refund", "PAY", " create")
        return (
            self.key(60),
            event_type,
            "" if event_type == "create" else self.transaction(),
            ts,
        )

    def receipts(self, orders: list[tuple]) -> list[tuple]:
        return [
            (
                seq,
                self.pick([tx_id], self.transaction()),
                self.pick(["card", "wallet"], "Card"),
                (
                    None
                    if ts is None
                    else ts + self.random.choice([-4, -3, -1, 0, 0, 2, 5, 6])
                ),
            )
            for seq, _, event_type, tx_id, ts in orders
            if event_type != "create"
        ]

    def log_line(self, ts: int | None) -> tuple:
        timestamp = datetime.fromtimestamp(ts or 0, UTC).strftime("%d/%m/%Y:%H:%M:%S")
        invalid_timestamps = [
            "30/02/2024:10:00:00",
            "04/Mar/2024:10:00:00",
            "05/03/2024:24:00:00",
        ]
        timestamp = self.pick(
            [timestamp],
            *invalid_timestamps,
            "5/3/2024:1:00:00",
            "05/03/2024:15:59:60",
            timestamp + "x",
        )
        urls = ["/"] * 5 + [
            "/a",
            "/A",
            "/a?q=1",
            "/b#top",
            "/c",
            "/～",
            "/\U0001f600",
            "/x.CSS",
        ]
        fields = [self.pick(["10.0.0.1", "10.0.0.2"]), "-", "-", timestamp, "+0800"]
        fields += [
            self.pick(["GET"] * 6 + ["POST"], "get"),
            self.pick(urls, "", "?q", "/a HTTP/1.1"),
        ]
        return (" ".join(field for field in fields if field is not None),)

    def delivered_lines(self, tables: dict[str, list[tuple]]) -> list[tuple]:
        numeric_edge_cases = [
            "",
            " 1",
            "1.0",
            '"1"',
            "+007",
            "-0",
            "1e3",
            "١",
            "+",
            "2147483648",
        ]
        numeric_edge_cases += ["9223372036854775808", "0" * 30 + "5", "1\n"]
        lines = []
        for feed_name, rows in tables.items():
            for index, (_, *values) in enumerate(rows[:200]):
                fields = ["0" if value is None else str(value) for value in values]
                if index < 120 and self.random.random() < 0.4:
                    fields[self.random.randrange(len(fields))] = self.random.choice(
                        numeric_edge_cases
                    )
                    fields = self.random.choice(
                        [fields] * 4 + [fields[:-1], [], [*fields, "x"]]
                    )
                lines.append(
                    (len(lines), feed_name, f"file-{index // 40}.csv", ",".join(fields))
                )
        return lines + lines[::7]


def make_tables(seed: int = 1, reset_clocks: bool = True) -> dict[Feed, list[tuple]]:
    """Generate rows for every feed. Without `reset_clocks`, max delay is about `MAX_DISORDER_S`."""
    generator = _FeedGenerator(seed, reset_clocks)
    behavior = generator.log(
        700, [0, 0, 1, 60, 299, 300, 300, 1500, 1800], generator.behavior
    )
    clicks = generator.log(500, [0, 0, 1, 5, 100], generator.ad_click)
    logins = generator.log(700, [0, 0, 1, 1, 1, 2, 3, 5] * 12 + [1200], generator.login)
    orders = generator.log(
        600, [0, 0, 0, 0, 1, 1, 2, 450, 899, 900], generator.order_event
    )
    receipts = generator.receipts(orders)
    # Temporarily delay one channel's receipts, with an idle period in between.
    for seq, (offset_s, lag_s) in enumerate(
        [(0, 6), (1, 9), (2, 5), (700, 6), (1100, 0)], 10_000
    ):
        orders.append((seq, 100, "pay", f"slow{seq}", generator.now + offset_s))
        receipts.append((seq, f"slow{seq}", "bank", generator.now + offset_s + lag_s))
    # Add one unmatched transaction on each side.
    orders.append((10_005, 100, "refund", "only paid", generator.now + 1100))
    receipts.append((10_005, "only received", None, generator.now + 1100))
    csv_feeds = {
        "behavior": behavior,
        "ad_clicks": clicks,
        "logins": logins,
        "orders": orders,
    }
    csv_feeds |= {"receipts": receipts, "Orders": orders[:5], "": orders[:2]}
    # These timestamps span the hour skipped by daylight saving in the test session's time zone.
    timestamps = [
        datetime(2024, 3, 10, 1) + timedelta(seconds=149.75 * n) for n in range(80)
    ]
    timestamps += [None, datetime(1969, 12, 31, 23, 59, 59, 500000)]
    return {
        feeds.BEHAVIOR: behavior,
        feeds.AD_CLICKS: clicks,
        feeds.MARKET_EVENTS: generator.log(
            200, [0, 0, 1, 5] * 20 + [86400], generator.market_event
        ),
        feeds.LOGINS: logins,
        feeds.ORDERS: orders,
        feeds.RECEIPTS: receipts,
        feeds.ACCESS_LOG: generator.log(400, [0, 1, 2, 5, 20], generator.log_line),
        feeds.DELIVERED_LINES: generator.delivered_lines(csv_feeds),
        feeds.CLICK_FRAUD_LABELS: [
            (7, True, False),
            (1, False, False),
            (2, False, True),
            (99, True, True),
        ],
        GENERAL_EVENTS: [
            (1, generator.pick(["view", "click"], ""), ts) for ts in timestamps
        ],
    }


def write_tables(directory: Path, tables: dict[Feed, list[tuple]]) -> Path:
    """Write each table as two files, with its rows in random order."""
    for feed, rows in tables.items():
        for chunk in split_into_chunks(random.Random(0).sample(rows, len(rows)), 2):
            add_file(directory, feed, chunk)
    return directory
