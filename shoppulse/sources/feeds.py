"""The shop's feeds and their schemas.

Every event has a `seq`, its arrival sequence number within its feed. It is unique and non-null,
and breaks ties between events in the same second.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, eq=False)
class Feed:
    """An event feed, defined by its table name and an ordered mapping of columns to SQL types."""

    table: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def fields(self) -> list[str]:
        """The payload columns (all but `seq`), in CSV field order."""
        return [name for name in self.columns if name != "seq"]

    def path(self, data_dir: str) -> str:
        """Return the path of the feed's table under `data_dir`."""
        return f"{data_dir}/{self.table}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's table from `data_dir` and validate its schema."""
        return self.conform(spark.read.parquet(self.path(data_dir)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, raising `ValueError` if any is missing or mistyped."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise ValueError(
                f"{self.table} does not fit its schema: {'; '.join(mismatches)}"
            )
        return df.select(*self.columns)


def _sequenced_feed(table: str, **fields: str) -> Feed:
    return Feed(table, {"seq": "bigint", **fields})


BEHAVIOR = _sequenced_feed(
    "user_behavior",
    user_id="bigint",
    item_id="bigint",
    category_id="bigint",
    behavior="string",
    epoch_s="bigint",
)
AD_CLICKS = _sequenced_feed(
    "ad_click_log",
    user_id="bigint",
    ad_id="bigint",
    province="string",
    city="string",
    epoch_s="bigint",
)
MARKET_EVENTS = _sequenced_feed(
    "market_events",
    user_id="bigint",
    behavior="string",
    channel="string",
    epoch_ms="bigint",
    received_ms="bigint",
)
LOGINS = _sequenced_feed(
    "login_events", user_id="bigint", ip="string", event_type="string", epoch_s="bigint"
)
ORDERS = _sequenced_feed(
    "order_events",
    order_id="bigint",
    event_type="string",
    tx_id="string",
    epoch_s="bigint",
)
RECEIPTS = _sequenced_feed(
    "receipt_events", tx_id="string", pay_channel="string", epoch_s="bigint"
)
ACCESS_LOG = _sequenced_feed("access_log", line="string")

# Raw lines of delivered CSV files. A redelivered file produces duplicate rows with the same `seq`.
DELIVERED_LINES = _sequenced_feed(
    "feed_lines", feed="string", file_name="string", line="string"
)

CLICK_FRAUD_LABELS = Feed(
    "click_reviews", {"user_id": "bigint", "is_fraud": "boolean", "held_out": "boolean"}
)

TYPED_FEEDS = (BEHAVIOR, AD_CLICKS, MARKET_EVENTS, LOGINS, ORDERS, RECEIPTS)
