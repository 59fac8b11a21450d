"""Parsing and validation of CSV feed lines.

The format has no header or quoting, ignores extra fields and preserves empty strings.
Spark's CSV reader differs on the last three points, so lines are split with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.fields import evaluate_once, parse_strict_integer
from shoppulse.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS, Feed
from shoppulse.sources.text_files import read_lines

# CSV feeds, keyed by the feed name used in deliveries.
CSV_FEEDS = {
    "behavior": BEHAVIOR,
    "ad_clicks": AD_CLICKS,
    "logins": LOGINS,
    "orders": ORDERS,
    "receipts": RECEIPTS,
}

# Fields that are stored as bigint but must fit a narrower type when parsed.
NARROW_NUMERIC_TYPES = {"category_id": "int"}


def read_delivery(spark: SparkSession, path: str, feed_name: str) -> DataFrame:
    """Read one feed's CSV files under `path` as `(seq, feed, file_name, line, line_no)`."""
    return read_lines(spark, path).select(
        "seq", F.lit(feed_name).alias("feed"), "file_name", "line", "line_no"
    )


def parse_csv(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines into the typed fields of `feed`, setting `reason` and `bad_field` if invalid."""
    typed_df = _split_fields(lines_df).withColumns(_typed_fields(feed))
    return _with_error_columns(typed_df, _validation_error(feed))


def scan_feed(delivery: DataFrame, feed_name: str) -> DataFrame:
    """Return one feed's valid lines from a delivery as typed, deduplicated events."""
    feed = CSV_FEEDS[feed_name]
    parsed_df = parse_csv(delivery.filter(F.col("feed") == feed_name), feed)
    return parsed_df.filter("reason IS NULL").select(*feed.columns).distinct()


def check_delivered_lines(delivery: DataFrame) -> DataFrame:
    """Validate lines from any mix of feeds, adding `reason` and `bad_field` (null if valid)."""
    error = F.when(~F.col("feed").isin(*CSV_FEEDS), _error_struct("unknown_feed"))
    for name, feed in CSV_FEEDS.items():
        error = error.when(F.col("feed") == name, _validation_error(feed))
    return _with_error_columns(_split_fields(delivery), error)


def repair_invalid_lines(delivery: DataFrame) -> DataFrame:
    """Fix common formatting errors in a delivery's invalid lines, leaving valid lines unchanged.

    Replaces semicolons with commas, removes double quotes, then trims each field.
    """
    fields = F.split(F.translate("line", ';"', ","), ",")
    repaired_line = F.array_join(F.transform(fields, lambda field: F.trim(field)), ",")
    line = F.when(F.isnull("reason"), F.col("line")).otherwise(repaired_line)
    return (
        check_delivered_lines(delivery)
        .withColumn("line", line)
        .select(delivery.columns)
    )


def _split_fields(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("_fields", evaluate_once(F.split("line", ",")))


def _typed_fields(feed: Feed) -> dict[str, Column]:
    def parse_field(position: int, name: str) -> Column:
        text = F.get("_fields", position)
        if feed.columns[name] == "string":
            return text
        return parse_strict_integer(text, NARROW_NUMERIC_TYPES.get(name, "bigint"))

    return {
        name: parse_field(position, name) for position, name in enumerate(feed.fields)
    }


def _validation_error(feed: Feed) -> Column:
    error = F.when(
        F.size("_fields") < len(feed.fields), _error_struct("too_few_fields")
    )
    for position, (name, value) in enumerate(_typed_fields(feed).items()):
        if feed.columns[name] != "string":
            error = error.when(value.isNull(), _error_struct("bad_number", position))
    return error


def _error_struct(reason: str, position: int | None = None) -> Column:
    return F.struct(
        F.lit(reason).alias("reason"), F.lit(position).cast("long").alias("bad_field")
    )


def _with_error_columns(lines_df: DataFrame, error: Column) -> DataFrame:
    validated_df = lines_df.withColumn("_fault", evaluate_once(error))
    return validated_df.select("*", "_fault.reason", "_fault.bad_field").drop(
        "_fields", "_fault"
    )
