"""Parsing and validation of web server access logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.fields import is_non_empty, evaluate_once

# Positions of the fields to extract from a line such as
#   10.0.1.9 - - 04/03/2024:01:42:52 +0000 GET /cart
FIELD_POSITIONS = {"ip": 0, "user_id": 1, "time": 3, "method": 5, "url": 6}
# dd/MM/yyyy:HH:mm:ss
TIME_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

REQUEST_COLUMNS = ("seq", "ip", "user_id", "ts", "method", "url")


def parse_access_log(lines_df: DataFrame, log_timezone: str = "UTC") -> DataFrame:
    """Parse batch or streaming log lines into request fields, setting `reason` on invalid lines.

    The logged UTC offset is unreliable, so timestamps are interpreted in `log_timezone`.
    """
    fields = {
        name: F.get("_fields", position) for name, position in FIELD_POSITIONS.items()
    }
    reason = (
        F.when(F.col("url").isNull(), "too_few_fields")
        .when(F.col("ts").isNull(), "bad_time")
        .when(~is_non_empty("url"), "empty_url")
    )
    return (
        lines_df.withColumn("_fields", evaluate_once(F.split("line", " ")))
        .withColumns(fields)
        .withColumn(
            "ts", evaluate_once(_parse_epoch_seconds(F.col("time"), log_timezone))
        )
        .withColumn("reason", reason)
        .drop("_fields", "time")
    )


def scan_access_log(lines_df: DataFrame, log_timezone: str = "UTC") -> DataFrame:
    """Return the valid requests from batch or streaming log lines."""
    return (
        parse_access_log(lines_df, log_timezone)
        .filter("reason IS NULL")
        .select(*REQUEST_COLUMNS)
    )


def _parse_epoch_seconds(text: Column, timezone: str) -> Column:
    def extract_int(start: int, length: int = 2) -> Column:
        return F.substring(text, start, length).try_cast("int")

    timestamp = F.try_make_timestamp(
        years=extract_int(7, 4),
        months=extract_int(4),
        days=extract_int(1),
        hours=extract_int(12),
        mins=extract_int(15),
        secs=extract_int(18),
        timezone=F.lit(timezone),
    )
    return F.when(text.rlike(TIME_PATTERN), F.unix_seconds(timestamp))
