"""Reverse-timestamp row keys for a serving table, so a service prefix scan returns newest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.functions.times import DAY, HOUR, MINUTE, position_in_cycle, utc_date

SEPARATOR = "#"


def key_prefix(service: str) -> str:
    """Return the row key prefix for a service."""
    return service + SEPARATOR


def row_key(service: str = "service", bucket_start: str = "bucket_start") -> Column:
    """The service and its minute with each digit d as 9-d, such as `auth#7974-96-98T89:94`."""
    minute = F.format_string(
        "%sT%02d:%02d",
        utc_date(bucket_start).cast("string"),
        position_in_cycle(bucket_start, HOUR, DAY),
        position_in_cycle(bucket_start, MINUTE, HOUR),
    )
    return F.concat(
        service, F.lit(SEPARATOR), F.translate(minute, "0123456789", "9876543210")
    )
