"""Window arithmetic and formatting on epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS


def window_start(time_ms: Column, size_ms: int | Column, offset_ms: int = 0) -> Column:
    """Return the start of the tumbling window containing ``time_ms``.

    Negative timestamps are also rounded down, not toward zero.
    """
    return time_ms - F.pmod(time_ms - offset_ms if offset_ms else time_ms, size_ms)


def ceil_to_period(time_ms: Column, period_ms: int) -> Column:
    """Round ``time_ms`` up to the nearest multiple of ``period_ms``."""
    return time_ms + F.pmod(-time_ms, period_ms)


def current_time_ms() -> Column:
    """Return the current processing time in epoch milliseconds.

    A streaming query evaluates it once per micro-batch and reuses that value on replay.
    """
    return F.unix_millis(F.current_timestamp())


def format_timestamp_ms(time_ms: Column, zone: str) -> Column:
    """Format ``time_ms`` as ``yyyy-MM-dd HH:mm:ss.SSS`` in time zone ``zone``.

    ``date_format`` uses the session time zone and shifts times that fall into its daylight-saving
    gaps, so the string is built from a ``TIMESTAMP_NTZ`` instead.
    """
    local_seconds = F.unix_seconds(
        F.from_utc_timestamp(F.timestamp_millis(time_ms), zone)
    )
    local_ts = (
        F.expr("TIMESTAMP_NTZ '1970-01-01'")
        + F.expr("INTERVAL 1 SECOND") * local_seconds
    )
    millis = F.lpad(F.pmod(time_ms, SECOND_MS).cast("string"), 3, "0")
    return F.concat(local_ts.cast("string"), F.lit("."), millis)
