"""UTC date and time expressions that are independent of the session time zone."""

DAY_MICROS = 86_400_000_000


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / 86400)))"


def utc_week(ts: str) -> str:
    """Return the start date (Monday) of the timestamp's UTC week."""
    return f"trunc({utc_date(ts)}, 'WEEK')"


def utc_hour(ts: str) -> str:
    """Truncate a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({ts}) / 3600) * 3600)"


def seconds_between(start_ts: str, end_ts: str) -> str:
    """Return the number of whole seconds elapsed from ``start_ts`` to ``end_ts``."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts})) DIV 1000000"
