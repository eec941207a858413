"""SQL expressions for timestamps, independent of the session time zone."""


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
