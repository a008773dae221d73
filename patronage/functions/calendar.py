"""Calendar arithmetic. All times are UTC, and weeks start on Monday, which is day 0."""

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def month_number(timestamp: str) -> str:
    """Return the number of calendar months since January 1970."""
    return f"((year({timestamp}) - 1970) * 12 + month({timestamp}) - 1)"


def month_start(month_index: str) -> str:
    """Return the first day of the month with the given ``month_number``."""
    return f"add_months(DATE'1970-01-01', {month_index})"


def whole_days_between(earlier: str, later: str) -> str:
    """Count the full 24-hour periods between two timestamps, e.g. 0 from 23:00 to 01:00 the next day."""
    return f"((unix_micros({later}) - unix_micros({earlier})) div {DAY_MS * 1000})"
