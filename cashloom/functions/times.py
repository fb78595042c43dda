"""Expressions for ``timestamp_ntz`` values. None of them depends on the session time zone."""

from datetime import date, datetime, time, timedelta

from cashloom.functions.expressions import literal


def seconds_after(end: str, start: str) -> str:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return f"CAST({end} - {start} AS decimal(24,6))"


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(CAST({timestamp} AS date), 'MONTH')"


def midnight_after(timestamp: str, days: int) -> str:
    """Truncate the timestamp to midnight and add ``days`` days."""
    return f"CAST(date_add(CAST({timestamp} AS date), {days}) AS timestamp_ntz)"


def in_date_range(
    timestamp: str, start_date: date | None, end_date: date | None
) -> str:
    """Check whether the timestamp's date is between ``start_date`` and ``end_date``, inclusive; ``None`` is unbounded."""
    bounds = []
    if start_date:
        bounds.append(
            f"{timestamp} >= {literal(datetime.combine(start_date, time.min))}"
        )
    if end_date:
        bounds.append(
            f"{timestamp} < {literal(datetime.combine(end_date + timedelta(days=1), time.min))}"
        )
    return f"({' AND '.join(bounds) or 'true'})"
