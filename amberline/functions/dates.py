"""Date arithmetic expressions, all independent of the session time zone."""


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date to the first day of its month, which reports use as the month key."""
    return f"trunc({date_expr}, 'month')"


def month_number(date_expr: str) -> str:
    """Return the months since January 1970, so that consecutive months are consecutive integers."""
    return f"((year({date_expr}) - 1970) * 12 + month({date_expr}) - 1)"


def month_start(month_index: str | int) -> str:
    """Return the first day of the month with the given `month_number`."""
    return f"add_months(DATE '1970-01-01', {month_index})"


def month_end(month_index: str | int) -> str:
    """Return the last day of the month with the given `month_number`."""
    return f"date_sub({month_start(f'{month_index} + 1')}, 1)"


def quarter_label(date_expr: str) -> str:
    """Format a date as its calendar quarter, e.g. 2025Q1."""
    return f"concat(year({date_expr}), 'Q', quarter({date_expr}))"


def utc_day(timestamp_expr: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400)))"
