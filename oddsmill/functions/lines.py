"""Compare the four betting lines across odds snapshots: spread, total and both moneylines."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, isnull, lit, struct, when

from oddsmill.functions.numbers import decimal_text
from oddsmill.schemas import LINE_COLS

# Display name of each line column in reports.
LINE_NAMES = {
    "spread_details": "Spread",
    "over_under": "Total (O/U)",
    "moneyline_home": "Moneyline Home",
    "moneyline_away": "Moneyline Away",
}


def has_no_lines() -> Column:
    """Return whether all four line columns are null."""
    spread, total, home, away = (isnull(line_col) for line_col in LINE_COLS)
    return spread & total & home & away


def count_moved_lines(old: Column, new: Column) -> Column:
    """Count the lines that changed between two snapshots, ignoring any that are null in either."""
    return sum(
        when(old[line_col] != new[line_col], 1).otherwise(0) for line_col in LINE_COLS
    )


def _format_line(snapshot: Column, line: str) -> Column:
    return (
        decimal_text(snapshot[line])
        if line == "over_under"
        else snapshot[line].cast("string")
    )


def moved_lines(old: Column, new: Column) -> Column:
    """Return an array of (line_name, old_value, new_value) structs for the lines that changed."""
    changes = [
        when(
            old[line_col] != new[line_col],
            struct(
                lit(display_name).alias("line_name"),
                _format_line(old, line_col).alias("old_value"),
                _format_line(new, line_col).alias("new_value"),
            ),
        )
        for line_col, display_name in LINE_NAMES.items()
    ]
    return array_compact(array(*changes))
