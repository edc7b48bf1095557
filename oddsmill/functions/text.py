"""String expressions for names and pattern matching. Whitespace handling is Unicode-aware."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_like,
    when,
)


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise."""
    return coalesce(regexp_like(text, lit(r"(?U)\S")), lit(False))


def nickname(team: Column | str) -> Column:
    """Extract the last word of a team name, or an empty string if the name is null or blank."""
    return coalesce(regexp_extract(team, r"(?U)(?<!\S)(\S++)\s*+\z", 1), lit(""))


def contains_pattern(text: Column | str, pattern: str | None) -> Column:
    """Return whether a regex matches anywhere in the text (case-insensitive, accent-sensitive).

    A missing or empty pattern matches everything, including null text. The pattern is compiled on
    the driver so that an invalid one fails before any job runs.
    """
    if not pattern:
        return lit(True)
    SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    return regexp_like(text, lit(f"(?idU){pattern}"))


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    empty_array = array().cast("array<string>")
    return concat(
        *[
            when(condition, array(lit(label))).otherwise(empty_array)
            for label, condition in conditions.items()
        ]
    )
