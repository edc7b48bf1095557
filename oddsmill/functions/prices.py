"""Arithmetic on American moneylines: -150 stakes 150 to win 100; 130 stakes 100 to win 130."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, log1p, try_divide, when


def _to_long(moneyline: Column | str) -> Column:
    """Cast to long so that abs() does not overflow on the minimum 32-bit integer."""
    return (col(moneyline) if isinstance(moneyline, str) else moneyline).cast("long")


def is_valid_price(moneyline: Column | str) -> Column:
    """Return whether the moneyline is valid, i.e. not strictly between -100 and 100."""
    price = _to_long(moneyline)
    return (price >= 100) | (price <= -100)


def has_valid_prices(
    home: Column | str = "moneyline_home", away: Column | str = "moneyline_away"
) -> Column:
    """Return whether both the home and away moneylines are valid."""
    return is_valid_price(home) & is_valid_price(away)


def cents(moneyline: Column | str) -> Column:
    """Convert a valid price to cents, removing the gap from -100 to 100: -105 is -5, 105 is 5."""
    price = _to_long(moneyline)
    return when(price > 0, price - 100).otherwise(price + 100)


def implied_probability(moneyline: Column | str) -> Column:
    """Return the break-even win probability implied by the moneyline."""
    price = _to_long(moneyline)
    return when(price > 0, 100).otherwise(-price) / (F.abs(price) + 100)


def winnings(moneyline: Column | str, stake: int = 1) -> Column:
    """Return the profit on a winning bet of `stake`, or null if the price is invalid."""
    price = _to_long(moneyline)
    return when(price >= 100, stake * price / 100).when(
        price <= -100, stake * 100 / -price
    )


def overround(
    home: Column | str = "moneyline_home", away: Column | str = "moneyline_away"
) -> Column:
    """Sum both implied probabilities. The excess over 1 is the bookmaker's margin (vig)."""
    return implied_probability(home) + implied_probability(away)


def fair_home(
    home: Column | str = "moneyline_home", away: Column | str = "moneyline_away"
) -> Column:
    """Return the proportional no-vig home win probability, or null if either price is invalid."""
    no_vig_probability = try_divide(implied_probability(home), overround(home, away))
    return when(has_valid_prices(home, away), no_vig_probability)


def logit(probability: Column) -> Column:
    """Convert a probability to log odds."""
    return log(probability) - log1p(-probability)


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def log_loss(probability: Column, outcome: Column) -> Column:
    """Return the binary cross-entropy of a predicted probability against an outcome in [0, 1]."""
    return -outcome * log(probability) - (1 - outcome) * log1p(-probability)
