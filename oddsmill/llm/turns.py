"""Order the turns within each conversation, even when the data is heavily skewed by conversation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    struct,
    unhex,
    zeroifnull,
)

from oddsmill.operators.series import Series, sum_before
from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize


def normalize_turns(turns_df: DataFrame) -> DataFrame:
    """Select `conv_id`, `turn`, `role` and `text`, dropping rows with a null `conv_id`.

    Null roles and texts are replaced with empty strings.
    """
    numeric_cols = [col(name).cast("long") for name in ("conv_id", "turn")]
    string_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    return turns_df.where(isnotnull("conv_id")).select(*numeric_cols, *string_cols)


def turn_hash(seed: int = 0) -> Column:
    """Return a 128-bit hash of a turn's role and text."""
    prefix = format_string(f"{seed}:%d:", octet_length("role"))
    return unhex(md5(concat(prefix, "role", "text"))).alias("turn_hash")


def assign_turn_positions(turns_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return `conv_id`, a zero-based `position` and `keep_cols` for each turn.

    The input must be normalized and have a `turn_hash` column. Turns are ordered by turn number
    (nulls first), then by role and text. Texts are compared only when distinct turns share a turn
    number, so no other text is shuffled unless `text` is in `keep_cols`.
    """
    turn_key = struct("conv_id", "turn").alias("slot")
    # A unique tiebreaker lets even exact duplicates be split across partitions. Their relative
    # order does not affect the output.
    row_id = monotonically_increasing_id().alias("serial")
    required_cols = dict.fromkeys(("conv_id", "turn", "turn_hash", *keep_cols))
    df = materialize(turns_df.select(*required_cols, row_id), "turns")
    order_cols = ["turn", "serial"]

    key_stats_df = df.groupBy(turn_key).agg(
        (F.min("turn_hash") != F.max("turn_hash")).alias("differ")
    )
    tied_keys_df = key_stats_df.where("differ").select("slot")
    if tied_keys_df.count():
        ranks_df = _rank_tied_turns(
            materialize(tied_keys_df, "contested-turns"), turns_df.select("*", turn_key)
        )
        df = salted_join(
            df.select("*", turn_key), ranks_df, ["slot", "turn_hash"], "serial", "left"
        )
        df = materialize(df.drop("slot"), "ranked-turns")
        order_cols = ["turn", "rank", "serial"]

    numbered_df = (
        Series.of(df, ["conv_id"], order_cols).scan(position=sum_before(lit(1))).rows
    )
    return numbered_df.select(
        "conv_id", zeroifnull("position").alias("position"), *keep_cols
    )


def _rank_tied_turns(tied_keys_df: DataFrame, turns_df: DataFrame) -> DataFrame:
    """Rank the distinct turns within each tied `slot` by role and text; the first `rank` is null."""
    distinct_df = turns_df.select("slot", "turn_hash", "role", "text").distinct()
    tied_df = materialize(
        salted_join(distinct_df, tied_keys_df, ["slot"], "turn_hash", like=turns_df),
        "rivals",
    )
    ranked_df = (
        Series.of(tied_df, ["slot"], ["role", "text"])
        .scan(rank=sum_before(lit(1)))
        .rows
    )
    return ranked_df.select("slot", "turn_hash", "rank")
