"""Record IDs and write ordering, derived from source metadata so that replays are deterministic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    raise_error,
    shiftleft,
    shiftright,
    struct,
    when,
)

from oddsmill.schemas import WRITE_ORDER_SCHEMA

_PAYLOAD_BITS = 42
_POSITION_BITS = 20
FIRST_RECORD_ID = 1 << (_PAYLOAD_BITS + _POSITION_BITS)


def write_order(source_id: str, feed_rank: int = 0, pos: Column | int = 0) -> Column:
    """Build the sort key that orders writes by fetch time, feed rank, source ID and position."""
    return struct("fetched_at", lit(feed_rank), source_id, lit(pos)).cast(
        WRITE_ORDER_SCHEMA
    )


def record_id(payload_id: str, pos: Column) -> Column:
    """Pack a payload ID and position into a record ID far above the range of sequential IDs.

    The expression raises an error if either value does not fit in its bit field.
    """
    overflow = shiftright(payload_id, _PAYLOAD_BITS).bitwiseOR(
        shiftright(pos, _POSITION_BITS)
    )
    limits = f"they must be from 0 to under 2^{_POSITION_BITS} and 2^{_PAYLOAD_BITS}."
    error_msg = format_string(
        f"No id for record %d of payload %d: {limits}", pos, payload_id
    )
    packed = (
        shiftleft(payload_id, _POSITION_BITS).bitwiseOR(pos).bitwiseOR(FIRST_RECORD_ID)
    )
    return when(overflow != 0, raise_error(error_msg)).otherwise(packed)
