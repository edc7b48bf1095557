"""Default query parameters.

Dates are fixed rather than read from the system clock so that results are reproducible.
The CLI uses the current date and no search patterns instead.
"""

from datetime import UTC, date, datetime

SEASON = 2025
TODAY = date(2025, 10, 26)
CHOSEN_DATE = date(2025, 10, 16)
SCHEDULE_START = date(2025, 10, 30)
RETRACTION_FIRST_DAY = date(2025, 11, 1)
RETRACTION_LAST_DAY = date(2025, 11, 7)
OUTLOOK_DAY = date(2025, 10, 13)
TRAINING_CUTOFF = datetime(2025, 10, 13, tzinfo=UTC)

TEAM_PATTERN = "RÍO|[nr]s$"
PLAYER_PATTERN = "él|(ock|wyn)$"
