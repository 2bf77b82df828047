"""Parameters of the daily run that the named jobs use unless told otherwise."""

from datetime import date, datetime, timezone

# The daily run being loaded or reported on; its bars reach the day before.
AS_OF = date(2025, 12, 31)
# Years a target with no progress entry backfills.
BACKFILL_YEARS = 2
# Timeframe requested from the vendor, and the vendor name stamped on targets.
TIMEFRAME = "1h"
SOURCE = "massive"
API_KEYS = ("key1", "key2", "key3")
# When the fetch of that daily run broke off.
BROKEN_AT = datetime(2025, 12, 31, 4, 30, tzinfo=timezone.utc)
