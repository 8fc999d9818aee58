"""Default index names, dates and batch sizes for the migration, overridable via job arguments."""

from datetime import datetime

# Patterns that select the indices to export, matched anywhere in the index name.
SENSOR_INDICES = "co2"
DRIVING_LOG_INDICES = "leaf"

# Target index for readings, and the two indices used instead when routing by year.
TARGET_INDEX = "co2_modbus"
SPLIT_YEAR = 2023
EARLIER_YEARS_INDEX = "2022_co2"
LATER_YEARS_INDEX = "2023_co2"

# Inclusive UTC lower bounds for the catch-up export and for live uploads in the target.
CATCH_UP_START = datetime(2023, 5, 1)
LIVE_LOWER_BOUND = datetime(2023, 6, 1)

# Documents per bulk request, documents per export page, and the scroll context keep-alive.
REQUEST_SIZE = 100
PAGE_SIZE = 10_000
SCROLL_KEEP_ALIVE = "10m"

# JSON field that identifies a driving log.
TRIP_KEY = "trip_id"
