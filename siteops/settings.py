"""Business constants shared across jobs."""

from datetime import timedelta

# The site whose weather the company-wide tables use, and the time zone that defines local dates.
HOME_SITE = "Quenvarra Basin"
LOCAL_ZONE = "Asia/Jakarta"

# Minimum rainfall, in millimetres, for a day to count as rainy.
RAINY_MM = 0.1

FORECAST_DAYS = 365

# Recognized sensor statuses, matched exactly. Rows with any other status still count as readings.
ACTIVE = "active"
IDLE = "idle"
MAINTENANCE = "maintenance"

# A machine with no readings for longer than this is treated as not reporting.
MAX_READING_GAP = timedelta(hours=6)

# Maximum input size per micro-batch, so that a backlog is spread over multiple batches.
STREAM_BATCH_BYTES = 8 << 30
