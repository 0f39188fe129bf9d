"""Default values for job parameters."""

from datetime import date

# City settings.
TIME_ZONE = "America/New_York"
CENTRE_LAT = 40.71
CENTRE_LON = -74.01
CORE_AREA = "Midholm"

# Start date for daily loads and validation.
RUN_DATE = date(2025, 1, 1)

# Sample month landed for initial exploration of the sources.
SAMPLE_MONTH = "2024-01"
SAMPLE_FIRST_DAY = date(2024, 1, 1)
SAMPLE_LAST_DAY = date(2024, 1, 31)
PERMIT_LIMIT = 50_000

# Month of the latest trip file.
LATEST_MONTH = "2025-03"

# Train/test split: models train on trips before this date and are tested on the rest.
TEST_FROM = date(2025, 3, 1)
