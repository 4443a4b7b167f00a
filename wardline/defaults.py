"""Default dates for the network's current snapshot. Every job that uses one accepts an override."""

from datetime import UTC, date, datetime

# The snapshot date. Ages and open stays are calculated as of this date, so reruns are reproducible.
AS_OF = date(2025, 6, 30)

# The first date for which stays were recorded.
RECORDS_START_DATE = date(2021, 1, 1)

# Stays created before this timestamp are not expected in the audit log.
AUDIT_START_TIME = datetime(2024, 10, 1, tzinfo=UTC)

# Train/test cutoff: models are trained on data known before this date and evaluated on later data.
SCORING_START_DATE = date(2024, 7, 1)

# The first month of the forecast horizon. Earlier months are training data.
FORECAST_START_DATE = date(2025, 1, 1)
