"""Default dates for the built-in queries.

Transformations never read the system clock: "today" is always an argument, so every run is reproducible.
"""

from datetime import date, timedelta

START_DATE = date(2021, 1, 1)
TODAY = date(2021, 5, 1)

# Holdout period, counted back from today. Models train on data before the cutoff and are evaluated on data after it.
LAST_MONTH = timedelta(days=30)
CUTOFF = TODAY - LAST_MONTH

# How far before today the backfill queries' execution date falls.
BACKFILL_AGE = timedelta(days=47)

# The (start date, today) of the warehouse that the period report builds when neither is provided.
REPORT_WINDOW = (date(2021, 2, 1), date(2021, 4, 20))
