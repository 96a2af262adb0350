"""Default dates for the built-in queries. Queries never read the system clock, so results are reproducible."""

from datetime import date, datetime

FIRST_DATE = date(2022, 4, 4)
CLOCK = datetime(2022, 5, 7, 18)
TODAY = CLOCK.date()
