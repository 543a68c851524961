"""Default parameters of the warehouse.

Every rule that decides which trips are kept and how they are placed is a
keyword parameter of the functions that use it; these are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Mean Earth radius in metres used for all great-circle distances.
EARTH_RADIUS_M = 6371008.7714

# District whose parishes make up the warehouse area.
DISTRICT = "PORTO"

# A trip end is at a stand when the stand is strictly closer than this.
STAND_RADIUS_M = 100.0

# Cleaning thresholds: minimum duration in seconds, minimum straight-line speed in km/h.
MIN_DURATION_S = 60
MIN_SPEED_KMH = 3.0

# First and last hour of the hourly time dimension, both included.
SPAN_START = "2015-01-01 00:00:00"
SPAN_END = "2015-09-24 00:00:00"

# Holidays as (day, month) pairs, in report order.
HOLIDAYS = ((1, 1), (3, 4), (5, 4), (25, 4), (1, 5), (4, 6), (10, 6), (15, 8))

# Weekday labels in Portuguese, Sunday first (dow 0 to 6).
WEEKDAY_LABELS = ("Domingo", "Segunda", "Terca", "Quarta", "Quinta", "Sexta", "Sabado")

# Number of busiest parishes in the parish report.
TOP_PARISHES = 5

# Location sentinel for trip ends outside every district parish.
OUTSIDE = "OUTSIDE"
OUTSIDE_LOCATION_ID = 1

# Side of a grid cell in degrees for the spatial index.
CELL_DEG = 0.01

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


@dataclass(frozen=True)
class Rules:
    """Parameters of cleaning, placement and time bucketing."""

    district: str = DISTRICT
    stand_radius_m: float = STAND_RADIUS_M
    min_duration_s: int = MIN_DURATION_S
    min_speed_kmh: float = MIN_SPEED_KMH
    span_start: str = SPAN_START
    span_end: str = SPAN_END
    tz: str = "UTC"
    cell_deg: float = CELL_DEG
    holidays: tuple = field(default=HOLIDAYS)
