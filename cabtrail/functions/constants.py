"""Fixed parameters of the fleet model: the airport, the fare table and the speed limit.

Every operator takes them as keyword defaults, so a caller can point the same
code at another site, fare table or speed limit.
"""

from __future__ import annotations

import math

# Mean Earth radius used by the flat-surface distance, in kilometres.
EARTH_RADIUS_KM = 6371.009

# Degrees-to-radians factor, applied after taking coordinate differences.
DEG_TO_RAD = math.pi / 180

# San Francisco airport: latitude, longitude and proximity radius in degrees
# (1/111 degree is about one kilometre north-south).
AIRPORT_LAT = 37.62131
AIRPORT_LON = -122.37896
AIRPORT_RADIUS_DEG = 1.0 / 111

# A segment faster than this, in km/h, is taken as a GPS error.
MAX_SPEED_KMH = 200.0

# Fare model: flag-fall plus a rate per kilometre.
BASE_FARE = 3.25
FARE_PER_KM = 1.79

# Meter status that marks an empty cab; any other status is occupied.
EMPTY_STATUS = "E"

# Timestamp layout of raw logs and stored trips.
TIMESTAMP_LAYOUT = "yyyy-MM-dd HH:mm:ss"
