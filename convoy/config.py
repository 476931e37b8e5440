"""Thresholds, value lists and calendar facts shared by every job.

All business constants live in one frozen :class:`FleetConfig` so that a run is
fully described by its inputs plus this object; nothing reads the wall clock.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

# Texts that mean "no value" in the CSV feeds, compared after trimming and in lower case.
SENTINELS = ("", "null", "n/a", "nan", "none")
# The vehicle feed treats "none" as a real value, so its sentinel list omits it.
VEHICLE_SENTINELS = ("", "null", "n/a", "nan")

# Accepted fuel types of the vehicle registry, in their stored spelling.
FUEL_TYPES = ("CNG", "LNG", "Petrol", "Diesel", "Electric", "Hybrid")

# The fifteen maintenance service names, in their listed spelling.
SERVICE_TYPES = (
    "Engine Overhaul",
    "Tire Rotation",
    "Oil Change",
    "Brake Inspection",
    "Transmission Service",
    "Battery Replacement",
    "Air Filter Replacement",
    "Coolant Flush",
    "Wheel Alignment",
    "Full Vehicle Inspection",
    "Exhaust System Check",
    "Fuel System Cleaning",
    "Suspension Check",
    "AC Service",
    "Electrical System Audit",
)

# Words whose presence in a raw service name marks injected text.
SERVICE_BLOCKED_WORDS = ("drop", "select", "script")

# Public holidays observed by the fleet operator.
HOLIDAYS = (
    "2024-01-26",
    "2024-08-15",
    "2024-10-02",
    "2024-12-25",
    "2025-01-26",
    "2025-08-15",
    "2025-10-02",
    "2025-12-25",
    "2026-01-26",
)

# Model names that are placeholders rather than models (compared in lower case).
PLACEHOLDER_MODELS = ("unknown", "n/a", "model xxxxxxxxxxxxxxxxxxxx")

# Zones dropped before geofencing: a box that covers the whole operating area.
BLOCKED_ZONES = ("Zone_T",)

DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class FleetConfig:
    """Parameters of one processing run; defaults are the production values."""

    as_of: datetime = DEFAULT_AS_OF
    speed_limit: int = 110
    strike_threshold: int = 10
    deduction_per_strike: str = "0.05"
    efficiency_drop: float = 0.12
    refuel_gap_seconds: int = 3600
    service_cap: int = 12
    max_paid_days: int = 3650
    vehicle_min_year: int = 2000
    max_kmpl: float = 50.0
    fuel_min_year: int = 2000
    fuel_max_year: int = 2029
    service_min_year: int = 2018
    service_max_year: int = 2029
    min_rate: float = 300.0
    max_rate: float = 100000.0
    min_start: datetime = datetime(2000, 1, 1)
    calendar_start: date = date(2024, 1, 1)
    blocked_zones: tuple = BLOCKED_ZONES
    holidays: tuple = HOLIDAYS
    # Geofence grid: cell edge in degrees per level, and the most cells one zone may cover
    # at a level before it moves to the next, coarser level.
    grid_levels: tuple = (0.25, 2.0, 16.0, 256.0)
    grid_max_cells: int = 64
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def calendar_end(self) -> date:
        """The last full day before the processing instant."""
        return self.as_of_date - timedelta(days=1)

    @property
    def vehicle_max_year(self) -> int:
        return self.as_of.year

    @property
    def as_of_date(self) -> date:
        return self.as_of.date()

    def with_as_of(self, as_of: datetime) -> "FleetConfig":
        return replace(self, as_of=as_of)


DEFAULT_CONFIG = FleetConfig()
