"""Job parameters. Every literal the matching rules use lives here."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class Params:
    """Rule parameters, with the values the shipment job has always used."""

    # POI ids of the two offshore zones whose calls need an encounter to count.
    zone_pois: tuple[int, ...] = (104142, 105016)
    zone_type: str = "Lightering Zone"
    zone_slack_hours: int = 1
    # Registry test for the LPG class and the commodity letter LPG terminals list.
    lpg_pattern: str = "%lpg%"
    lpg_cmdty: str = "P"
    # Registry test for ships that can be the partner in a lightering encounter.
    active_status: str = "In Service"
    inland_type: str = "Inland tanker"
    # Ship type codes (as text) accepted when resolving a name through filings.
    vessel_types: tuple[str, ...] = ("111", "112", "140", "150", "210", "229")
    home_country: str = "UNITED STATES"
    # Commodity letters the place cascade works on, and its day limits.
    cascade_cmdties: tuple[str, ...] = ("D", "F", "G")
    city_days: int = 14
    port_days: int = 14
    state_days: int = 7
    report_days: int = 7
    # Half-width of the open band around the bill date for the departure match.
    band_days: int = 4
    # Grades with this prefix (any case) never discharge at a lightering zone.
    no_lightering_prefix: str = "PC"
    # Changed rows are published only within this many years of the run date.
    horizon_years: int = 5
    # True: a loading departure needs a strict draught rise; False: no fall.
    strict_loading: bool = False
    # Time bucket used to spread one ship's history over many tasks.
    bucket_hours: int = 24

    @property
    def bucket_us(self) -> int:
        return self.bucket_hours * 3_600_000_000
