"""Thresholds, weights and labels of the parcel pipeline, in one frozen place."""

from __future__ import annotations

from dataclasses import dataclass, field

# Zones whose parcels take part in adjacency analysis (regular expression on zone_code).
ELIGIBLE_ZONE_PATTERN = r"^(GRZ|NRZ|RGZ|MUZ|C1Z|C2Z|HCTZ|CDZ|ACZ|B1Z|B2Z)"

# Local government areas treated as growth areas (exact upper-case names).
GROWTH_AREA_LGAS = ("CASEY", "CARDINIA", "WYNDHAM", "MELTON", "HUME", "WHITTLESEA", "MITCHELL")

# Suitability tiers: (minimum score, label), best first; the last label takes the rest.
TIERS = (
    (100, "Tier 1 - Excellent"),
    (80, "Tier 2 - Very Good"),
    (60, "Tier 3 - Good"),
    (40, "Tier 4 - Moderate"),
)
LOWEST_TIER = "Tier 5 - Low"
TIER_ORDER = tuple(label for _, label in TIERS) + (LOWEST_TIER,)

# Value of pi used by the compactness index 4*pi*A/P^2.
COMPACTNESS_PI = 3.14159265359


@dataclass(frozen=True)
class Weights:
    """Points per scoring term; positive terms are opportunities, negative constraints."""

    hctz_zone: int = 30
    residential_zone: int = 15
    pt_proximity: int = 20
    bus_proximity: int = 10
    activity_centre: int = 15
    metro_ac: int = 10
    small_lot: int = 25
    very_small_lot: int = 10
    narrow_frontage: int = 20
    very_narrow: int = 10
    poor_shape: int = 15
    elongated: int = 10
    internal_lot: int = 20
    good_adjacency: int = 15
    long_shared_boundary: int = 10
    laneway_access: int = 5
    isolated: int = -20
    large_lot: int = -15
    corner_lot: int = -10
    heritage_overlay: int = -50
    flood_overlay: int = -40
    eso_overlay: int = -30
    vpo_overlay: int = -20
    growth_area_lga: int = -35
    recent_subdivision_high: int = -25
    recent_subdivision_low: int = -15
    mass_subdivision_high: int = -20
    mass_subdivision_low: int = -10


@dataclass(frozen=True)
class Params:
    """Every tunable of the pipeline with its default."""

    eligible_zone_pattern: str = ELIGIBLE_ZONE_PATTERN
    max_eligible_area: float = 50000.0
    boundary_eps: float = 1e-6
    road_buffer_m: float = 2.0
    min_frontage_m: float = 0.5
    long_boundary_m: float = 15.0
    internal_share: float = 0.95
    growth_lgas: tuple = GROWTH_AREA_LGAS
    weights: Weights = field(default_factory=Weights)
    grid_base_m: float = 50.0


DEFAULT = Params()
