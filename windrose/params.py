"""Default parameters of the fleet-health job, as frozen dataclasses.

Every operator takes its parameters as an argument with these defaults, so a
run can be re-parameterised without touching the code.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

# Window length in rows for all rolling features.
WINDOW_ROWS = 24


def model_features(window: int = WINDOW_ROWS) -> tuple[str, ...]:
    """The 11 model features, in model order: the relative power gap followed by
    the ten features that ``build_features`` adds for this window length."""
    return (
        "power_gap_pct",
        f"gap_roll_mean_{window}h",
        f"gap_roll_max_{window}h",
        f"nacelle_temp_roll_mean_{window}h",
        f"nacelle_temp_trend_{window}h",
        f"gear_oil_temp_roll_mean_{window}h",
        f"gear_oil_temp_trend_{window}h",
        f"vib_roll_mean_{window}h",
        f"vib_trend_{window}h",
        "yaw_abs",
        f"pitch_roll_std_{window}h",
    )


FEATURE_COLUMNS = model_features()

# The six averaged signals of a reading.
SIGNAL_COLUMNS = (
    "wind_speed",
    "power_kw",
    "rotor_rpm",
    "nacelle_temp_c",
    "gear_oil_temp_c",
    "availability",
)

# Known fault classes of the ground-truth label; 'none' means healthy.
FAULT_TYPES = (
    "gearbox_degradation",
    "pitch_malfunction",
    "sensor_drift",
    "yaw_misalignment",
)
NO_FAULT = "none"


@dataclass(frozen=True)
class TurbineSpec:
    """Power curve of the turbine model (kW and m/s)."""

    rated_kw: float = 3000.0
    cut_in: float = 3.0
    rated_wind: float = 12.0
    cut_out: float = 25.0


@dataclass(frozen=True)
class Ramp:
    """A linear score from 0 at ``low`` to 1 at ``high``."""

    low: float
    high: float


@dataclass(frozen=True)
class RiskParams:
    """Weights and thresholds of the hybrid risk score."""

    w_aero: float = 0.50
    w_mech: float = 0.30
    w_anomaly: float = 0.20
    w_absolute: float = 0.70
    w_relative: float = 0.30
    gap: Ramp = field(default_factory=lambda: Ramp(0.10, 0.25))
    oil: Ramp = field(default_factory=lambda: Ramp(65.0, 80.0))
    anomaly: Ramp = field(default_factory=lambda: Ramp(0.40, 0.70))
    pitch_std: Ramp = field(default_factory=lambda: Ramp(0.0, 0.15))
    vib_trend: Ramp = field(default_factory=lambda: Ramp(0.0, 2.0))

    def validate(self) -> "RiskParams":
        """Raise on negative weights or inverted ramps; warn when weights miss 1."""
        weights = {"w_aero": self.w_aero, "w_mech": self.w_mech, "w_anomaly": self.w_anomaly}
        negative = [k for k, v in weights.items() if v < 0]
        if negative:
            raise ValueError(f"negative risk weights: {negative}")
        for name in ("gap", "oil", "anomaly", "pitch_std", "vib_trend"):
            r = getattr(self, name)
            if r.low >= r.high:
                raise ValueError(f"{name} ramp needs low < high, got {r.low} >= {r.high}")
        if abs(sum(weights.values()) - 1.0) > 1e-6:
            warnings.warn(f"risk weights sum to {sum(weights.values())}, not 1", stacklevel=2)
        return self


@dataclass(frozen=True)
class PriorityParams:
    """Weights of the maintenance priority score."""

    w_risk: float = 0.50
    w_loss: float = 0.35
    w_criticality: float = 0.15
    criticality_low: float = 0.3
    criticality_high: float = 1.0


@dataclass(frozen=True)
class ForestParams:
    """Isolation-forest settings (Liu, Ting and Zhou, ICDM 2008)."""

    n_trees: int = 100
    max_samples: int = 256
    contamination: float = 0.05
    seed: int = 42
    # The flag threshold's rank is exact to one part in this many.
    approx_accuracy: int = 100_000


@dataclass(frozen=True)
class PlanParams:
    """Urgency cut-offs and the size of the planned set."""

    top_n: int = 3
    high_at: float = 0.65
    medium_at: float = 0.35
    combined_above: float = 0.5
    pitch_gap_above: float = 0.20


# Energy price in EUR per MWh.
PRICE_EUR_PER_MWH = 50.0
