"""Study settings.

Every rule of the study that a data team might want to change is a field here, so
operators stay general and a run is fully described by one frozen object.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass, field, replace


def _default_providers() -> tuple[str, ...]:
    # The cohort's provider list: fifteen codes ZP001 to ZP015.
    return tuple(f"ZP{i:03d}" for i in range(1, 16))


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of one cohort study."""

    discharge_start: str = "2021-01-01"
    discharge_end: str = "2021-12-31"
    providers: tuple[str, ...] = field(default_factory=_default_providers)
    # Equal-quota sampling: each decile gets int(sample_total * fraction) rows.
    sample_total: int = 500_000
    decile_fraction: float = 0.1
    deciles: tuple[int, ...] = tuple(range(1, 11))
    seed: int = 42
    test_share: float = 0.2
    # The source bands leave age 18 in no band; off by default (18 goes to 18-30).
    age_gap_at_18: bool = False
    # Newton iterations for the logistic fits.
    max_iter: int = 35
    tol: float = 1e-10
    # Most rows per hash-prefix bucket when ranking rows within strata (operators.sampling).
    bucket_rows: int = 1 << 16

    @property
    def decile_quota(self) -> int:
        return int(self.sample_total * self.decile_fraction)

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)

    def digest(self, source: str = "") -> str:
        """Short digest of the settings (and source location) that decide a sample's rows."""
        payload = asdict(self)
        payload["source"] = source
        for key in ("max_iter", "tol", "test_share", "bucket_rows"):
            payload.pop(key)
        text = json.dumps(payload, sort_keys=True, default=list)
        return hashlib.sha256(text.encode()).hexdigest()[:10]


DEFAULT = StudyConfig()
