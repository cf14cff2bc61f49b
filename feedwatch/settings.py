"""Sweep configuration and the defaults used by the packaged jobs."""

from dataclasses import dataclass
from datetime import datetime
from typing import Literal

# Alerts depend only on the input tables and the clock passed in, never on the wall clock. The
# packaged jobs default to this timestamp; the CLI passes the current time.
DEFAULT_CLOCK = datetime(2024, 6, 1)

GRACE_DAYS = 65
CONTROL_QUEUE = "control-events"
ORDERED_CONTROL_QUEUE = "control-ordered.fifo"

# Placeholders: feed key, missing count, missing file names, extract date, script and application.
OPEN_TEMPLATE = (
    "Feed %s has an open batch missing %s file(s): %s (extract date %s). "
    "Workflow %s on %s has not started."
)
# Placeholders: feed key, extract date, deadline, script and application.
DELAYED_TEMPLATE = "Feed %s last loaded extract %s; the next was due by %s. Workflow %s on %s has not started."


@dataclass(frozen=True)
class SweepSettings:
    """Settings for a sweep: one run of the completeness and freshness checks.

    Attributes:
        clock: The as-of time used to evaluate the checks and timestamp events; UTC if naive.
        grace_days: Days allowed after a feed's latest deadline before it is considered delayed.
        overdue_only: Ignore open batches whose window has not ended yet.
        grain: ``"feed"`` combines the receipts of a feed's open batches into one alert;
            ``"batch"`` checks each open batch separately.
        id_mode: ``"stable"`` derives deterministic event IDs from the alert, so that consumers
            can deduplicate resends; ``"random"`` generates random IDs.
        open_template: Message template for open-batch alerts.
        delayed_template: Message template for delayed-feed alerts.
    """

    clock: datetime = DEFAULT_CLOCK
    grace_days: int = GRACE_DAYS
    overdue_only: bool = False
    grain: Literal["feed", "batch"] = "feed"
    id_mode: Literal["stable", "random"] = "stable"
    open_template: str = OPEN_TEMPLATE
    delayed_template: str = DELAYED_TEMPLATE

    def __post_init__(self) -> None:
        if self.grain not in ("feed", "batch"):
            raise ValueError(f"grain must be 'feed' or 'batch', not {self.grain!r}")
        if self.id_mode not in ("stable", "random"):
            raise ValueError(
                f"id_mode must be 'stable' or 'random', not {self.id_mode!r}"
            )
        if self.grace_days < 0:
            raise ValueError("grace_days must not be negative")
