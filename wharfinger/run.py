"""Metadata that identifies a single job run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime


def new_id() -> str:
    """Generate a unique ID for a run, load or model."""
    return str(uuid.uuid4())


@dataclass(frozen=True)
class Run:
    """A job's run timestamp and the batch ID written to its rows and ledger entries.

    Jobs never read the system clock directly, so reruns of any past date are reproducible.
    """

    at: datetime = field(default_factory=lambda: datetime.now(UTC))
    batch_id: str = field(default_factory=new_id)

    def __post_init__(self) -> None:
        if self.at.tzinfo is None:
            raise ValueError(f"the run time needs a time zone, got {self.at}")

    @property
    def load_stamp(self) -> str:
        """The run timestamp in UTC, as a fixed-width string that sorts chronologically."""
        return self.at.astimezone(UTC).isoformat(sep=" ", timespec="microseconds")
