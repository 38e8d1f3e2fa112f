"""Exactly-once output from a stream that delivers each batch at least once."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any


class CheckpointMismatchError(RuntimeError):
    """A stream's checkpoint does not match its output, so rows would be lost or duplicated."""


@dataclass(frozen=True)
class StreamPosition:
    """Identifies a micro-batch of a streaming query. A sink commits it with that batch's output."""

    stream_id: str
    batch_id: int

    @staticmethod
    def feeds(progress: Mapping[str, Any]) -> bool:
        """Return whether a sink's `progress` records a commit from any stream."""
        return "stream_id" in progress

    def as_progress(self) -> dict[str, Any]:
        return asdict(self)

    def is_applied(self, progress: Mapping[str, Any]) -> bool:
        """Return True for the last committed batch and False for the next one; otherwise raise."""
        stream_id = progress.get("stream_id", self.stream_id)
        last_batch_id = progress.get("batch_id", -1)
        if stream_id != self.stream_id or self.batch_id not in (
            last_batch_id,
            last_batch_id + 1,
        ):
            raise CheckpointMismatchError(
                f"got {self}, but expected batch {last_batch_id + 1} of stream {stream_id}"
            )
        return self.batch_id == last_batch_id
