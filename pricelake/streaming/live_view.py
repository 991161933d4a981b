"""Base class for live views."""

from dataclasses import dataclass
from typing import ClassVar

from pricelake.sources.lake import Lake
from pricelake.sources.storage import Location


@dataclass(frozen=True)
class LiveView:
    """A streaming materialized view stored in a lake under `curated/<name>`, with its progress in `progress/<name>`.

    `start` resumes from the last checkpoint. It triggers every `interval`, or without one processes the available
    data and stops. `read` can be called at any time, including from another application.
    """

    name: ClassVar[str]
    lake: Lake

    @property
    def location(self) -> Location:
        """Location of the view's output."""
        return self.lake.curated(self.name)

    @property
    def progress(self) -> Location:
        """Location of the checkpoint, state and batch reports."""
        return self.lake.progress(self.name)
