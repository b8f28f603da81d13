"""Date ranges that define the coverage and names of yearly snapshots."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from tallyspan.functions.lookback import YEAR_DAYS, days_before

NAME_GLOB = "????-??-??-????-??-??"


@dataclass(frozen=True)
class Span:
    """The half-open date range `first <= day < end`, named `<first>-<end>`."""

    first: date
    end: date

    @classmethod
    def year_before(cls, as_of: date) -> "Span":
        """Return the rolling year before the run date `as_of`."""
        return cls(days_before(as_of, YEAR_DAYS), as_of)

    @classmethod
    def from_name(cls, name: str) -> "Span":
        """Parse a span from a snapshot folder name."""
        return cls(date.fromisoformat(name[:10]), date.fromisoformat(name[11:]))

    @property
    def last(self) -> date:
        """The last day within the span."""
        return days_before(self.end, 1)

    @property
    def name(self) -> str:
        """The name of the snapshot folder."""
        return f"{self.first}-{self.end}"


def find_base_snapshot(spans: Iterable[Span], as_of: date) -> Span | None:
    """Return the latest snapshot span ending on or before `as_of`; ties go to the longest."""
    candidates = [span for span in spans if span.end <= as_of]
    return max(
        candidates, key=lambda span: (span.end, span.end - span.first), default=None
    )
