"""Index of the compacted days and superseded batches of an append-only table."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from kerbside.functions.literals import literal

INDEX_FILE = "_days.json"


@dataclass(frozen=True)
class CompactedDays:
    """Each day's compacted file version and last compacted batch per ``through`` partition."""

    versions: dict[str, str] = field(default_factory=dict)
    last_batches: dict[str, dict[str, int]] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> "CompactedDays":
        """Deserialize the index from JSON."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the index to JSON."""
        return json.dumps(asdict(self))

    def after(
        self, version: str, compacted_batches: Iterable[tuple]
    ) -> "CompactedDays":
        """Return a copy with each (day, through, last batch) recorded as compacted in ``version``."""
        versions = dict(self.versions)
        last_batches = {
            day: dict(watermarks) for day, watermarks in self.last_batches.items()
        }
        for day, through, batch in compacted_batches:
            versions[str(day)] = version
            if through is not None:
                last_batches.setdefault(str(day), {})[str(through)] = batch
        return CompactedDays(versions, last_batches)

    def covers(self, day: str, through: str, batch: int) -> bool:
        """Return whether the batch's rows for the given day have been compacted."""
        return batch <= self.last_batches.get(day, {}).get(through, 0)

    def last_batch(self, through: str) -> int:
        """Return the highest compacted batch number for ``through`` across all days, or 0."""
        return max(
            (watermarks.get(through, 0) for watermarks in self.last_batches.values()),
            default=0,
        )

    def uncovered(self, day_column: str, days: Iterable[str]) -> str:
        """Build a SQL partition filter that excludes batches already compacted for ``days``."""
        map_entries = ", ".join(
            f"{literal(f'{day}/{through}')}, {batch}"
            for day in days
            for through, batch in self.last_batches[day].items()
        )
        key = f"concat_ws('/', string({day_column}), string(through))"
        return (
            f"batch > coalesce(try_element_at(map({map_entries}), {key}), 0)"
            if map_entries
            else "true"
        )
