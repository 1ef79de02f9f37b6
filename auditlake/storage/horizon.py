"""A store's retention manifest: per-feed ingest time cutoffs before which rows are expired.

The manifest is stored in `{store}/_retention/version={n}/`, and the latest version is active. All
readers of the archive and the message table apply it, so expiry takes effect with a single rename,
whether or not any files are deleted. Tables also apply it on write, so reloading old input does not
restore expired rows.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.times import utc
from auditlake.storage.folders import Folder

_VERSIONS = "_retention"
_MANIFEST = "horizon.json"


@dataclass(frozen=True)
class Horizon:
    """Per-feed retention cutoffs (`cuts`) and a default (`others`). None retains everything."""

    cuts: Mapping[str, datetime | None] = field(default_factory=dict)
    others: datetime | None = None

    @classmethod
    def of(cls, store: Folder) -> "Horizon":
        """Load the store's active horizon. A store without a manifest retains everything."""
        versions = store / _VERSIONS
        if not (store.exists() and store.is_directory() and versions.exists()):
            return cls()
        if (latest_version := versions.last_number("version")) < 0:
            return cls()
        manifest = json.loads(
            versions.read_text(f"version={latest_version}/{_MANIFEST}")
        )
        return cls(**manifest)._mapped(utc)

    def publish(self, store: Folder) -> None:
        """Publish any cutoffs later than the active ones. Expired rows stay expired."""
        current = Horizon.of(store)
        versions = store / _VERSIONS
        if (merged := current.latest(self)) != current:
            with versions.publishing(
                f"version={versions.last_number('version') + 1}"
            ) as staging:
                staging.write_text(
                    _MANIFEST, json.dumps(asdict(merged), default=datetime.isoformat)
                )

    def cut(self, vendor: str) -> datetime | None:
        return self.cuts.get(vendor, self.others)

    def latest(self, other: "Horizon") -> "Horizon":
        """Merge two horizons, keeping the later cutoff for each feed."""
        vendors = sorted({*self.cuts, *other.cuts})
        cutoffs = {
            vendor: later(self.cut(vendor), other.cut(vendor)) for vendor in vendors
        }
        return Horizon(cutoffs, later(self.others, other.others))

    def in_whole_days(self) -> "Horizon":
        return self._mapped(
            lambda cutoff: cutoff.replace(hour=0, minute=0, second=0, microsecond=0)
        )

    def has_passed(self, arrival_col: str = "ingest_time") -> Column:
        """Return an expiry predicate for rows with a `vendor`. Null arrival times never expire."""
        cutoff = F.lit(self.others).cast("timestamp")
        for vendor, vendor_cutoff in self.cuts.items():
            cutoff = F.when(F.col("vendor") == vendor, vendor_cutoff).otherwise(cutoff)
        return F.coalesce(F.col(arrival_col) < cutoff, F.lit(False))

    def unexpired(self, df: DataFrame, arrival_col: str = "ingest_time") -> DataFrame:
        return df if self == Horizon() else df.filter(~self.has_passed(arrival_col))

    def _mapped(self, transform: Callable) -> "Horizon":
        cutoffs = {
            vendor: cutoff and transform(cutoff) for vendor, cutoff in self.cuts.items()
        }
        return Horizon(cutoffs, self.others and transform(self.others))


def later(*times: datetime | None) -> datetime | None:
    return max(filter(None, times), default=None)
