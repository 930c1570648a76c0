"""Datasets published as immutable, versioned Parquet folders, so readers never see a partial write."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from changelake.storage import folders
from changelake.storage.maintenance import CleanupResult, remove_unused_folders

VERSION_RETENTION = timedelta(days=7)
_PUBLISHED_MARKER = "_published.json"
_EXPIRED_MARKER = "_expired.json"


@dataclass(frozen=True, order=True)
class Version:
    """A published snapshot of the dataset."""

    number: int
    published_at: datetime
    folder: str


@dataclass(frozen=True)
class PublishedVersions:
    """The dataset versions under ``location``. A version is readable once marked published, until it expires."""

    spark: SparkSession
    location: str

    def draft(self, df: DataFrame) -> str:
        """Stage ``df`` in a new, unpublished folder and return its path."""
        folder = folders.create_owned_dir(self.spark, self.location)
        df.write.mode("append").parquet(folder, compression="snappy")
        return folder

    def publish(self, df: DataFrame, published_at: datetime) -> Version:
        """Write ``df`` and publish it as the next version."""
        folder = self.draft(df)
        version_number = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        marker = {"number": version_number, "published_at": published_at.isoformat()}
        folders.write_marker(
            self.spark, folders.join_path(folder, _PUBLISHED_MARKER), marker
        )
        return Version(version_number, published_at, folder)

    def versions(self) -> list[Version]:
        """List the published, unexpired versions, oldest first."""
        markers = {
            path: folders.read_marker(
                self.spark, folders.join_path(path, _PUBLISHED_MARKER)
            )
            for path in self._folders()
        }
        return sorted(
            Version(
                marker["number"], datetime.fromisoformat(marker["published_at"]), folder
            )
            for folder, marker in markers.items()
            if marker
            and not folders.exists(
                self.spark, folders.join_path(folder, _EXPIRED_MARKER)
            )
        )

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the given version (default: latest)."""
        matching = [
            version
            for version in self.versions()
            if version_number in (None, version.number)
        ]
        if not matching:
            raise LookupError(
                f"{self.location} has no version {version_number or 'yet'}"
            )
        return self.spark.read.parquet(matching[-1].folder)

    def vacuum(
        self, now: datetime, retention: timedelta = VERSION_RETENTION
    ) -> CleanupResult:
        """Expire versions older than ``retention``, except the latest, and clean up expired and unpublished folders.

        An expired version is unreadable even if its folder is only reported rather than deleted;
        see ``remove_unused_folders``.
        """
        for version in self.versions()[:-1]:
            if version.published_at < now - retention:
                folders.write_marker(
                    self.spark,
                    folders.join_path(version.folder, _EXPIRED_MARKER),
                    now.isoformat(),
                )
        return remove_unused_folders(
            self.spark,
            sorted(
                set(self._folders()) - {version.folder for version in self.versions()}
            ),
        )

    def _folders(self) -> list[str]:
        return [
            folders.join_path(self.location, name)
            for name in folders.list_entry_names(self.spark, self.location)
        ]
