"""A versioned Parquet table for read-modify-write updates."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schedule_audit.cluster import (
    glob_paths,
    escape_glob,
    remove_owned_dir,
    create_small_df,
)


def get_last_committed_number(
    spark: SparkSession, path: str, partition_col: str, default: int
) -> int:
    """Return the highest `n` for which `<path>/<partition_col>=<n>` has a `_SUCCESS` marker."""
    markers = glob_paths(spark, path, f"{partition_col}=*/_SUCCESS")
    numbers = (
        marker.rpartition("=")[2].removesuffix("/_SUCCESS") for marker in markers
    )
    return max(map(int, numbers), default=default)


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each version in its own `version=<number>` directory.

    A version becomes visible only once Spark has committed it, so a failed write changes nothing
    and readers of earlier versions are unaffected. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    _own_versions: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def latest_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return get_last_committed_number(self.spark, self.path, "version", default=0)

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame before the first write."""
        version = self.latest_version()
        if not version:
            return create_small_df(self.spark, [], self.schema)
        version_path = escape_glob(f"{self.path}/version={version}")
        return self.spark.read.schema(self.schema).parquet(version_path)

    def write(self, df: DataFrame) -> None:
        """Write `df` as the next version."""
        version = self.latest_version() + 1
        df.write.parquet(f"{self.path}/version={version}", mode="overwrite")
        self._own_versions.append(version)

    def prune(self) -> None:
        """Delete all but the latest of the versions written by this instance.

        A job therefore leaves one version, however many it wrote. Versions from earlier jobs may
        still have readers and are left to the directory's retention policy; only the latest
        version needs to be retained.
        """
        while len(self._own_versions) > 1:
            remove_owned_dir(
                self.spark, f"{self.path}/version={self._own_versions.pop(0)}"
            )
