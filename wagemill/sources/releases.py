"""Atomically replace a job's output using versioned manifests.

A job writes to a new directory under its root, then commits by publishing a small numbered manifest of its
output. Readers use the latest manifest. An interrupted run publishes nothing, and in-progress readers keep
a consistent snapshot because files are never overwritten or deleted.
"""

import json
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wagemill.errors import ConcurrentWriteError, MissingInputError


class Release(NamedTuple):
    number: int
    manifest: dict


NO_RELEASE = Release(0, {})


class ReleaseStore:
    """Manages the releases under a root directory on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        self._files = self._hadoop_path("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    @staticmethod
    def new_folder() -> str:
        """Return a unique relative path for a run. Manifests store relative paths so that the root can be moved."""
        return f"run-{uuid.uuid4().hex}"

    def latest(self) -> Release:
        """Return the latest release, or `NO_RELEASE` if there is none."""
        sorted_manifests = self._files.globStatus(self._hadoop_path("_releases/*.json"))
        if not sorted_manifests:
            return NO_RELEASE
        latest_path = sorted_manifests[-1].getPath()
        stream = self._files.open(latest_path)
        try:
            return Release(
                int(latest_path.getName().removesuffix(".json")),
                json.loads(stream.readAllBytes()),
            )
        finally:
            stream.close()

    def require(self, *entries: str) -> Release:
        """Return the latest release, raising if there is none or its manifest lacks any of `entries`."""
        release = self.latest()
        if not release.number:
            state = (
                "unfinished" if self._files.exists(self._hadoop_path("")) else "missing"
            )
            raise MissingInputError(
                f"The input at {self.root} is {state}: run the step that writes it first"
            )
        if missing_entries := [
            entry for entry in entries if entry not in release.manifest
        ]:
            raise MissingInputError(
                f"{self.root} holds another step's output: it has no {', '.join(missing_entries)}"
            )
        return release

    def publish(self, manifest: dict, after: Release) -> Release:
        """Commit a manifest as the successor to `after`, the release that the job started from."""
        temp_path = self._hadoop_path(f"_releases/{uuid.uuid4().hex}.draft")
        target_path = self._hadoop_path(f"_releases/{after.number + 1:012d}.json")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest, indent=2).encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise ConcurrentWriteError(
                f"Another job has published to {self.root} since this one started"
            )
        return Release(after.number + 1, manifest)

    def _hadoop_path(self, relative_path: str):
        return self._jvm.org.apache.hadoop.fs.Path(self.path(relative_path))


def get_committed_path(spark: SparkSession, root: str) -> str | None:
    """Return the Parquet path committed by `write_once` under `root`, if any."""
    releases = ReleaseStore(spark, root)
    run_dir = releases.latest().manifest.get("path")
    return run_dir and releases.path(run_dir)


def write_once(df: DataFrame, root: str, partition_by: str | None = None) -> str:
    """Write `df` as Parquet under `root` and return the path. If already committed, reuse it without evaluating `df`."""
    if path := get_committed_path(df.sparkSession, root):
        return path
    releases = ReleaseStore(df.sparkSession, root)
    run_dir = releases.new_folder()
    df.write.parquet(releases.path(run_dir), partitionBy=partition_by)
    releases.publish({"path": run_dir}, after=NO_RELEASE)
    return releases.path(run_dir)
