"""Atomic commits spanning multiple outputs.

Each commit writes to its own folder and then publishes a marker under ``_commits``. Readers only
follow markers, so files left by a failed attempt are never visible and need no cleanup. A marker
is named only by its commit number, so only one of several concurrent writers can publish it.
"""

import logging
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorferry.errors import ConcurrentCommitError
from sensorferry.storage.folders import (
    count_names,
    list_folders_containing,
    list_names,
    make_folder,
    read_json,
    write_json,
)

log = logging.getLogger(__name__)

# Commit folders are named <number>-<attempt>-<label>.
_COMMIT_NUMBER_GLOB = "[0-9]" * 8
_ATTEMPT_ID_GLOB = "[0-9a-f]" * 8


@dataclass(frozen=True)
class Commit:
    """The output folder and metadata (``facts``) of a completed commit."""

    folder: str
    facts: dict


class Journal:
    """The commit log of a location, ordered oldest first."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def commit(self, label: str, write_outputs: Callable[[str], dict | None]) -> Commit:
        """Call ``write_outputs`` with a new folder, then commit it with the returned metadata."""
        number = f"{self._count() + 1:08d}"
        name = f"{number}-{uuid.uuid4().hex[:8]}-{label}"
        metadata = write_outputs(f"{self.location}/{name}") or {}
        make_folder(self.spark, f"{self.location}/{name}")
        try:
            write_json(
                self.spark, self._marker(number), {"folder": name, "facts": metadata}
            )
        except FileExistsError as error:
            message = f"{self.location} changed while {label} was being written"
            raise ConcurrentCommitError(message) from error
        log.info("committed %s/%s", self.location, name)
        return self._load(number)

    def once(self, label: str, write_outputs: Callable[[str], dict | None]) -> Commit:
        """Commit idempotently: return the existing commit for ``label``, or call :meth:`commit`."""
        return self.find(label) or self.commit(label, write_outputs)

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with the given label, if any."""
        names = self._names(label)
        return self._load(names[-1][:8]) if names else None

    def latest(self) -> Commit | None:
        """Return the latest commit, if any."""
        count = self._count()
        return self._load(f"{count:08d}") if count else None

    def was_started(self) -> bool:
        """Return whether any commit has been completed or attempted at this location."""
        return (
            count_names(
                self.spark, self.location, f"{_COMMIT_NUMBER_GLOB}-{_ATTEMPT_ID_GLOB}-*"
            )
            > 0
        )

    def outputs(self, output: str) -> list[str]:
        """Return the path of the ``output`` folder in every commit that wrote one."""
        names = self._names()
        names_with_output = list_folders_containing(self.spark, self.location, output)
        return [
            f"{self.location}/{name}/{output}"
            for name in names
            if name in names_with_output
        ]

    def read(self, output: str, schema: StructType | str) -> DataFrame:
        """Read all committed rows of the Parquet table named ``output``."""
        return self.spark.read.schema(schema).parquet(*self.outputs(output))

    def _count(self) -> int:
        return count_names(self.spark, f"{self.location}/_commits", _COMMIT_NUMBER_GLOB)

    def _names(self, label: str = "*") -> list[str]:
        """List committed folders, reading a marker only if a failed attempt may share its number."""
        count = self._count()
        names = list_names(
            self.spark,
            self.location,
            f"{_COMMIT_NUMBER_GLOB}-{_ATTEMPT_ID_GLOB}-{label}",
        )
        attempt_counts = Counter(name[:8] for name in names)

        def is_committed(name: str) -> bool:
            is_only_attempt = label == "*" and attempt_counts[name[:8]] == 1
            return is_only_attempt or self._load(name[:8]).folder.endswith(name)

        return [name for name in names if int(name[:8]) <= count and is_committed(name)]

    def _marker(self, number: str) -> str:
        return f"{self.location}/_commits/{number}"

    def _load(self, number: str) -> Commit:
        marker = read_json(self.spark, self._marker(number))
        return Commit(f"{self.location}/{marker['folder']}", marker["facts"])
