"""Commit log for atomic updates to the state metadata of a store, topic, consumer or warehouse."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from jobmart.sources import folders


@dataclass(frozen=True)
class CommitLog:
    """A directory of numbered JSON entries, the latest of which is the current state. Supports one writer at a time.

    Entries are written atomically, so writing data first and then logging it makes the commit atomic.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        entry_number = folders.max_partition_number(self.spark, self.folder, "entry")
        if entry_number is None:
            return {}
        return json.loads(
            folders.read_text(
                self.spark,
                folders.numbered_partition_path(self.folder, "entry", entry_number),
            )
        )

    def update(self, **changes: object) -> None:
        """Append an entry that merges ``changes`` into the latest state."""
        temp_path = f"{self.folder}/_draft-{uuid.uuid4().hex}"
        folders.write_text(self.spark, temp_path, json.dumps(self.latest() | changes))
        folders.rename(
            self.spark,
            temp_path,
            folders.next_partition_path(self.spark, self.folder, "entry"),
        )
