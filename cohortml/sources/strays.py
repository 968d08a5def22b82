"""Find and stage the empty and hidden files that Spark's file scans skip."""

import posixpath
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from cohortml.runtime import new_run_dir
from cohortml.sources.folders import Folder

HIDDEN_PREFIXES = ("_", ".")


class SkippedFile(NamedTuple):
    folder: str
    name: str
    size: int
    modified_ms: int

    @property
    def folder_name(self) -> str:
        return posixpath.basename(self.folder.rstrip("/"))


def find_skipped_files(
    spark: SparkSession, folder: str, suffix: str
) -> list[SkippedFile]:
    """List the files in ``folder`` that a scan skips and whose lowercased name has ``suffix``."""
    candidates = Folder(spark, folder).files_empty_or_starting_with(HIDDEN_PREFIXES)
    return [
        SkippedFile(folder, *file)
        for file in candidates
        if file.name.lower().endswith(suffix)
    ]


def stage_skipped_files(
    spark: SparkSession, skipped_files: Iterable[SkippedFile]
) -> str:
    """Copy files to a new shared staging directory, named by their index, and return its path.

    Empty files are not copied, since a scan would skip the copies too.
    """
    staging_dir = new_run_dir(spark, "strays")
    for index, file in enumerate(skipped_files):
        if file.size:
            Folder(spark, file.folder).copy(file.name, f"{staging_dir}/{index}")
    return staging_dir
