"""Publish files for external tools at stable paths that contain only the current version.

    <root>/fact_rental.csv/                          current version, readable by any CSV reader
    <root>/_releases/<id>/draft/fact_rental.csv/     staged next version
    <root>/_releases/<id>/replaced/fact_rental.csv/  previous version, replaced by this release

A failure during staging leaves published data unchanged. Once all outputs are staged, they are
renamed into place. If a job fails between renames, the next job on the same root completes them.
Previous versions are retained, and paths not created by a release are never modified.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from reelmart.sources import folders

# Marks a directory as released and stores its label. Readers skip underscore-prefixed files.
_LABEL_FILE = "_released"


@dataclass
class StagedRelease:
    """The staging directories and labels of a pending release."""

    folder: str
    labels: dict[str, str] = field(default_factory=dict)

    def path(self, name: str, label: str = "") -> str:
        """Register `<root>/<name>` with a one-line label and return its staging path."""
        self.labels[name] = label
        return f"{self.folder}/draft/{name}"


@contextmanager
def release(spark: SparkSession, root: str) -> Iterator[StagedRelease]:
    """Yield a staged release and publish it if the block exits without an exception."""
    finalize_releases(spark, root)
    staged = StagedRelease(f"{root}/_releases/{uuid.uuid4().hex}")
    yield staged
    for name, label in staged.labels.items():
        if (
            folders.exists(spark, f"{root}/{name}")
            and get_release_label(spark, root, name) is None
        ):
            raise FileExistsError(
                f"{root}/{name} is in the way, and was not published here"
            )
        folders.create_file(
            spark, f"{staged.folder}/draft/{name}/{_LABEL_FILE}", f"{label}\n"
        )
    if staged.labels:
        folders.create_folder(spark, f"{staged.folder}/replaced")
        finalize_releases(spark, root)


def finalize_releases(spark: SparkSession, root: str) -> None:
    """Move committed releases into place. The `replaced` directory is the commit marker."""
    for release_dir in list_stale_release_dirs(spark, root):
        pending_names = folders.list_folder(spark, f"{release_dir}/draft")
        if pending_names and folders.exists(spark, f"{release_dir}/replaced"):
            for name in pending_names:
                if folders.exists(spark, f"{root}/{name}"):
                    folders.rename(
                        spark, f"{root}/{name}", f"{release_dir}/replaced/{name}"
                    )
                folders.rename(spark, f"{release_dir}/draft/{name}", f"{root}/{name}")


def get_release_label(spark: SparkSession, root: str, name: str) -> str | None:
    """Return the release label of `<root>/<name>`, or None if it was not released."""
    label_path = f"{root}/{name}/{_LABEL_FILE}"
    return (
        folders.read_first_line(spark, label_path)
        if folders.exists(spark, label_path)
        else None
    )


def list_stale_release_dirs(spark: SparkSession, root: str) -> list[str]:
    """List the directories that contain replaced versions and abandoned staging data."""
    return [
        f"{root}/_releases/{name}"
        for name in folders.list_folder(spark, f"{root}/_releases")
    ]
