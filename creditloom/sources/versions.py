"""Atomic, versioned publishing of job output without deletes or renames.

Each run writes a new version folder under the output path and adds a commit marker once all its tables are complete.
Readers use the highest committed version, so a failed run leaves the previous output current. An output path supports
only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from creditloom.sources import files
from creditloom.sources.workspace import generate_unique_path

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_NAME_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]{8}")


def list_version_folders(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """Return all version folders, published or not, grouped by ascending version number, using a single listing."""
    folders = {}
    for name in files.list_folder(spark, path):
        if version_match := VERSION_NAME_PATTERN.fullmatch(name):
            folders.setdefault(int(version_match[1]), []).append(f"{path}/{name}")
    return folders


def find_first_published(spark: SparkSession, folders: Iterable[str]) -> str | None:
    return next(
        (
            folder
            for folder in folders
            if files.exists(spark, f"{folder}/{PUBLISHED_MARKER}")
        ),
        None,
    )


def _iter_versions_newest_first(
    spark: SparkSession, path: str
) -> Iterator[tuple[int, str]]:
    for version, folders in reversed(list_version_folders(spark, path).items()):
        if folder := find_first_published(spark, folders):
            yield version, folder


def list_published_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Return the folders of all published versions, keyed by version number."""
    return dict(_iter_versions_newest_first(spark, path))


def get_current_version(spark: SparkSession, path: str | None) -> str | None:
    """Return the folder of the latest published version, or None if there is none."""
    return (
        next((folder for _, folder in _iter_versions_newest_first(spark, path)), None)
        if path
        else None
    )


@contextmanager
def publish(
    spark: SparkSession, path: str | None, number: int | None = None
) -> Iterator[str]:
    """Yield a new version folder and commit it as the current version if the block exits without an error.

    ``path`` falls back to a unique path in the shared folder. Pass the new version's ``number``, if known, to avoid a
    directory listing.
    """
    path = path or generate_unique_path(spark, "output")
    number = (
        number
        or next((version for version, _ in _iter_versions_newest_first(spark, path)), 0)
        + 1
    )
    folder = f"{path}/v{number:08d}-{uuid.uuid4().hex[:8]}"
    yield folder
    files.write_text(spark, f"{folder}/{PUBLISHED_MARKER}", "")
