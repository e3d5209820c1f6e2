"""Versioned output that a rerun replaces atomically, without deleting any data.

Each run writes a new numbered directory and commits it by writing a manifest. Readers use the
latest committed version, so an interrupted run leaves the previous output current. Concurrent
writers to the same location are not supported.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from plumbline.sources import files

MANIFEST = "manifest.json"
VERSION_NAME_PATTERN = r"v(\d{8})"


@dataclass(frozen=True)
class Version:
    root: str
    name: str
    manifest: dict = field(default_factory=dict)

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"


def list_version_names(spark: SparkSession, root: str) -> list[str]:
    """List all version directory names, oldest first, including uncommitted versions."""
    return [
        name
        for name in files.children(spark, root)
        if re.fullmatch(VERSION_NAME_PATTERN, name)
    ]


def current_version(spark: SparkSession, root: str) -> Version | None:
    for name in reversed(list_version_names(spark, root)):
        manifest_path = f"{root}/{name}/{MANIFEST}"
        if files.exists(spark, manifest_path):
            return Version(
                root, name, json.loads(files.read_text(spark, manifest_path))
            )
    return None


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[Version]:
    """Yield an empty version to write to, and commit it if the block exits without an error."""
    version_number = (
        max((int(name[1:]) for name in list_version_names(spark, root)), default=0) + 1
    )
    version = Version(root, f"v{version_number:08d}")
    yield version
    manifest_json = json.dumps(version.manifest, ensure_ascii=False, indent=2)
    files.create_text_file(spark, f"{version.path}/{MANIFEST}", manifest_json)


def resolve_versioned_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it exists, or resolve ``root/name`` to ``root/<current version>/name``."""
    if files.exists(spark, path):
        return path
    root, _, name = path.rstrip("/").rpartition("/")
    version = current_version(spark, root) if root else None
    if version is None or not files.exists(spark, f"{version.path}/{name}"):
        raise FileNotFoundError(f"no such input: {path}")
    return f"{version.path}/{name}"
