"""Files that tasks read and write themselves, on any storage that Spark's paths may name."""

from __future__ import annotations

import re

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it; a path without a scheme is local."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
