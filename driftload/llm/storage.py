"""Files in the folder that all executors share."""

from __future__ import annotations

import os

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The pyarrow file system and path of a folder or file given as a path or URI."""
    if "://" not in uri:
        uri = "file://" + os.path.abspath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(uri)
