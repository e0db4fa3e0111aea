"""Per-session memo of small facts about input files (lookup checks, subject counts).

A fact is reused only while the files are unchanged: the key holds each file's size and
modification time. Paths on other file systems are not memoised and are checked each time.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

_MEMO: dict[tuple, Any] = {}


def _local(path: str) -> str | None:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix) :]
    return None if "://" in path else path


def file_signature(paths: Sequence[str]) -> tuple | None:
    """(path, size, mtime) of every file under ``paths``, or None if one is not a local path."""
    entries = []
    for path in paths:
        local = _local(path)
        if local is None or not os.path.exists(local):
            return None
        if os.path.isdir(local):
            for root, _, files in os.walk(local):
                for name in sorted(files):
                    full = os.path.join(root, name)
                    stat = os.stat(full)
                    entries.append((full, stat.st_size, stat.st_mtime_ns))
        else:
            stat = os.stat(local)
            entries.append((local, stat.st_size, stat.st_mtime_ns))
    return tuple(entries)


def remembered(spark: SparkSession, kind: str, paths: Sequence[str], compute: Callable[[], Any]) -> Any:
    """``compute()`` once per session and unchanged files; recomputed when a file changes."""
    signature = file_signature(paths)
    if signature is None:
        return compute()
    key = (spark.sparkContext.applicationId, kind, signature)
    if key not in _MEMO:
        _MEMO[key] = compute()
    return _MEMO[key]
