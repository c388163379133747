"""Long-lived objects in Spark's Python workers."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept_in_worker(key: Hashable, build: Callable[[], Any]) -> Any:
    """What ``build`` makes, kept for later tasks of this worker until another key is asked for.

    Workers outlive jobs, so only one such object is held at a time.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]
