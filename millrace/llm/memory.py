"""What a Python process remembers from one task to the next."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa

_kept: dict[tuple, Any] = {}


def remembered(make: Callable, *args) -> Any:
    """``make(*args)``, made once per Python process and shared by the tasks that run there.

    The steps of a job follow one another in the same processes, so only the
    last thing asked for is kept: the room for one step's memory is free again
    when the next step asks for its own.
    """
    key = (make, *args)
    if key not in _kept:
        forget()
        _kept[key] = make(*args)
    return _kept[key]


def forget() -> None:
    """Free what earlier steps left, for tasks that remember nothing and need the room themselves."""
    _kept.clear()
    pa.default_memory_pool().release_unused()
