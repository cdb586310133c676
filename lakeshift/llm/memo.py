"""What tasks remember of texts they have seen, within a bound on memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from contextlib import contextmanager
from typing import Any

#: Memory that one task's memory may take, and what an entry takes besides its key and value.
BYTES_KEPT = 50_000_000
ENTRY_BYTES = 200


class Memo:
    """Values of keys that come again and again.

    The bound counts bytes, not entries.  Keys longer than ``longest`` bytes are
    computed each time they come, so no text without a space can fill the memory.
    """

    def __init__(self, compute: Callable[[list], Iterable], limit: int = BYTES_KEPT, longest: int = 200) -> None:
        self._compute, self._limit, self._longest = compute, limit, longest
        self._known: dict[Hashable, Any] = {}
        self._bytes = 0

    def __len__(self) -> int:
        return len(self._known)

    def values(self, keys: list) -> list:
        """The value of each key; ``compute`` is asked for the new ones, together.

        Keys are all different, and no value is None.
        """
        known = self._known
        out = list(map(known.get, keys))
        missing = [i for i, value in enumerate(out) if value is None]
        for i, value in zip(missing, self._compute([keys[i] for i in missing]) if missing else ()):
            key, out[i] = keys[i], value
            size = len(key) + (0 if isinstance(value, int) else len(value))
            if size > self._longest:
                continue
            if self._bytes > self._limit:
                known.clear()
                self._bytes = 0
            known[key] = value
            self._bytes += size + ENTRY_BYTES
        return out

    def clear(self) -> None:
        """Forget everything."""
        self._known.clear()
        self._bytes = 0


@contextmanager
def forgetting(*memos: Memo):
    """Empty ``memos`` when a task ends, whether it succeeds or not: its worker process lives on."""
    try:
        yield
    finally:
        for memo in memos:
            memo.clear()
