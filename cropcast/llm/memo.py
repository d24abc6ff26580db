"""A bounded memory for what is computed from words, since words recur."""

from __future__ import annotations

from collections.abc import Callable

LONGEST_REMEMBERED = 64


class Memo(dict):
    """Maps a word to ``compute(word)``, worked out when first asked for.

    Forgets everything at ``size`` words, and never keeps very long ones, which
    bounds its memory at about 200 bytes a word.
    """

    def __init__(self, compute: Callable[[str], object], size: int = 1_200_000) -> None:
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, word: str) -> object:
        value = self.compute(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self.size:
                self.clear()
            self[word] = value
        return value
