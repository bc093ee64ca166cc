"""Work done once for each word, however often and in how many texts it occurs."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

Result = TypeVar("Result")

# Blanks that touch other white space, or an end of the text, stay within a piece.
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")


def evenly_spaced(text: str) -> bool:
    """Whether all white space is single blanks and line ends between other characters."""
    line = text.replace("\n", " ")
    # The blank is the only white space that counts as printable.
    return line.isprintable() and "  " not in line and line == line.strip()


def blank_separated(text: str) -> list[str]:
    """Pieces of a text between single blanks that have other characters on both sides."""
    return text.split(" ") if evenly_spaced(text) else LONE_BLANK.split(text)


class WordCache(Generic[Result]):
    """Results of ``make`` by word, for at least the last ``room`` words used.

    ``make`` gets a list of words and returns their results in order.
    """

    def __init__(self, make: Callable[[list[str]], list[Result]], room: int = 150_000, at_once: int = 400):
        self.make, self.room, self.at_once = make, room, at_once
        self.recent: dict[str, Result] = {}
        self.older: dict[str, Result] = {}

    def of(self, words: Iterable[str]) -> dict[str, Result]:
        """A mapping that has results for all of ``words``."""
        wanted = set(words)
        if len(self.recent) > self.room:
            self.older, self.recent = self.recent, {}
        new = []
        for word in wanted:
            if word not in self.recent:
                if word in self.older:
                    self.recent[word] = self.older[word]
                else:
                    new.append(word)
        for i in range(0, len(new), self.at_once):
            some = new[i : i + self.at_once]
            self.recent.update(zip(some, self.make(some), strict=True))
        return self.recent
