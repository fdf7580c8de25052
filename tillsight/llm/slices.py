"""Working through the texts of a large batch a few at a time."""

from __future__ import annotations

from collections.abc import Iterator


def slices(texts: list[str | None], characters: int = 1_000_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold so many characters,
    so what is made of a list needs bounded memory besides one long text."""
    start, size = 0, 0
    for end, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= characters:
            yield texts[start:end]
            start, size = end, 0
    if start < len(texts):
        yield texts[start:]
