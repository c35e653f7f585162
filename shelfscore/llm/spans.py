"""Utilities for half-open ``[start, end)`` spans within a document."""

from collections.abc import Iterable, Sequence

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def remove_spans(data: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Return ``data`` with the given spans removed. The spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
