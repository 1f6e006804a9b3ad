"""Split texts into fixed-size byte chunks so that NumPy can process many documents at once."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# This byte never occurs in UTF-8.
PAD = 0xFF


@dataclass(frozen=True)
class Chunks:
    rows: np.ndarray  # one chunk per row; chunks of the same text are contiguous
    counts: np.ndarray  # number of chunks per text

    @classmethod
    def cut(cls, texts: list[bytes], size: int, overlap: int) -> "Chunks":
        """Split each text into overlapping chunks, padding the last. Empty texts get one chunk."""
        stride = size - overlap
        counts = np.array(
            [max(1, -(-(len(text) - overlap) // stride)) for text in texts]
        )
        lengths = counts * stride + overlap
        padded = b"".join(
            text.ljust(n, bytes([PAD])) for text, n in zip(texts, lengths.tolist())
        )
        starts = (
            np.arange(counts.sum()) * stride
            + np.arange(len(texts)).repeat(counts) * overlap
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(padded, np.uint8), size
        )
        return cls(windows[starts], counts)

    def sum_by_text(self, values: np.ndarray, axis: int = 0) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.counts) - self.counts, axis)

    @cached_property
    def shares(self) -> np.ndarray:
        """Each chunk's weight within its text, proportional to its non-padding bytes."""
        sizes = np.maximum((self.rows != PAD).sum(axis=1), 1)
        return sizes / self.sum_by_text(sizes).repeat(self.counts)

    def slabs(self, batch_size: int) -> Iterator[np.ndarray]:
        """Yield rows in batches to keep intermediate arrays small regardless of text length."""
        return (
            self.rows[start : start + batch_size]
            for start in range(0, len(self.rows), batch_size)
        )


def batch_by_bytes(
    texts: Iterable[bytes], target_bytes: int = 2**20
) -> Iterator[list[bytes]]:
    """Group consecutive texts into batches of about `target_bytes`."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
