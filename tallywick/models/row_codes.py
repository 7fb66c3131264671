"""Compact, lossless encoding of numeric rows, for shuffles that replicate every row once per tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

_MAX_LEVELS = 1 << 16
_WORD_BITS = 64


@dataclass(frozen=True, eq=False)
class RowCodec:
    """Dictionary-encodes values as indices into their column's ``levels``. Columns with over 2^16 levels stay raw."""

    levels: Sequence[np.ndarray]

    @classmethod
    def of(cls, x: np.ndarray) -> RowCodec:
        return cls([np.unique(column)[: _MAX_LEVELS + 1] for column in x.T])

    def __add__(self, other: RowCodec) -> RowCodec:
        return RowCodec(
            [
                np.union1d(*pair)[: _MAX_LEVELS + 1]
                for pair in zip(self.levels, other.levels)
            ]
        )

    @property
    def dtype(self) -> np.dtype:
        """The dtype of one encoded row."""
        return np.dtype((np.void, (self._fields[-1][0] + self._fields[-1][1] + 7) // 8))

    def encode(self, x: np.ndarray) -> np.ndarray:
        words = self._words(len(x))
        for column, levels, (offset, bits) in zip(x.T, self.levels, self._fields):
            codes = (
                column.view(np.uint64)
                if bits == _WORD_BITS
                else levels.searchsorted(column).astype(np.uint64)
            )
            words[:, offset // _WORD_BITS] |= codes << np.uint64(offset % _WORD_BITS)
        return (
            np.ascontiguousarray(words.view(np.uint8)[:, : self.dtype.itemsize])
            .view(self.dtype)
            .ravel()
        )

    def decode(self, rows: np.ndarray) -> np.ndarray:
        words = self._words(len(rows))
        row_size = self.dtype.itemsize
        x = np.empty((len(self.levels), len(rows)))
        words.view(np.uint8)[:, :row_size] = (
            np.ascontiguousarray(rows).view(np.uint8).reshape(-1, row_size)
        )
        for column, levels, (offset, bits) in zip(x, self.levels, self._fields):
            codes = words[:, offset // _WORD_BITS] >> np.uint64(
                offset % _WORD_BITS
            ) & np.uint64((1 << bits) - 1)
            column[:] = (
                codes.view(float)
                if bits == _WORD_BITS
                else levels.take(codes.view(np.int64))
            )
        return x.T

    @cached_property
    def _fields(self) -> list[tuple[int, int]]:
        """The bit offset and bit width of each column. No field crosses a word boundary."""
        fields, end = [], 0
        for levels in self.levels:
            bits = (
                _WORD_BITS
                if len(levels) > _MAX_LEVELS
                else max(1, (len(levels) - 1).bit_length())
            )
            offset = (
                end
                if end % _WORD_BITS + bits <= _WORD_BITS
                else end + -end % _WORD_BITS
            )
            fields.append((offset, bits))
            end = offset + bits
        return fields

    def _words(self, num_rows: int) -> np.ndarray:
        return np.zeros((num_rows, (self.dtype.itemsize + 7) // 8), "<u8")
