"""Convert Arrow text and list columns to flat NumPy arrays, and split texts into words. Nulls are treated as empty."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    range_hashes,
    find_true_runs,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def lengths(column: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or the element count of each list."""
    sizes = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all strings and their offsets."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements of all lists and their offsets."""
    return lists.flatten(), lengths_to_offsets(lengths(lists))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def extract_fields(structs: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [structs.field(name).to_numpy(zero_copy_only=False) for name in names]


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges.

    ``raw`` holds the concatenated texts, each followed by a space. ``data`` is the normalized copy, with ASCII letters
    lowercased and separators replaced by spaces. ``borders`` holds each text's byte offset, and ``offsets`` its word
    offset.
    """

    raw: np.ndarray
    borders: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        raw, byte_offsets = flatten_bytes(texts)
        raw = np.insert(raw, byte_offsets[1:], ord(" "))
        byte_offsets = byte_offsets + np.arange(len(byte_offsets))
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        starts, ends = find_true_runs(data != ord(" "))
        return cls(
            raw, byte_offsets, data, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def spellings(self, word_indices: np.ndarray | slice = slice(None)) -> pa.Array:
        sizes = self.ends[word_indices] - self.starts[word_indices]
        return to_binary_array(
            self.data[expand_ranges(self.starts[word_indices], sizes)],
            lengths_to_offsets(sizes),
        )
