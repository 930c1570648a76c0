"""Flat byte buffers for batches of texts, and an Arrow UDF wrapper that derives Spark columns from them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from changelake.llm.columns import exclude_column_names, quoted
from changelake.shipping import ship_package

# Chunks are sized so that a task's arrays fit in the CPU cache. A text above this size gets its own chunk.
CHUNK_BYTES = 512 * 1024
MAX_TEXTS_PER_CHUNK = 4096

ColumnArrays = Mapping[str, np.ndarray | pa.Array | list]


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex character class to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Byte classes for tokenising words: anything but ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
# UTF-8 continuation bytes.
CONTINUATION = byte_class(rb"[\x80-\xBF]")
_WHITESPACE_REGEX = re.compile(rb"\s")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class TextBuffer:
    """Concatenated, newline-terminated UTF-8 texts. Text ``i`` starts at byte offset ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | bytes | None]) -> TextBuffer:
        """Build a buffer from ``texts``, treating nulls as empty strings."""
        values = (
            texts.cast(pa.binary())
            if isinstance(texts, pa.Array)
            else pa.array(texts, pa.binary())
        )
        values = values.fill_null(b"")
        data = b"\n".join([*values.to_numpy(zero_copy_only=False), b""])
        return cls(data, sizes_to_offsets(pc.binary_length(values).to_numpy() + 1))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> TextBuffer:
        """Return an ASCII-lowercased copy with the same offsets."""
        return TextBuffer(self.data.lower(), self.bounds)

    def segments(self) -> Iterator[TextBuffer]:
        """Split a single long text on whitespace into segments of about ``CHUNK_BYTES``; yield other buffers unchanged."""
        start = 0
        while len(self) == 1 and (
            match := _WHITESPACE_REGEX.search(
                self.data, start + CHUNK_BYTES, len(self.data) - 1
            )
        ):
            yield TextBuffer.of([self.data[start : match.start()]])
            start = match.end()
        yield TextBuffer.of([self.data[start:-1]]) if start else self

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in a ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), np.bool_)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes of each text that are in a ``byte_class``."""
        return np.add.reduceat(self.mask(class_table), self.bounds[:-1], dtype=np.int64)

    def runs(self, class_table: bytes) -> TextSpans:
        """Return maximal runs of bytes in a ``byte_class``, such as words or lines. The class must exclude newline."""
        boundaries = np.flatnonzero(np.diff(self.mask(class_table), prepend=False))
        return TextSpans(self, boundaries[0::2], boundaries[1::2])

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the containing text."""
        continuations = np.flatnonzero(self.mask(CONTINUATION))
        text_starts = self.bounds[np.searchsorted(self.bounds, offsets, "right") - 1]
        continuation_counts = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, text_starts
        )
        return offsets - text_starts - continuation_counts


@dataclass(frozen=True)
class TextSpans:
    """Sorted, non-overlapping byte ranges in ``texts``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Span offsets per text: text ``i`` contains spans ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""
        return np.searchsorted(self.starts, self.texts.bounds)

    @cached_property
    def per_text(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.texts)), self.per_text)

    def where(self, selection: np.ndarray) -> TextSpans:
        return TextSpans(self.texts, self.starts[selection], self.ends[selection])

    def contents(self) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return spans_and_gaps.take(np.arange(0, 2 * len(self), 2))

    def encoded(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the spans and return the indices and the distinct values."""
        encoded = self.contents().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy(
            zero_copy_only=False
        )

    def hashed(self) -> np.ndarray:
        """Return the XXH64 hash of each span."""
        indices, distinct = self.encoded()
        return np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[
            indices
        ]

    def numbered(self, vocabulary: Mapping[bytes, int]) -> np.ndarray:
        """Return each span's id in ``vocabulary``, or 0 if it is out of vocabulary."""
        indices, distinct = self.encoded()
        return np.fromiter(
            map(vocabulary.get, distinct, repeat(0)), np.int64, len(distinct)
        )[indices]


def utf8_bytes(text: str | Column) -> Column:
    """Convert a text column to valid UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(text).cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, TextBuffer]]:
    """Yield (row slice, buffer) chunks of a ``utf8_bytes`` column without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        row_slice = slice(start, min(max(end, start + 1), start + MAX_TEXTS_PER_CHUNK))
        yield row_slice, TextBuffer.of(texts[row_slice])
        start = row_slice.stop


def with_text_columns(
    docs: DataFrame,
    text: str,
    schema: str,
    compute: Callable[[TextBuffer], ColumnArrays],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to chunks of the ``text`` column.

    Only the text is sent to Python workers and only the new columns are returned. No shuffle is needed.
    """
    ship_package(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)
    result_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = [pa.array([], result_type)]
        for _, chunk in iter_text_chunks(texts):
            columns = compute(chunk)
            arrays = [
                pa.array(columns[field.name], field.type) for field in result_type
            ]
            results.append(pa.StructArray.from_arrays(arrays, type=result_type))
        return pa.concat_arrays(results)

    # Wrap the UDF in a generator expression so that predicate pushdown does not evaluate it a second time.
    new_columns = F.inline(F.array(compute_columns(utf8_bytes(quoted(text)))))
    return docs.select(
        *map(quoted, exclude_column_names(docs.columns, output_schema.names)),
        new_columns,
    )
