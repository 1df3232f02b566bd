"""Vectorised text processing inside tasks: size-bounded slices, tokens and n-gram hashes."""

import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from reelmart.operators.rows import quoted_col

# Bytes of text a task processes at a time. Working arrays are about 20 times the size of the text.
SLICE_BYTES = 1 << 20

WHITE_SPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()

# Lookup tables from byte to class. A token is a run of bytes of the same non-zero class.
WORD_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    2 if byte in PUNCTUATION else WORD_BYTE_CLASSES[byte] for byte in range(256)
)


class Tokens(NamedTuple):
    """The concatenated, dictionary-encoded tokens of several texts."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of tokens from each position to the end of its text, inclusive."""
        return np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(self.ids))

    def ngram_hashes(self, max_n: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams starting at each position, for n from 1 to `max_n`.

        N-grams are truncated at the end of a text.
        """
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist())
        unigram_hashes = np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[
            self.ids
        ]
        hashes = unigram_hashes
        remaining = self.remaining()
        yield hashes
        for offset in range(1, max_n):
            hashes = np.where(
                remaining > offset,
                mix64(hashes) + np.roll(unigram_hashes, -offset),
                hashes,
            )
            yield hashes


def tokenize(texts: Sequence[bytes], class_table: bytes = WORD_BYTE_CLASSES) -> Tokens:
    data = b" ".join([b"", *texts, b""])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1]
    )
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    is_token = byte_classes[boundaries[:-1]] != 0
    encoded = runs.filter(is_token).dictionary_encode()
    text_ends = np.cumsum([0, *(len(text) + 1 for text in texts)])
    counts = np.diff(np.searchsorted(boundaries[:-1][is_token], text_ends))
    return Tokens(encoded.indices.to_numpy(), counts, encoded.dictionary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the start index and texts of each slice of about `SLICE_BYTES`.

    Texts are never split, and nulls become empty bytes.
    """
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield start, [
            text or b"" for text in texts[start:end].cast(pa.large_binary()).to_pylist()
        ]


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Sequence[Sequence]], result_ddl: str
) -> DataFrame:
    """Replace `text` with the columns `func` returns for UTF-8 texts, typed by `result_ddl`."""
    passthrough_cols = df.drop("text").columns
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    # Alias columns by position because `mapInArrow` cannot handle names that contain a dot.
    aliased = df.select(
        *[quoted_col(name).alias(str(n)) for n, name in enumerate(passthrough_cols)],
        "text"
    )
    schema = StructType([*aliased.schema[:-1], *result_schema])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in iter_text_slices(batch["text"]):
                passthrough = batch.slice(start, len(texts)).columns[:-1]
                computed = map(pa.array, func(texts), arrow_types)
                yield pa.RecordBatch.from_arrays(
                    [*passthrough, *computed], schema.names
                )

    return aliased.mapInArrow(map_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )
