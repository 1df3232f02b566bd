"""Content-defined chunking, which lets line deduplication find passages that start mid-line.

When a line is a whole paragraph, a passage shared by many documents rarely covers two full lines.
Texts are therefore also split at content-defined word boundaries, with a chunk starting at each.
A chunk with a repeated hash is compared byte by byte with its first occurrence, if that is in
another document. The comparison extends past both ends of the chunk to cover the full passage.

Words are delimited by ASCII whitespace, and all whitespace bytes compare equal. Positions are byte
offsets into the output of `pad_with_newlines`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    flatten,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
)

from reelmart.llm import arrays
from reelmart.llm.tokens import WHITE_SPACE, mix64
from reelmart.operators.joins import join_skewed
from reelmart.operators.rows import with_pushdown_barrier

# `at` is the chunk's offset, and `start` and `end` bound its comparison window.
CHUNK_FIELDS = "start: int, end: int, digest: bigint, at: int"

_WHITE_SPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE, b" " * len(WHITE_SPACE))
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

# Number of bytes hashed from the start of a word to decide whether it is a chunk boundary.
_HEAD_BYTES = 8


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for passage deduplication.

    No duplicate of `passage_words` words stays intact, and duplicates shorter than `chunk_words`
    are left alone.

    If `copy_share` is set, a text is skipped when the comparison windows of the chunks it shares
    with one other text cover that fraction of both. Near-duplicate detection can then still drop
    the whole text.
    """

    passage_words: int = 51
    chunk_words: int = 32
    copy_share: float | None = None

    def __post_init__(self) -> None:
        if not _HEAD_BYTES <= self.chunk_words < self.passage_words:
            raise ValueError(
                f"a chunk has {_HEAD_BYTES} words or more, and fewer than a passage"
            )

    def chunks(self, texts: list[bytes]) -> pa.ListArray:
        """Return each text's chunks. Equal runs of `passage_words` words always share a chunk."""
        data = (
            b"  ".join(texts)
            .join([b" ", b" " * _HEAD_BYTES])
            .translate(_WHITE_SPACE_TO_SPACE)
        )
        text_offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        first_words = np.searchsorted(starts, text_offsets)
        remaining = np.repeat(first_words[1:], np.diff(first_words)) - np.arange(
            len(starts)
        )

        margin = self.passage_words - self.chunk_words
        prefixes = np.ndarray(len(data) - _HEAD_BYTES + 1, "<u8", data, strides=1)[
            starts
        ]
        anchors = _sliding_argmin(mix64(prefixes), margin)[
            remaining >= self.passage_words
        ]
        anchors = anchors[np.diff(anchors, prepend=-1) > 0]
        parts = map(
            slice,
            starts[anchors].tolist(),
            ends[anchors + self.chunk_words - 1].tolist(),
        )
        digests = np.fromiter(
            (self.digest(data[part]) for part in parts), np.int64, len(anchors)
        )

        # In a run of one repeated word, every word is an anchor. A few of these chunks cover it.
        text_indices = np.searchsorted(first_words, anchors, "right") - 1
        buckets = (anchors - first_words[text_indices]) // min(margin, self.chunk_words)
        is_new = np.diff([text_indices, buckets, digests], prepend=-1).any(axis=0)
        anchors = anchors[is_new]
        text_indices = text_indices[is_new]
        digests = digests[is_new]

        first = np.maximum(anchors - margin, first_words[text_indices])
        last = (
            np.minimum(anchors + self.passage_words, first_words[text_indices + 1]) - 1
        )
        positions = [starts[first] - 1, ends[last] + 1, starts[anchors]] - text_offsets[
            text_indices
        ]
        start, end, at = positions.astype(np.int32)
        fields = pa.record_batch(
            {"start": start, "end": end, "digest": digests, "at": at}
        )
        offsets = np.searchsorted(text_indices, np.arange(len(text_offsets)))
        return pa.ListArray.from_arrays(offsets, fields.to_struct_array())

    def digest(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> 1

    def equal_runs(self, target: bytes, source: bytes) -> Iterator[tuple[int, int]]:
        """Yield matching spans of at least `chunk_words` whole words, with the trailing space."""
        size = min(len(target), len(source))
        target = target[:size].translate(_WHITE_SPACE_TO_SPACE)
        source = source[:size].translate(_WHITE_SPACE_TO_SPACE)
        is_mismatch = np.frombuffer(target, np.uint8) != np.frombuffer(source, np.uint8)
        boundaries = np.concatenate([[-1], np.flatnonzero(is_mismatch), [size]])
        for run in np.flatnonzero(np.diff(boundaries) > 2 * self.chunk_words):
            match_range = boundaries[run] + 1, boundaries[run + 1]
            start = target.find(b" ", *match_range) + 1
            end = target.rfind(b" ", *match_range) + 1
            if (
                len(target[start:end].split(maxsplit=self.chunk_words))
                >= self.chunk_words
            ):
                yield start, end


def pad_with_newlines(text: Column) -> Column:
    """Return the text as bytes with a newline at each end, so every line and word is delimited."""
    return concat(lit("\n"), text, lit("\n")).cast("binary")


def unframed(text: Column) -> Column:
    return substring(text, 2, length(text) - 2)


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def align_chunks(chunks: DataFrame, keep_first: bool) -> DataFrame:
    """Return the `runs` of each `target` text to compare with the source text at `row_key`.

    Overlapping chunks with the same `shift` between the texts are merged into one run, so their
    bytes are shuffled only once. If `keep_first` is false, a chunk's first occurrence is compared
    with its last.
    """
    location = struct("row_key", "at")
    occurrences = chunks.groupBy("digest").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    other = when(col("row_key") != col("first.row_key"), col("first"))
    shift = col("other.at") - col("at")
    clipped_span = arrays.span(greatest("start", -shift), col("end"))
    spans_with_shift = transform(
        "spans", lambda span: span.withField("shift", col("shift"))
    )
    return (
        join_skewed(
            chunks, occurrences.filter("first.row_key != last.row_key"), ["digest"]
        )
        .withColumn("other", other if keep_first else other.otherwise(col("last")))
        .filter("other is not null")
        .select("row_key", "other.row_key", shift, clipped_span)
        .toDF("target", "row_key", "shift", "span")
        .repartition("target")
        .groupBy("target", "row_key", "shift")
        .agg(arrays.merge_overlapping_spans(collect_list("span")).alias("spans"))
        .groupBy("target", "row_key")
        .agg(flatten(collect_list(spans_with_shift)).alias("runs"))
    )


def fetch_source_runs(aligned: DataFrame, df: DataFrame) -> DataFrame:
    """Collect `sources` per `row_key`: each source's `size` and runs, with its bytes in `other`."""

    def extract_source(data: Column) -> Column:
        def with_source_bytes(run: Column) -> Column:
            return run.withField(
                "other", slice_bytes(data, run.start + run.shift, run.end + run.shift)
            )

        return struct(
            length(data).alias("size"),
            transform("runs", with_source_bytes).alias("runs"),
        )

    sources = df.join(aligned, "row_key").select(
        "target", with_padded_row(extract_source).alias("source")
    )
    return (
        sources.groupBy("target").agg(collect_set("source")).toDF("row_key", "sources")
    )


def with_padded_row(func: Callable[[Column], Column]) -> Column:
    """Apply `func` to the newline-padded text of `row`.

    Referencing the whole struct prevents nested column pruning, which would cost a second shuffle.
    """
    return arrays.bind_once(
        col("row"), lambda row: arrays.bind_once(pad_with_newlines(row.text), func)
    )


def with_passages(df: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Add the `passages` in which a `row` matches its `sources`. Only the runs leave the JVM."""

    def build_run_pairs(data: Column) -> Column:
        def is_near_duplicate(source: Column) -> Column:
            max_size = greatest(source["size"], length(data))
            return (
                arrays.total_span_length(arrays.merge_overlapping_spans(source.runs))
                >= config.copy_share * max_size
            )

        def with_target_bytes(run: Column) -> Column:
            return run.withField("own", slice_bytes(data, run.start, run.end))

        runs = transform(flatten("sources.runs"), with_target_bytes)
        if config.copy_share is None:
            return runs
        return when(~exists("sources", is_near_duplicate), runs)

    def find_matching_spans(runs: list[dict] | None) -> list[tuple[int, int]]:
        return [
            (run["start"] + start, run["start"] + end)
            for run in runs or []
            for start, end in config.equal_runs(run["own"], run["other"])
        ]

    @arrow_udf("array<struct<start: int, end: int>>")
    def compare_runs(batch: pa.Array) -> pa.Array:
        return pa.array(
            [find_matching_spans(runs.as_py()) for runs in batch], _SPANS_TYPE
        )

    # Spark cannot run a Python UDF that it has collapsed into an expression with lambdas.
    paired = with_pushdown_barrier(
        df, runs=when(isnotnull("sources"), with_padded_row(build_run_pairs))
    )
    return with_pushdown_barrier(paired, passages=compare_runs("runs"))


def _sliding_argmin(hashes: np.ndarray, lookahead: int) -> np.ndarray:
    """Return the index of the minimum hash in each window [i, i + lookahead], leftmost on ties."""
    minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 0
    while covered < lookahead:
        step = min(covered + 1, lookahead - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32).astype(np.int64)
