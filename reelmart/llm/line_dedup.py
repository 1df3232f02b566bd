"""Line deduplication using content-defined chunking.

A rolling hash over line hashes determines chunk boundaries, so a passage is chunked the same way
wherever it appears. Chunks are counted by hash across the corpus. Those that share a hash are
compared byte by byte, and all but the first occurrence, ordered by `doc_id` and line, are removed.

A chunk has at least two non-blank lines, so single duplicate lines are kept. A chunk that crosses
the boundary of a duplicate passage is not itself a duplicate. To improve recall at these
boundaries, each text is chunked several times using different bits of the rolling hash. With a
`PassageDedupConfig`, long duplicate passages that start or end mid-line are also removed; see
`wrapped_lines`.

Lines are delimited by line feeds. Null and empty texts are unchanged. Null ids sort first. Rows
with the same id and text are treated as one document, and each row gets the same result.

Texts are never truncated, other columns pass through unchanged, and an empty input produces an
empty result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    inline,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    struct,
    transform,
    when,
    zip_with,
)

from reelmart.llm import arrays, wrapped_lines
from reelmart.llm.documents import to_keyed_rows, row_key, settle, restore_documents
from reelmart.llm.tokens import map_texts
from reelmart.llm.wrapped_lines import PassageDedupConfig, slice_bytes, with_padded_row
from reelmart.operators.joins import join_skewed
from reelmart.operators.rows import with_pushdown_barrier
from reelmart.sources.folders import delete_materialized

# Base and Mersenne prime modulus of the polynomial rolling hash.
_HASH_BASE = 0x1F3D5B79A2C4E687
_HASH_MODULUS = (1 << 61) - 1

_CHUNK_FIELDS = "start: int, end: int, digest: bigint"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Each text is chunked in `cuts` passes, each using a different `mask_bits` bits of a rolling hash
    over the last `window` lines. Once a chunk has `min_lines` lines, it ends where those bits are
    all zero, or at `max_lines`, since a run of identical lines may never produce a boundary.
    """

    window: int = 2
    mask_bits: int = 1
    min_lines: int = 2
    max_lines: int = 16
    cuts: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.window, self.mask_bits, self.cuts) < 1
            or self.cuts * self.mask_bits > 60
        ):
            raise ValueError(
                "window, mask_bits and cuts must be positive and use up to 60 bits"
            )
        if not 2 <= self.min_lines <= self.max_lines:
            raise ValueError(
                "a chunk has from min_lines, at least 2, to max_lines lines"
            )

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return (start line, exclusive end line, hash) for each distinct chunk."""
        lines = text.split(b"\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        if len(nonblank_indices) < self.min_lines:
            return []
        rolling_hashes = self._rolling(
            [xxhash.xxh3_64_intdigest(lines[i]) for i in nonblank_indices]
        )
        spans = {
            (nonblank_indices[start_idx], nonblank_indices[end_idx - 1] + 1)
            for pass_idx in range(self.cuts)
            for start_idx, end_idx in pairwise(
                self._boundaries(rolling_hashes, pass_idx)
            )
        }
        return [
            (start, end, self.digest(b"\n".join(lines[start:end])))
            for start, end in spans
        ]

    def in_bytes(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Return each text's chunks as byte offsets into the padded text, including newlines."""

        def to_byte_spans(text: bytes) -> list[tuple[int, int, int]]:
            offsets = list(
                accumulate((len(line) + 1 for line in text.split(b"\n")), initial=1)
            )
            return [
                (offsets[start], offsets[end], digest)
                for start, end, digest in self.chunks(text)
            ]

        return [to_byte_spans(text) for text in texts]

    def digest(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> 1

    def _rolling(self, line_hashes: list[int]) -> list[int]:
        base_power = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        rolling_hashes, value = [], 0
        for incoming, outgoing in zip(line_hashes, [0] * self.window + line_hashes):
            value = (
                value * _HASH_BASE + incoming - outgoing * base_power
            ) % _HASH_MODULUS
            rolling_hashes.append(value)
        return rolling_hashes

    def _boundaries(self, hashes: list[int], pass_idx: int) -> list[int]:
        """Return chunk boundaries for one pass, merging a short tail into the previous chunk."""
        mask = ((1 << self.mask_bits) - 1) << (pass_idx * self.mask_bits)
        boundaries = [0]
        for end in range(self.min_lines, len(hashes) - self.min_lines + 1):
            size = end - boundaries[-1]
            if size >= self.max_lines or (
                size >= self.min_lines and not hashes[end - 1] & mask
            ):
                boundaries.append(end)
        return [*boundaries, len(hashes)]


DEFAULT_CHUNKING = ChunkingConfig()


class RepeatedChunks:
    """Duplicate chunks in a corpus. If `keep_first` is false, every occurrence is removed."""

    def __init__(
        self,
        documents: DataFrame,
        chunking: ChunkingConfig = DEFAULT_CHUNKING,
        keep_first: bool = True,
        wrapping: PassageDedupConfig | None = None,
    ):
        self._documents = documents
        self._keep_first = keep_first
        self._wrapping = wrapping
        text_df = documents.select(row_key(), "text")
        chunks_df = _find_duplicate_candidates(
            text_df, chunking.in_bytes, _CHUNK_FIELDS
        )
        doc_chunks = collect_set(struct("start", "end", "digest")).alias("chunks")
        self._candidates = settle(chunks_df.groupBy("row_key").agg(doc_chunks))
        delete_materialized(chunks_df)
        if wrapping:
            passage_chunks_df = _find_duplicate_candidates(
                text_df, wrapping.chunks, wrapped_lines.CHUNK_FIELDS
            )
            self._aligned = settle(
                wrapped_lines.align_chunks(passage_chunks_df, keep_first)
            )
            delete_materialized(passage_chunks_df)

    def report(self) -> DataFrame:
        """Return `doc_id`, remaining `text`, `n_removed_lines` and `removed` byte spans per row."""
        n_bytes = octet_length("row.text")
        n_removed_lines = when(
            F.size("removed") > 0, with_padded_row(_count_removed_newlines)
        ).otherwise(0)
        return self._marked(self._documents.select("doc_id", "text")).select(
            "row.doc_id",
            _remaining_text().alias("text"),
            n_removed_lines.alias("n_removed_lines"),
            transform(
                "removed",
                lambda span: arrays.span(span.start - 1, least(span.end - 1, n_bytes)),
            ).alias("removed"),
        )

    def cleaned(self) -> DataFrame:
        """Return documents with duplicate chunks removed, dropping any that become blank."""
        deduped_df = with_pushdown_barrier(
            self._marked(self._documents), left=_remaining_text()
        )
        should_keep = (F.size("removed") == 0) | col("left").rlike(r"\S")
        return restore_documents(deduped_df.filter(should_keep), col("left"))

    def _marked(self, documents: DataFrame) -> DataFrame:
        """Attach the spans to remove. The candidate and removal joins share one text shuffle."""
        keyed_df = to_keyed_rows(documents)
        removals_df = _confirm_duplicates(
            _with_chunk_content(self._candidates, keyed_df), self._keep_first
        )
        marked_df = keyed_df.join(removals_df, "row_key", "left")
        spans = coalesce("lines", array())
        if self._wrapping:
            marked_df = marked_df.join(
                wrapped_lines.fetch_source_runs(self._aligned, keyed_df),
                "row_key",
                "left",
            )
            marked_df = wrapped_lines.with_passages(marked_df, self._wrapping)
            spans = concat(spans, "passages")
        merged_spans = when(
            F.size(spans) > 1, arrays.merge_overlapping_spans(spans)
        ).otherwise(spans)
        return marked_df.select("row", merged_spans.alias("removed"))


def _find_duplicate_candidates(
    text_df: DataFrame, chunker: Callable[[list[bytes]], Sequence], fields: str
) -> DataFrame:
    """Return `row_key` and `fields` for chunks whose hash occurs more than once in the corpus."""
    materialized_df = settle(
        map_texts(
            text_df, lambda batch: [chunker(batch)], f"chunks array<struct<{fields}>>"
        )
    )
    chunks_df = materialized_df.select("row_key", inline("chunks"))
    duplicate_hashes_df = chunks_df.groupBy("digest").count().filter(col("count") > 1)
    candidates_df = settle(
        join_skewed(
            chunks_df, duplicate_hashes_df.select("digest"), ["digest"], "left_semi"
        )
    )
    delete_materialized(materialized_df)
    return candidates_df


def _with_chunk_content(candidates_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Return one row per candidate chunk with its `place`, `digest` and `content`."""

    def attach_content(data: Column) -> Column:
        return transform(
            "chunks",
            lambda chunk: chunk.withField(
                "content", slice_bytes(data, chunk.start, chunk.end)
            ),
        )

    chunks_df = keyed_df.join(candidates_df, "row_key").select(
        "row_key", inline(with_padded_row(attach_content))
    )
    return chunks_df.select(
        struct("row_key", "start", "end").alias("place"), "digest", "content"
    )


def _confirm_duplicates(candidates_df: DataFrame, keep_first: bool) -> DataFrame:
    """Compare candidates byte by byte and return the spans to remove as `lines`, per `row_key`."""
    dedup_keys = ["digest", "content"]
    duplicates_df = (
        candidates_df.groupBy(dedup_keys)
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .filter(col("first") != col("last"))
    )
    occurrences_df = join_skewed(candidates_df, duplicates_df, dedup_keys)
    if keep_first:
        occurrences_df = occurrences_df.filter(col("place") != col("first"))
    spans = collect_set(arrays.span(col("place.start"), col("place.end")))
    return occurrences_df.groupBy("place.row_key").agg(spans.alias("lines"))


def _count_removed_newlines(data: Column) -> Column:
    removed_segments = transform(
        "removed", lambda span: slice_bytes(data, span.start, span.end).cast("string")
    )
    return regexp_count(array_join(removed_segments, ""), lit("\n")).cast("long")


def _remaining_text() -> Column:
    """Return the text without the `removed` spans.

    Every span ends in whitespace. If that is a newline, it is kept and the byte preceding the span
    is removed instead.
    """

    def remove_spans(data: Column) -> Column:
        def shift_span(span: Column) -> Column:
            shift = (
                slice_bytes(data, span.end - 1, span.end).cast("string") == "\n"
            ).cast("int")
            return arrays.span(span.start - shift, span.end - shift)

        def slice_outside_spans(spans: Column) -> Column:
            starts = concat(array(lit(0)), spans.end)
            ends = concat(spans.start, array(length(data)))
            return zip_with(
                starts, ends, lambda start, end: slice_bytes(data, start, end)
            )

        segments = arrays.bind_once(
            transform("removed", shift_span), slice_outside_spans
        ).cast("array<string>")
        return arrays.bind_once(array_join(segments, ""), wrapped_lines.unframed)

    return when(F.size("removed") == 0, col("row.text")).otherwise(
        with_padded_row(remove_spans)
    )
