"""Benchmark decontamination: find test n-grams in training text, and remove spans or documents.

Benchmark n-grams (windows) are hashed and broadcast. Each word position in the corpus is looked up
map-side, and hash matches are verified against the actual words. Only matches are shuffled.

Text is normalized by lowercasing A to Z; a word is a run of ASCII letters, digits and non-ASCII
characters. Null text has no words. Each input row gets its own result, even with null or duplicate
IDs. Benchmark items with a null ID count as contamination but are omitted from `item_ids`, and
duplicate item IDs are listed once.

Texts are scanned in full regardless of length, and other columns pass through unchanged. An empty
benchmark produces no matches, and an empty corpus produces an empty result.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from reelmart.llm import arrays
from reelmart.llm.documents import (
    to_keyed_rows,
    row_key,
    settle,
    text_or_empty,
    restore_documents,
)
from reelmart.operators.rows import with_pushdown_barrier

WINDOW_WORDS = 10

# Size limit per broadcast. Larger benchmarks are sharded, with one corpus scan per shard.
BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 80

# Java regexes use a lookup table for explicitly listed characters, but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"


class ContaminationDetector:
    """Detects n-gram overlap between documents and benchmark items (`item_id`, `text`).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if window_words < 1:
            raise ValueError("a window needs at least one word")
        self._documents = documents
        self._broadcast_bytes = broadcast_bytes
        self._item_windows = settle(_item_windows(benchmark, window_words))
        shards = _shard_for_broadcast(
            self._item_windows.select("window").distinct(), broadcast_bytes
        )
        self._hits = reduce(
            DataFrame.union, [settle(_hits(documents, shard)) for shard in shards]
        )

    def report(self) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_hit`, matched word `spans` and `item_ids` per document."""
        matched_items = (
            self._hits.select("row_key", "window")
            .distinct()
            .join(self._item_windows, "window")
            .groupBy("row_key")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        n_words = regexp_count(text_or_empty(), lit(_WORD)).cast("long")
        return (
            self._documents.select("doc_id", row_key(), n_words.alias("n_words"))
            .join(self._spans().join(matched_items, "row_key"), "row_key", "left")
            .select(
                "doc_id",
                "n_words",
                arrays.total_span_length(col("spans")).alias("n_hit"),
                coalesce("spans", array()).alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )

    def without_documents(self) -> DataFrame:
        """Return the documents with no benchmark match, preserving all columns.

        Documents are shuffled only if the contaminated keys exceed the broadcast size limit.
        """
        contaminated_keys = settle(self._hits.select("row_key").distinct())
        if contaminated_keys.count() * _BYTES_PER_ENTRY <= self._broadcast_bytes:
            contaminated_keys = broadcast(contaminated_keys)
        return (
            to_keyed_rows(self._documents)
            .join(contaminated_keys, "row_key", "left_anti")
            .select("row.*")
        )

    def without_spans(self) -> DataFrame:
        """Return all documents with matched words and their trailing separators removed."""
        text, spans = col("row.text"), col("spans")
        words = regexp_extract_all(text, lit(_WORD + _GAP), 0)
        remaining_text = array_join(
            flatten(arrays.split_around_spans(words, spans)), ""
        )
        cleaned_text = concat(regexp_extract(text, f"^{_GAP}", 0), remaining_text)
        docs_with_spans = to_keyed_rows(self._documents).join(
            settle(self._spans()), "row_key", "left"
        )
        return restore_documents(
            docs_with_spans, when(spans.isNull(), text).otherwise(cleaned_text)
        )

    def _spans(self) -> DataFrame:
        spans = collect_set(arrays.span(col("start"), col("start") + col("width")))
        return self._hits.groupBy("row_key").agg(
            arrays.merge_overlapping_spans(spans).alias("spans")
        )


def _extract_words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    window = array_join(F.slice("words", "start", lit(width)), " ")
    return (
        benchmark.select("item_id", _extract_words().alias("words"))
        .select("item_id", "words", explode(starts).alias("start"))
        .select("item_id", window.alias("window"))
        .filter(col("window") != "")
    )


def _shard_for_broadcast(windows: DataFrame, broadcast_bytes: int) -> list[DataFrame]:
    """Hash-partition the windows into the fewest shards estimated to fit the broadcast limit."""
    [total_bytes] = windows.agg(
        F.sum(octet_length("window") + _BYTES_PER_ENTRY)
    ).first()
    num_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    return [
        windows.filter(pmod(xxhash64("window"), lit(num_shards)) == i)
        for i in range(num_shards)
    ]


def _hits(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """Return `row_key`, `start`, `width` and `window` for every window match in the documents.

    Each position is checked only at the widths of windows that start with the word there.
    """
    window_words = split("window", " ")
    first_word_index = windows.select(
        xxhash64(window_words[0]).alias("opening"), size(window_words).alias("width")
    ).distinct()
    hashed_windows = windows.select(
        xxhash64(window_words).alias("window_hash"), "window"
    )
    candidate_words = F.slice("words", col("start") + 1, "width")
    return (
        with_pushdown_barrier(
            documents.select("doc_id", "text"),
            row_key=row_key(),
            words=_extract_words(),
        )
        .select("row_key", "words", posexplode("words").alias("start", "word"))
        .join(broadcast(first_word_index), xxhash64("word") == col("opening"))
        .filter(col("start") + col("width") <= size("words"))
        .join(
            broadcast(hashed_windows), xxhash64(candidate_words) == col("window_hash")
        )
        .filter(_residual_equals(array_join(candidate_words, " "), col("window")))
        .select("row_key", "start", "width", "window")
    )


def _residual_equals(left: Column, right: Column) -> Column:
    """Test equality as a residual predicate, not a join key, so it runs only on hash matches."""
    return left.between(right, right)
