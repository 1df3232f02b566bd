"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A corpus has about as many distinct shingles as words, so the frequencies can be neither broadcast
nor cheaply joined row by row. Instead, texts are hash-partitioned into blocks of bounded size. Each
block sends its distinct shingles, packed, to reducers (the `tally` column) that each own a hash
range, and gets the totals back in the same order. This avoids skew: however common a shingle is,
its reducer sees it once per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.tokens import iter_text_slices, tokenize

BLOCK_BYTES = 6 << 20

# A reducer holds about a million shingles at any corpus size, so this many hash bytes suffice.
_KEY_BYTES = 6

VECTOR_SCHEMA = pa.schema(
    [
        ("text_id", pa.binary()),
        ("shared", pa.float64()),
        ("private", pa.float64()),
        ("shingles", pa.list_(pa.int64())),
        ("weights", pa.list_(pa.float64())),
    ]
)


@dataclass(frozen=True)
class WeightingConfig:
    """Shingling and TF-IDF settings.

    A shingle is `width` lower-cased words, or all words of a shorter text. Its weight is its term
    frequency times `(1 + ln((1 + N) / (1 + df))) ** idf_power`, where `df` of the `N` distinct
    texts contain it. A large cluster of near-duplicates lowers the IDF of its own shingles. The
    default power keeps the few edited shingles from outweighing those the cluster shares.
    """

    width: int = 5
    idf_power: float = 0.5

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a shingle needs at least one word")

    def idf(self, frequencies: np.ndarray, num_texts: int) -> np.ndarray:
        return (1 + np.log((1 + num_texts) / (1 + frequencies))) ** self.idf_power


class _Postings(NamedTuple):
    """Inverted index of one block.

    `shingles` holds the sorted distinct hashes, and `spread` their document frequencies within the
    block. `owners` and `counts` hold the text index and term frequency of each posting.
    """

    text_ids: list[bytes]
    shingles: np.ndarray
    spread: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def build_shingle_vectors(
    texts: DataFrame,
    copies: DataFrame,
    num_distinct_texts: int,
    total_bytes: int,
    config: WeightingConfig,
    min_shared: float,
) -> DataFrame:
    """Build a vector for each distinct text that shares at least `min_shared` of its weight.

    `texts` has `doc_id`, `text_id` and `text`, and `copies` identifies the rows that duplicate
    another document's text. The output follows `VECTOR_SCHEMA`. A vector lists the shingles that
    also occur in another text, ordered by ascending document frequency and then by hash. `shared`
    is their total weight, and `private` is that of the remaining shingles, which cannot match.
    """
    spark = texts.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_cores = spark.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES), min(num_partitions, num_cores)
    )

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        return df.repartitionById(min(num_blocks, num_partitions), id_col).groupBy(
            id_col
        )

    def group_by_block() -> GroupedData:
        flagged = texts.withColumn("is_copy", lit(False)).unionByName(
            copies.withColumn("is_copy", lit(True)), allowMissingColumns=True
        )
        block_id = pmod(xxhash64("doc_id", "text_id"), lit(num_blocks)).cast("int")
        return repartition_and_group(flagged.withColumn("block", block_id), "block")

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            _build_postings(block, config.width), block["block"][0].as_py(), num_blocks
        )

    def vectorize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        packed = b"".join(responses.sort_by("tally")["frequencies"].to_pylist())
        frequencies = np.frombuffer(packed, np.float32).astype(np.float64)
        idf = config.idf(frequencies, num_distinct_texts)
        vectors = _build_tfidf_vectors(
            _build_postings(block, config.width), frequencies, idf, min_shared
        )
        return pa.Table.from_pylist(
            [dict(zip(VECTOR_SCHEMA.names, vector)) for vector in vectors],
            VECTOR_SCHEMA,
        )

    requests = group_by_block().applyInArrow(
        build_requests, "tally int, block int, keys binary, spread binary"
    )
    responses = repartition_and_group(requests, "tally").applyInArrow(
        _count_document_frequencies, "tally int, block int, frequencies binary"
    )
    cogrouped = group_by_block().cogroup(repartition_and_group(responses, "block"))
    return cogrouped.applyInArrow(vectorize_block, from_arrow_schema(VECTOR_SCHEMA))


def _build_postings(block: pa.Table, width: int) -> _Postings:
    row_keys = list(zip(block["doc_id"].to_pylist(), block["text_id"].to_pylist()))
    duplicate_keys = {
        key for key, is_copy in zip(row_keys, block["is_copy"].to_pylist()) if is_copy
    }
    index_by_text_id = {
        key[1]: index for index, key in enumerate(row_keys) if key not in duplicate_keys
    }

    hashes = [np.empty(0, np.uint64)]
    text_indices = [np.empty(0, np.int32)]
    for offset, texts in iter_text_slices(
        block["text"].take(pa.array(index_by_text_id.values(), pa.int64()))
    ):
        words = tokenize(
            [text.decode(errors="replace").lower().encode() for text in texts]
        )
        *_, shingles = words.ngram_hashes(width)
        is_complete = words.remaining() >= np.minimum(
            np.repeat(words.counts, words.counts), width
        )
        hashes.append(shingles[is_complete])
        text_indices.append((offset + words.owners()[is_complete]).astype(np.int32))

    hashes = np.concatenate(hashes)
    text_indices = np.concatenate(text_indices)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = text_indices[order]
    postings, counts = _find_runs(hashes, text_indices)
    shingles, doc_counts = _find_runs(hashes[postings])
    return _Postings(
        list(index_by_text_id),
        hashes[postings[shingles]],
        doc_counts,
        text_indices[postings],
        counts,
    )


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start)).astype(np.int32)


def _build_frequency_requests(
    postings: _Postings, block: int, num_reducers: int
) -> pa.Table:
    """Pack a block's shingles into one request per reducer.

    The high bits of a hash select the reducer, and its low bytes are the key within that reducer.
    """
    reducer_ids = (postings.shingles >> np.uint64(32)) * np.uint64(
        num_reducers
    ) >> np.uint64(32)
    keys = postings.shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    starts, sizes = _find_runs(reducer_ids)
    parts = [slice(start, start + size) for start, size in zip(starts, sizes)]
    return pa.table(
        {
            "tally": pa.array(reducer_ids[starts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int32()),
            "keys": pa.array([keys[part].tobytes() for part in parts], pa.binary()),
            "spread": pa.array(
                [postings.spread[part].tobytes() for part in parts], pa.binary()
            ),
        }
    )


def _count_document_frequencies(questions: pa.Table) -> pa.Table:
    """Return the corpus-wide document frequency of each key in each of a reducer's requests."""
    packed_counts = questions["spread"].to_pylist()
    keys = np.frombuffer(b"".join(questions["keys"].to_pylist()), np.uint8).reshape(
        -1, _KEY_BYTES
    )
    padded = np.pad(keys, [(0, 0), (0, 8 - _KEY_BYTES)]).view(np.uint64).ravel()
    _, key_indices = np.unique(padded, return_inverse=True)
    totals = np.bincount(key_indices, np.frombuffer(b"".join(packed_counts), np.int32))
    packed = totals[key_indices].astype(np.float32).tobytes()
    responses = [
        packed[start:end]
        for start, end in pairwise(np.cumsum([0, *map(len, packed_counts)]))
    ]
    return questions.select(["tally", "block"]).append_column(
        "frequencies", pa.array(responses)
    )


def _build_tfidf_vectors(
    postings: _Postings, frequencies: np.ndarray, idf: np.ndarray, min_shared: float
) -> Iterator[tuple]:
    num_texts = len(postings.text_ids)
    text_indices = postings.owners
    weights = postings.counts * np.repeat(idf, postings.spread)
    frequencies = np.repeat(frequencies, postings.spread)
    is_shared = frequencies > 1
    shared = np.bincount(text_indices[is_shared], weights[is_shared], num_texts)
    private = np.bincount(text_indices[~is_shared], weights[~is_shared], num_texts)

    selected = np.flatnonzero(
        is_shared & (shared >= min_shared * (shared + private))[text_indices]
    )
    selected = selected[np.lexsort([frequencies[selected], text_indices[selected]])]
    shingles = np.repeat(postings.shingles, postings.spread).view(np.int64)
    for start, size in zip(*_find_runs(text_indices[selected])):
        indices = selected[start : start + size]
        text_index = text_indices[indices[0]]
        yield postings.text_ids[text_index], shared[text_index], private[
            text_index
        ], shingles[indices], weights[indices]
