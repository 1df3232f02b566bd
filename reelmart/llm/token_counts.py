"""Token counts from an exact histogram of encoded lengths.

Each text is encoded once in full, and only one row per length is shuffled. Suffix sums over that
histogram give the totals, any quantile, and the tokens kept at any context limit without rescanning
the texts. Null texts have zero tokens, rows are not deduplicated, and only `text` is read. Empty
input produces an empty histogram and empty results.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from reelmart.llm.documents import with_global_running_aggregates, settle
from reelmart.llm.tokens import map_texts
from reelmart.llm.vocabularies import Vocabulary
from reelmart.operators.ordered import RunningAggregate, sum_before


def token_lengths(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the token count of each document as `n_tokens`."""
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    counter_cache = []

    def count_tokens(texts: list[bytes]) -> list[list[int]]:
        if not counter_cache:
            counter_cache.append(Vocabulary(*broadcast_vocab.value).counter())
        return [[counter_cache[0](text.decode(errors="replace")) for text in texts]]

    return map_texts(documents.select("text"), count_tokens, "n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return one row per length `n_tokens`, with its document count `n_docs`.

    `longer_docs` and `longer_tokens` are the suffix sums, and `next_length` is the next larger
    length. `quantile` is the fraction of documents up to this length, and `truncated_tokens` is the
    total after truncating to this length. `total_docs` and `total_tokens` cover all documents.
    """
    length = col("n_tokens")
    n_docs = col("n_docs")
    counts = settle(lengths.groupBy(length).agg(count("*").alias("n_docs")))
    totals = counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    total_docs, total_tokens = (lit(total).cast("long") for total in totals)
    suffix_sums = with_global_running_aggregates(
        counts,
        [length.desc()],
        longer_docs=sum_before(n_docs),
        longer_tokens=sum_before(length * n_docs),
        next_length=RunningAggregate(length, F.min, least),
    )
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return suffix_sums.withColumns(
        {
            "quantile": (total_docs - longer_docs) / total_docs,
            "truncated_tokens": total_tokens - longer_tokens + length * longer_docs,
            "total_docs": total_docs,
            "total_tokens": total_tokens,
        }
    )


def quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of `n_tokens` for each probability, labelled `share`."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("a share lies between 0 and 1")
    exact_probabilities = array(*[lit(Decimal(str(p))) for p in probabilities])
    rank = greatest(ceil(col("share") * col("total_docs")), lit(1))
    last_rank = col("total_docs") - col("longer_docs")
    return (
        histogram.withColumn("share", explode(exact_probabilities))
        .filter(rank.between(last_rank - col("n_docs") + 1, last_rank))
        .select(col("share").cast("double"), "n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_docs`, `kept_tokens` and `lost_tokens` for each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise ValueError("a context limit may not be negative")
    limit = col("context_limit")
    exceeds_limit = limit < col("n_tokens")
    is_shortest = col("longer_docs") + col("n_docs") == col("total_docs")
    next_exceeds_limit = isnull("next_length") | (limit < col("next_length"))
    truncated_docs = when(exceeds_limit, col("total_docs")).otherwise(
        col("longer_docs")
    )
    lost_tokens = (
        when(exceeds_limit, col("total_tokens")).otherwise(col("longer_tokens"))
        - limit * truncated_docs
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .filter(when(exceeds_limit, is_shortest).otherwise(next_exceeds_limit))
        .select(
            limit,
            truncated_docs.alias("truncated_docs"),
            (col("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
