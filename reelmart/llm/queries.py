"""Queries that apply the corpus operators to the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from reelmart.llm import chat, html_text, mixing, personal_data, token_counts
from reelmart.llm.decontamination import ContaminationDetector
from reelmart.llm.importance import ImportanceSample
from reelmart.llm.line_dedup import RepeatedChunks
from reelmart.llm.near_dedup import NearDuplicates
from reelmart.llm.quality_rules import QualityFilter
from reelmart.llm.tables import SOURCE_WEIGHTS, read_labels, read_table
from reelmart.llm.vocabularies import Vocabulary
from reelmart.llm.wrapped_lines import PassageDedupConfig

CONTEXT_LIMITS = (512, 1024, 2048, 4096, 8192, 32768)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return NearDuplicates(read_table(spark, data_dir, "documents")).report()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count and matched items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    serialized_item_ids = array_join(
        sort_array(col("item_ids").cast("array<string>")), ","
    )
    return (
        ContaminationDetector(*tables)
        .report()
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            size("item_ids").cast("long").alias("n_items"),
            sha2(serialized_item_ids, 256).alias("items_sha256"),
            (col("n_hit") > 0).alias("contaminated"),
        )
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with its segments and their loss flags."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line chunks and long passages from documents, keeping first occurrences."""
    report = RepeatedChunks(
        read_table(spark, data_dir, "documents"), wrapping=PassageDedupConfig()
    ).report()
    return report.withColumn("removed", _listed(col("removed"), "start", "end"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    return html_text.extract_main_text(pages.select("page_id", "url", "html"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base PII types."""
    base_kinds = [detector.kind for detector in personal_data.BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    doc_spans = read_table(spark, data_dir, "documents").select(
        "doc_id", personal_data.detect_pii_spans(col("text")).alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(_listed(filter_spans(*base_kinds), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _listed(col("spans"), "kind", "start", "end").alias("spans"),
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII redacted."""
    return personal_data.redact(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the weighted source mixture samples from each document."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.SourceMixture(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    ).usage()


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weights and whether it is sampled.

    The target distribution is high-quality, harmless text.
    """
    documents = read_table(spark, data_dir, "documents")
    return ImportanceSample(documents, read_labels(spark, data_dir)).report()


def token_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return a document token length histogram with each length's quantile and truncated total."""
    documents = read_table(spark, data_dir, "documents")
    lengths = token_counts.token_lengths(documents, Vocabulary.read(vocabulary))
    return token_counts.length_histogram(lengths)


def tokens_by_context_limit(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str | None = None,
    limits: Sequence[int] = CONTEXT_LIMITS,
) -> DataFrame:
    """Count the tokens retained and the documents truncated at each context limit."""
    return token_counts.truncated_totals(
        token_histogram(spark, data_dir, vocabulary), limits
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    documents = read_table(spark, data_dir, "documents")
    report = QualityFilter(documents, read_labels(spark, data_dir)).report()
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return report.select("doc_id", *stat_cols, "base_failed", "kept", "anomaly_score")


def _listed(spans: Column, *fields: str) -> Column:
    """Serialize spans to a comma-separated string, joining each span's fields with colons."""
    span_strings = transform(
        spans, lambda span: concat_ws(":", *[span[name] for name in fields])
    )
    return array_join(span_strings, ",")
