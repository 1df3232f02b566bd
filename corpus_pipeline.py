"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes a SparkSession, the output of the previous stage, and the data directory that
contains the labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelmart.llm.decontamination import ContaminationDetector
from reelmart.llm.documents import settle
from reelmart.llm.importance import ImportanceSample
from reelmart.llm.line_dedup import RepeatedChunks
from reelmart.llm.mixing import SourceMixture, assign_cyclic_weights
from reelmart.llm.near_dedup import NearDuplicates
from reelmart.llm.tables import SOURCE_WEIGHTS, read_labels, read_table
from reelmart.llm.wrapped_lines import PassageDedupConfig


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards documents labelled good and non-toxic, dropping empty texts."""
    return ImportanceSample(docs, read_labels(spark, sf_dir)).selected()


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks and long passages, keeping first occurrences, and update `n_chars`.

    Passages shared by near-duplicates are also removed, as the next stage may miss those documents.
    """
    cleaned = RepeatedChunks(docs, wrapping=PassageDedupConfig()).cleaned()
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near-duplicates."""
    return NearDuplicates(docs).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item."""
    return ContaminationDetector(
        docs, read_table(spark, sf_dir, "benchmark")
    ).without_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the text segments packed into the mixture's blocks, in `slot`, `position` order."""
    return SourceMixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).texts()


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
