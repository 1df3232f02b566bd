import math
import os
import random
from fractions import Fraction
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelmart.llm import token_counts
from reelmart.llm.vocabularies import Vocabulary
from tests.compare import assert_same_rows, rows
from tests.llm.corpus import documents, edge_case_rows, generate_text


def vocabulary_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def test_token_lengths_match_hugging_face_tokenizer(spark):
    long_runs = [" " * 50_000 + "x", generate_text(2, 9000).replace(" ", "")]
    texts = ["<|endoftext|> it's", generate_text(1, 200_000), *long_runs]
    input_rows = [*enumerate(texts), *edge_case_rows(10)]
    tokenizer = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = [
        (len(tokenizer.encode(text or "", add_special_tokens=False)),)
        for _, text in input_rows
    ]
    lengths_df = token_counts.token_lengths(
        documents(spark, input_rows), Vocabulary.read()
    )
    assert_same_rows(lengths_df, expected)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_vocabularies_add_no_special_tokens(name):
    count_tokens = Vocabulary.read(vocabulary_file(name)).counter()
    assert (count_tokens(""), count_tokens("the house")) == (0, 2)


@pytest.mark.parametrize("count", [0, 200])
def test_histogram_statistics_match_brute_force(spark, as_if_large, count):
    lengths = sorted(random.Random(7).choices(range(3, 120, 2), k=count))
    histogram_df = token_counts.length_histogram(
        spark.createDataFrame(zip(lengths), "n_tokens long")
    )

    def count_retained(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert_same_rows(
        histogram_df.select(
            "n_tokens", "n_docs", "quantile", "truncated_tokens", "total_tokens"
        ),
        [
            (
                n,
                lengths.count(n),
                sum(length <= n for length in lengths) / count,
                count_retained(n),
                sum(lengths),
            )
            for n in set(lengths)
        ],
    )
    total = sum(lengths)
    expected_totals = [
        (
            n,
            sum(length > n for length in lengths),
            count_retained(n),
            total - count_retained(n),
        )
        for n in range(130)
    ]
    assert_same_rows(
        token_counts.truncated_totals(histogram_df, range(130)),
        expected_totals if count else [],
    )
    probabilities = [0.0, 0.035, 0.07, 0.5, 0.999, 1.0]
    ranks = [
        max(math.ceil(Fraction(str(p)) * count), 1) for p in probabilities if count
    ]
    expected_quantiles = [
        (p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)
    ]
    assert (
        sorted(rows(token_counts.quantiles(histogram_df, probabilities)))
        == expected_quantiles
    )
