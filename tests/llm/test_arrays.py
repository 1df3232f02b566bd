import operator
import random
from itertools import accumulate, groupby

from pyspark.sql.functions import col, flatten, lit, sequence

from reelmart.llm import arrays
from tests.compare import rows


def test_prefix_scan_and_span_functions_match_reference(spark):
    rng = random.Random(1)
    start_lists = [[rng.randrange(40) for _ in range(count)] for count in range(20)]
    span_lists = [
        [(start, start + rng.randint(1, 6)) for start in starts]
        for starts in start_lists
    ]
    df = spark.createDataFrame(
        zip(span_lists), "spans array<struct<start: int, end: int>>"
    )
    merged = arrays.merge_overlapping_spans(col("spans"))
    result_df = df.select(
        arrays.prefix_scan(col("spans.start"), operator.add),
        merged,
        arrays.total_span_length(merged),
        flatten(arrays.split_around_spans(sequence(lit(0), lit(49)), merged)),
    )
    for spans, (sums, merged_spans, total_length, uncovered) in zip(
        span_lists, rows(result_df.toDF(*"abcd"))
    ):
        covered = sorted({n for start, end in spans for n in range(start, end)})
        runs = [
            list(run)
            for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
        ]
        assert sums == list(accumulate(start for start, _ in spans))
        assert merged_spans == [
            {"start": run[0][1], "end": run[-1][1] + 1} for run in runs
        ]
        assert total_length == len(covered)
        assert uncovered == [n for n in range(50) if n not in covered]
