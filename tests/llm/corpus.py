"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    """row row_key spans removed left repeat kept size offset block slot text_id
    words good count segments position a.b""".split()
)

_SYLLABLES = "an be co da el fi gu ho in ja ko lu mé no ör pa qui ra su te".split()


def words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed: object, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def lines(seed: object, count: int) -> list[str]:
    return [generate_text((seed, line_number), 6) for line_number in range(count)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CLASHING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with `doc_id` and `text`, followed by `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def append_clashing_values(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *CLASHING_COLUMNS) for row in rows]


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty and blank texts, a duplicate row, a reused id and null ids."""
    texts = [None, None, "", " \n\t ", "one", "😀 𝒳 \x00 é", generate_text("twice", 60)]
    rows = list(enumerate(texts, first_id))
    bad_id_rows = [
        (rows[-1][0], generate_text("other", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
    ]
    return [*rows, rows[-1], *bad_id_rows]
