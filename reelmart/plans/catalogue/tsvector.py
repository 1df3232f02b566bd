"""Build the `fulltext` column in PostgreSQL's English `tsvector` format: `'chase':3 'vault':1,5`.

Tokenization follows the PostgreSQL manual for the token types found in prose: words, hyphenated
words and their parts, numbers, versions, emails, host names, URLs, simple paths and markup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    forall,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelmart.plans.catalogue.search import (
    collect_lexeme_positions,
    repartition_texts_by_film,
)

# PostgreSQL's English stop words, in alphabetical order.
STOP_WORDS = """
    a about above after again against all am an and any are as at be because been before being
    below between both but by can did do does doing don down during each few for from further had
    has have having he her here hers herself him himself his how i if in into is it its itself just
    me more most my myself no nor not now of off on once only or other our ours ourselves out over
    own s same she should so some such t than that the their theirs them themselves then there
    these they this those through to too under until up very was we were what when where which
    while who whom why will with you your yours yourself yourselves
""".split()

# Limits of PostgreSQL's `tsvector` type. Values must stay within them to load into PostgreSQL.
MAX_WORD_BYTES = 2046
MAX_POSITION = 16383
MAX_POSITIONS_PER_LEXEME = 255

_ALPHANUMERIC = r"[\p{L}\p{M}0-9]"
_WORD = rf"[0-9]*+\p{{L}}{_ALPHANUMERIC}*+"
_HYPHENATED = rf"{_WORD}(?:-{_WORD})++"
_NAME = r"[A-Za-z0-9]++(?:[-_][A-Za-z0-9]++)*+"
_HOST = rf"{_NAME}(?:\.{_NAME})*\.[A-Za-z]{{2,}}+(?!{_ALPHANUMERIC})"
_URL = rf"""{_HOST}(?::[0-9]++)?/[!-~&&[^"<>\\^`{{|}}]]++"""
_EMAIL = rf"{_NAME}(?:\.{_NAME})*+@{_HOST}"
_VERSION = r"[0-9]++(?:\.[0-9]++){2,}+"
_NUMBER = r"[+-]?[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)|[+-][0-9]++"
_PATH = r"[A-Za-z0-9]*+(?:(?:/|(?<=[A-Za-z0-9])\.)\w[\w-]*+)++"
_IGNORED = r"</?[A-Za-z][^<>]*+>|&#?\w++;|[A-Za-z]++://"
_PLAIN_WORD = r"\p{L}++(?=[ ,]|\. )"
_TOKEN = (
    rf"{_IGNORED}|({_PLAIN_WORD}|{_EMAIL}|{_URL}|{_HOST}|{_VERSION}|{_NUMBER}"
    rf"|(?![0-9]++\.){_PATH}|{_HYPHENATED}|{_WORD}|[0-9]++)"
)


def with_database_fulltext(films: DataFrame) -> DataFrame:
    """Recompute each film's `fulltext` from its title and description.

    `is_clipped` flags rows that lost a word, position or occurrence to a `tsvector` limit.
    """

    def is_within_size_limit(token: Column) -> Column:
        return octet_length(token) <= MAX_WORD_BYTES

    tokens = concat(
        _tokenize(col("title")), _tokenize(coalesce("description", lit("")))
    )
    occurrences = (
        repartition_texts_by_film(films)
        .select(
            "film_id",
            posexplode(F.filter(tokens, is_within_size_limit)).alias("index", "token"),
        )
        .withColumns({"word": lower("token"), "position": col("index") + 1})
        .filter(~col("word").isin(STOP_WORDS))
    )
    terms = collect_lexeme_positions(occurrences, stemmed=r"\A[\p{L}\p{M}-]+\z")

    escaped_lexeme = regexp_replace("lexeme", r"(['\\])", "$1$1")
    capped_positions = transform(
        "positions", lambda position: least(position, lit(MAX_POSITION))
    )
    retained_positions = F.slice(
        array_distinct(capped_positions), 1, MAX_POSITIONS_PER_LEXEME
    )
    entry = concat(
        lit("'"),
        escaped_lexeme,
        lit("':"),
        array_join(retained_positions.cast("array<string>"), ","),
    )
    entries = sort_array(collect_list(struct("lexeme", entry.alias("entry"))))
    vectors = terms.groupBy("film_id").agg(
        array_join(entries["entry"], " ").alias("fulltext"),
        bool_or(retained_positions != col("positions")).alias("lost_positions"),
    )
    has_oversized_token = ~is_within_size_limit(
        concat_ws("", "title", "description")
    ) & ~forall(tokens, is_within_size_limit)
    updated_films = (
        films.drop("fulltext").join(vectors, "film_id", "left").fillna({"fulltext": ""})
    )
    is_clipped = col("lost_positions").eqNullSafe(True) | has_oversized_token
    return updated_films.select(*films.columns, is_clipped.alias("is_clipped"))


def _tokenize(text: Column) -> Column:
    """Split text into tokens, following each hyphenated word or URL with its parts."""

    def expand_token(token: Column) -> Column:
        is_hyphenated = token.contains("-") & token.rlike(rf"\A{_HYPHENATED}\z")
        is_url = token.contains("/") & token.rlike(rf"\A{_URL}\z")
        parts = when(is_hyphenated, split(token, "-")).when(
            is_url, split(token, "(?=/)", 2)
        )
        return concat(array(token), parts.otherwise(array()))

    tokens = flatten(transform(regexp_extract_all(text, lit(_TOKEN), 1), expand_token))
    return F.filter(tokens, lambda token: token != "")
