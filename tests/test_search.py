import re
from collections import defaultdict
from itertools import product

import pytest

from reelmart.functions.stemming import stem
from reelmart.plans.catalogue import jobs
from reelmart.plans.catalogue.search import STOP_WORDS
from reelmart.sources.inputs import read_tables
from tests import porter2
from tests.compare import assert_same_rows, rows
from tests.data import create_df, table

# Examples from the published Porter2 algorithm description and its sample vocabulary.
REFERENCE_STEMS = """
    consigned>consign consignment>consign consistency>consist consistently>consist
    consolation>consol consolatory>consolatori consolidating>consolid consolingly>consol
    conspicuously>conspicu conspiracy>conspiraci conspirators>conspir constable>constabl
    constancy>constanc knackeries>knackeri knaves>knave kneeling>kneel knightly>knight
    knitting>knit knives>knive knocker>knocker ties>tie cries>cri gas>gas this>this gaps>gap
    kiwis>kiwi luxuriated>luxuri hopping>hop hoping>hope cry>cri by>by say>say
    generously>generous generation>generat communism>communism skies>sky news>news
    herrings>herring succeeds>succeed agreed>agre feed>feed
"""


def stem_words(spark, words):
    return dict(
        rows(create_df(spark, "word string", zip(words)).select("word", stem("word")))
    )


def test_stems_match_published_examples(spark):
    expected = dict(pair.split(">") for pair in REFERENCE_STEMS.split())
    assert stem_words(spark, expected) == expected


def test_stems_match_porter2_for_all_suffix_pairs(spark):
    roots = [
        "",
        "y",
        "ab",
        "hop",
        "sw",
        "toy",
        "add",
        "gener",
        "control",
        "adopt",
        "geol",
    ]
    suffixes = {
        "",
        "e",
        "y",
        "l",
        "s",
        "ies",
        "sses",
        "us",
        "eed",
        "ed",
        "ing",
        "ly",
        "ity",
    }
    suffixes |= {*porter2.STEP_2, *porter2.STEP_3, *porter2.STEP_4}
    words = set(map("".join, product(roots, suffixes, suffixes))) - {""}
    assert stem_words(spark, words) == {word: porter2.stem(word) for word in words}


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_search_terms_match_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    films_df = read_tables(spark, data_dir)["film"].select(
        "film_id", "title", "description"
    )
    expected = defaultdict(list)
    for film_id, title, description in rows(films_df):
        words = map(str.lower, re.findall(r"[^\W_]+", f"{title} {description or ''}"))
        for position, word in enumerate(words, start=1):
            if word not in STOP_WORDS:
                lexeme = porter2.stem(word) if re.fullmatch("[a-z]+", word) else word
                expected[film_id, lexeme].append(position)
    terms_df = jobs.fulltext_vectors(spark, data_dir)
    assert_same_rows(
        terms_df, [(*key, positions) for key, positions in expected.items()]
    )


def test_search_finds_word_at_end_of_long_text(spark, make_data):
    data_dir = make_data(
        film=table("title description", ("A", "filler " * 20_000 + "Needle."))
    )
    assert rows(jobs.film_search(spark, data_dir, ["NEEDLE needle", "needle hay"])) == [
        ("NEEDLE needle", 1, "A", 1, 1)
    ]
    terms_df = jobs.fulltext_vectors(spark, data_dir, stop_words=["filler"])
    assert_same_rows(terms_df, [(1, "a", [1]), (1, "needl", [20_002])])


def test_fulltext_matches_documented_postgresql_tsvector_format(spark, make_data):
    cases = [
        (
            "a fat  cat sat on a mat",
            "- it ate a fat rats",
            "'ate':9 'cat':3 'fat':2,11 'mat':7 'rat':12 'sat':4",
        ),
        ("The Fat Rats", None, "'fat':2 'rat':3"),
        ("in the list of", "stop words", "'list':3 'stop':5 'word':6"),
        ("foo-bar-beta1", "", "'bar':3 'beta1':4 'foo':2 'foo-bar-beta1':1"),
        ("foo@example.com", "example.com", "'example.com':2 'foo@example.com':1"),
        (
            "-1.234e56 -1234",
            "8.3.0 1234.",
            "'-1.234e56':1 '-1234':2 '1234':4 '8.3.0':3",
        ),
        (
            '<a href="x">Cats</a> &amp;',
            "/usr/local/foo.txt",
            "'/usr/local/foo.txt':2 'cat':1",
        ),
        (
            "http://example.com/stuff/index.html",
            None,
            "'/stuff/index.html':3 'example.com':2 'example.com/stuff/index.html':1",
        ),
        ("The", "of", ""),
        ("x" * 2047, "cats", "'cat':1"),
        ("the " * 17_000, "cat cats", "'cat':16383"),
        ("cat " * 300, None, "'cat':" + ",".join(map(str, range(1, 256)))),
    ]
    data_dir = make_data(film=table("title description", *[case[:2] for case in cases]))
    expected = [
        (film_id, case[2], film_id > 9) for film_id, case in enumerate(cases, start=1)
    ]
    assert_same_rows(jobs.fulltext_database_parity(spark, data_dir), expected)
