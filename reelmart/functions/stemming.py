"""The Porter2 English stemmer as a Spark expression.

Implements M. F. Porter, "The English (Porter2) stemming algorithm" (2002). Each rule is a single
`regexp_replace`, so no Python worker is needed. It still runs dozens of regexes per word, so stem
the distinct vocabulary and join it back instead of stemming every occurrence.

During stemming, `Y` marks a `y` that acts as a consonant, and a trailing `!` is a sentinel that
prevents later rules from matching.
"""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

Rule = tuple[str, str]

_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_SYLLABLE = f"{_CONSONANT}*{_VOWEL}+{_CONSONANT}"
_BEFORE_R1 = f"(?>gener|commun|arsen|{_SYLLABLE})"
_BEFORE_R2 = f"{_BEFORE_R1}(?>{_SYLLABLE})"
_AFTER_SHORT_SYLLABLE = f"(?<={_CONSONANT}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_CONSONANT})"

# Porter2 exception lists and suffix replacement tables.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = "sky|news|howe|atlas|cosmos|bias|andes"
_INVARIANT_IN_SINGULAR = "inning|outing|canning|herring|earring|proceed|exceed|succeed"
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer ization": "ize",
    "ational ation ator": "ate",
    "alism aliti alli": "al",
    "fulness fulli": "ful",
    "ousli ousness": "ous",
    "iveness iviti": "ive",
    "biliti bli": "ble",
    "ogi": "og",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate iciti ical": "ic",
    "ful ness": "",
}
_STEP_4 = {
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion": ""
}
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "[cdeghkmnrt]", "ion": "[st]"}


def stem(word: Column | str) -> Column:
    """Return the Porter2 stem of a lowercase word."""
    for pattern, replacement in _stemming_rules():
        word = regexp_replace(word, pattern, replacement)
    return word


def _stemming_rules() -> Iterator[Rule]:
    yield from (
        (f"^{word}$", f"{word_stem}!") for word, word_stem in _IRREGULAR.items()
    )
    yield f"^({_INVARIANT}|..?)$", "$1!"
    yield f"(^|{_VOWEL})y", "$1Y"
    yield from _plural_rules()
    yield f"^({_INVARIANT_IN_SINGULAR})$", "$1!"
    yield from _participle_rules()
    yield f"(?<=.{_CONSONANT})[yY]$", "i"
    yield from _first_match_rules(_longest_suffix_rules(_STEP_2, _BEFORE_R1))
    yield from _first_match_rules(
        [
            *_longest_suffix_rules(_STEP_3, _BEFORE_R1),
            *_longest_suffix_rules({"ative": ""}, _BEFORE_R2),
        ]
    )
    yield from _longest_suffix_rules(_STEP_4, _BEFORE_R2)
    yield (
        f"^(?:({_BEFORE_R2}.*)(?:e|(?<=l)l)|({_BEFORE_R1}.*)(?!{_AFTER_SHORT_SYLLABLE})e)$",
        "$1$2",
    )
    yield "Y", "y"
    yield "!$", ""


def _plural_rules() -> Iterator[Rule]:
    yield "sses$", "ss"
    yield "(?:(?<=..)(i)e|(ie))[ds]$", "$1$2"
    yield f"^({_CONSONANT}*+{_VOWEL}.*[^su])s$", "$1"


def _participle_rules() -> Iterator[Rule]:
    """Yield rules that replace `-ed` and `-ing` with a `-` marker, then fix the stem's ending."""
    yield f"^({_BEFORE_R1}.*)eed(?:ly)?$", "$1ee"
    yield f"^({_CONSONANT}*+{_VOWEL}.*)(?:(?<!e)ed|ing)(?:ly)?$", "$1-"
    yield "(at|bl|iz)-$", "$1e"
    yield r"([bdfgmnprt])\1-$", "$1"
    yield f"^({_BEFORE_R1}){_AFTER_SHORT_SYLLABLE}-$", "$1e"
    yield "-$", ""


def _longest_suffix_rules(
    suffix_map: Mapping[str, str], region_prefix: str
) -> Iterator[Rule]:
    """Yield rules that replace the longest matching suffix if it is in the region (R1 or R2)."""
    suffixes = " ".join(suffix_map).split()

    def build_suffix_pattern(suffix: str) -> str:
        longer_suffixes = [
            other for other in suffixes if other != suffix and other.endswith(suffix)
        ]
        lookbehinds = [
            f"(?<!{other.removesuffix(suffix)})" for other in longer_suffixes
        ]
        if suffix in _REQUIRED_PRECEDING_CHARS:
            lookbehinds.append(f"(?<={_REQUIRED_PRECEDING_CHARS[suffix]})")
        return "".join(lookbehinds) + suffix

    for suffix_group, replacement in suffix_map.items():
        alternatives = "|".join(map(build_suffix_pattern, suffix_group.split()))
        yield f"^({region_prefix}.*)(?:{alternatives})$", f"$1{replacement}"


def _first_match_rules(rules: Iterable[Rule]) -> Iterator[Rule]:
    """Wrap rules so only the first match applies, using a trailing `-` to block later matches."""
    yield from ((pattern, f"{replacement}-") for pattern, replacement in rules)
    yield "-$", ""
