"""Reference implementation of the published Porter2 stemmer, used to test the Spark expression."""

import re

VOWELS = "aeiouy"


def _parse_mapping(text):
    return dict(entry.split(">") for entry in text.split())


EXCEPTIONAL_FORMS = _parse_mapping(
    "skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli "
    "only>onli singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias "
    "andes>andes"
)
INVARIANT_AFTER_STEP_1A = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2 = _parse_mapping(
    "tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize ational>ate "
    "ation>ate ator>ate alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous iveness>ive "
    "iviti>ive biliti>ble bli>ble ogi>og fulli>ful lessli>less li>"
)
STEP_3 = _parse_mapping(
    "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful> ness> ative>"
)
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def stem(word):
    if word in EXCEPTIONAL_FORMS or len(word) <= 2:
        return EXCEPTIONAL_FORMS.get(word, word)
    for index, letter in enumerate(word):
        if letter == "y" and (index == 0 or word[index - 1] in VOWELS):
            word = word[:index] + "Y" + word[index + 1 :]
    prefix = re.match("gener|commun|arsen", word)
    r1 = prefix.end() if prefix else _next_region(word, 0)
    r2 = _next_region(word, r1)

    word = _step_1a(word)
    if word in INVARIANT_AFTER_STEP_1A:
        return word
    word = _step_1b(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, STEP_2)
    valid_endings = {"ogi": "l", "li": "cdeghkmnrt"}.get(suffix, base)
    if suffix and len(base) >= r1 and base[-1] in valid_endings:
        word = base + STEP_2[suffix]
    base, suffix = _split_suffix(word, STEP_3)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + STEP_3[suffix]
    base, suffix = _split_suffix(word, STEP_4)
    if suffix and len(base) >= r2 and (suffix != "ion" or base[-1] in "st"):
        word = base
    base, suffix = _split_suffix(word, ["e", "l"])
    if suffix == "e" and (
        len(base) >= r2 or len(base) >= r1 and not _ends_with_short_syllable(base)
    ):
        word = base
    if suffix == "l" and len(base) >= r2 and base.endswith("l"):
        word = base
    return word.lower()


def _step_1a(word):
    base, suffix = _split_suffix(word, ["sses", "ied", "ies", "s", "us", "ss"])
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and set(base[:-1]) & set(VOWELS) else word


def _step_1b(word, r1):
    base, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= r1 else word
    if not suffix or not set(base) & set(VOWELS):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return base[:-1]
    return base + "e" if len(base) <= r1 and _ends_with_short_syllable(base) else base


def _next_region(word, start):
    for index in range(start + 1, len(word)):
        if word[index - 1] in VOWELS and word[index] not in VOWELS:
            return index + 1
    return len(word)


def _ends_with_short_syllable(word):
    cv_pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return cv_pattern == "vc" or cv_pattern.endswith("cvc") and word[-1] not in "wxY"


def _split_suffix(word, suffixes):
    suffix = max(
        (candidate for candidate in suffixes if word.endswith(candidate)),
        key=len,
        default="",
    )
    return word.removesuffix(suffix), suffix
