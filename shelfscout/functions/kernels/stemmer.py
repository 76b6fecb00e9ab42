"""The English Porter2 stemming algorithm (Snowball, version 2)."""

from __future__ import annotations

import re

# Exception lists and suffix tables from the published algorithm.
IRREGULAR = {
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
INVARIANT = frozenset("sky news howe atlas cosmos bias andes".split())
INVARIANT_SINGULAR = frozenset(
    "inning outing canning herring earring proceed exceed succeed".split()
)
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer|ization": "ize",
    "ational|ation|ator": "ate",
    "alism|aliti|alli": "al",
    "fulness|fulli": "ful",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "biliti|bli": "ble",
    "(?<=l)ogi": "og",
    "lessli": "less",
    "(?<=[cdeghkmnrt])li": "",
}
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate|iciti|ical": "ic",
    "ful|ness|ative": "",
}
STEP_4 = {
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|(?<=[st])ion": ""
}

_SUFFIX_STEPS = [
    (
        re.compile("(?:" + "|".join(f"({suffixes})" for suffixes in step) + ")$"),
        [*step.values()],
    )
    for step in (STEP_2, STEP_3, STEP_4)
]
_LONGEST_SUFFIX = 7
_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_REGION_START = re.compile("^(?:gener|commun|arsen)|[aeiouy][^aeiouy]|$")
_SHORT_SYLLABLE = re.compile("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$")
_PARTICIPLE = re.compile("(eed|ed|ing)(?:ly)?$")


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Hyphens and non-ASCII letters count as consonants."""
    if len(word) < 3 or word in INVARIANT:
        return word
    if word in IRREGULAR:
        return IRREGULAR[word]
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    r1 = _REGION_START.search(word).end()
    r2 = _REGION_START.search(word, r1).end()
    word = _strip_plural(word)
    if word in INVARIANT_SINGULAR:
        return word
    word = _strip_participle(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    for (suffix_regex, replacements), region_start in zip(_SUFFIX_STEPS, (r1, r1, r2)):
        match = suffix_regex.search(word, max(len(word) - _LONGEST_SUFFIX, 0))
        if match and match.start() >= (r2 if match[0] == "ative" else region_start):
            word = word[: match.start()] + replacements[match.lastindex - 1]
    return _strip_final_letter(word, r1, r2).replace("Y", "y")


def _strip_plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("s") and word[-2] not in "us" and _VOWEL.search(word[:-2]):
        return word[:-1]
    return word


def _strip_participle(word: str, r1: int) -> str:
    match = _PARTICIPLE.search(word)
    if not match:
        return word
    base = word[: match.start()]
    if match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _SHORT_SYLLABLE.search(base)
    ):
        return base + "e"
    return base


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if len(base) >= r2 and word.endswith(("e", "ll")):
        return base
    if len(base) >= r1 and word.endswith("e") and not _SHORT_SYLLABLE.search(base):
        return base
    return word
