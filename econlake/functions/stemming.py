"""English stemming with the Porter2 algorithm (Porter, "Snowball: A language for stemming algorithms", 2001)."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from econlake import schemas
from econlake.functions.batches import batch_udf

# Porter2 exception lists: words with irregular stems, and words left unchanged after plural removal.
IRREGULAR_STEMS = {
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
} | {word: word for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")}
INVARIANT_WORDS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
# Suffixes for steps 2, 3 and 4, keyed by their replacement.
SUFFIX_STEPS = (
    {
        "tion": "tional",
        "ence": "enci",
        "ance": "anci",
        "able": "abli",
        "ent": "entli",
        "ize": "izer ization",
        "ate": "ational ation ator",
        "al": "alism aliti alli",
        "ful": "fulness fulli",
        "ous": "ousli ousness",
        "ive": "iveness iviti",
        "ble": "biliti bli",
        "og": "(?<=l)ogi",
        "less": "lessli",
        "": "(?<=[cdeghkmnrt])li",
    },
    {
        "tion": "tional",
        "ate": "ational",
        "al": "alize",
        "ic": "icate iciti ical",
        "": "ful ness ative",
    },
    {
        "": "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize (?<=[st])ion"
    },
)

_COMPILED_STEPS = [
    (
        re.compile(
            "|".join(f"({suffixes.replace(' ', '|')})$" for suffixes in step.values())
        ),
        list(step),
    )
    for step in SUFFIX_STEPS
]
# A consonant 'y' is temporarily marked as 'Y'. Regions R1 and R2 start where the two capture groups end.
_REGIONS_PATTERN = re.compile(
    "(gener|commun|arsen|.*?[aeiouy][^aeiouy]|.*)(.*?[aeiouy][^aeiouy]|.*)"
)
_SHORT_SYLLABLE_PATTERN = re.compile(
    "([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
)


@batch_udf(schemas.STRINGS)
def stems(word_lists: pa.Array) -> pa.Array:
    """Stem every word in each list. Each distinct word is stemmed only once per batch."""
    words = word_lists.flatten().dictionary_encode()
    stemmed = pa.array(map(stem, words.dictionary.to_pylist()), pa.string()).take(
        words.indices
    )
    end_offsets = (
        pc.list_value_length(word_lists).fill_null(0).to_numpy().cumsum(dtype=np.int32)
    )
    return pa.ListArray.from_arrays(np.insert(end_offsets, 0, 0), stemmed)


def stem(word: str) -> str:
    """Return the stem of a word. Words with characters outside a-z are returned unchanged."""
    if word in IRREGULAR_STEMS or not re.fullmatch("[a-z]{3,}", word):
        return IRREGULAR_STEMS.get(word, word)
    word = re.sub("(^|[aeiouy])y", r"\1Y", word)
    r1_start, r2_start = map(_REGIONS_PATTERN.match(word).end, (1, 2))
    word = _strip_plural(word)
    if word in INVARIANT_WORDS:
        return word
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", _strip_inflection(word, r1_start))
    for (suffix_pattern, replacements), region_start in zip(
        _COMPILED_STEPS, (r1_start, r1_start, r2_start)
    ):
        longest_match = suffix_pattern.search(word)
        if longest_match and longest_match.start() >= (
            r2_start if longest_match[0] == "ative" else region_start
        ):
            word = (
                word[: longest_match.start()]
                + replacements[longest_match.lastindex - 1]
            )
    base = word[:-1]
    has_silent_e = (
        word[-1] == "e"
        and len(base) >= r1_start
        and not _SHORT_SYLLABLE_PATTERN.search(base)
    )
    return (
        base
        if has_silent_e or (word.endswith(("e", "ll")) and len(base) >= r2_start)
        else word
    ).lower()


def _strip_plural(word: str) -> str:
    if word.endswith(("sses", "ied", "ies")):
        return word[:-2] if len(word) > 4 or word == "sses" else word[:-1]
    return word[:-1] if re.search("[aeiouy].*[^us]s$", word) else word


def _strip_inflection(word: str, r1_start: int) -> str:
    if eed_match := re.search("eed(ly)?$", word):
        return word[: eed_match.start() + 2] if eed_match.start() >= r1_start else word
    if not (inflection_match := re.fullmatch("(.*[aeiouy].*)(ed|ing)(ly)?", word)):
        return word
    base = inflection_match[1]
    if re.search(r"([bdfgmnprt])\1$", base):
        return base[:-1]
    is_short = len(base) == r1_start and _SHORT_SYLLABLE_PATTERN.search(base)
    return f"{base}e" if is_short or base.endswith(("at", "bl", "iz")) else base
