"""English (Porter2 / Snowball) stemmer and stop words.

Pure Python, written from the published description of the Snowball English
algorithm.  It runs inside Spark tasks (see ``spreadlab.functions.text``) on one
token at a time, with a per-process cache, so documents and queries share one
analyser.
"""

from __future__ import annotations

from functools import lru_cache

# The Snowball English stop-word list, as published with the algorithm.
# Entries with an apostrophe can never equal a token, because tokens are runs of
# letters and digits; they are kept so the list reads as published.
STOP_WORDS = frozenset("""
i me my myself we our ours ourselves you your yours yourself yourselves
he him his himself she her hers herself it its itself they them their theirs
themselves what which who whom this that these those am is are was were be
been being have has had having do does did doing would should could ought
i'm you're he's she's it's we're they're i've you've we've they've i'd you'd
he'd she'd we'd they'd i'll you'll he'll she'll we'll they'll isn't aren't
wasn't weren't hasn't haven't hadn't doesn't don't didn't won't wouldn't
shan't shouldn't can't cannot couldn't mustn't let's that's who's what's
here's there's when's where's why's how's a an the and but if or because as
until while of at by for with about against between into through during
before after above below to from up down in out on off over under again
further then once here there when where why how all any both each few more
most other some such no nor not only own same so than too very
""".split())

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Whole words with a fixed stem, from the algorithm's exception list.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once the plural suffix is removed.
_EXCEPTIONS_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"])
# Prefixes that fix the start of region R1.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"),
    ("iveness", "ive"), ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"),
    ("iviti", "ive"), ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"), ("ogi", "og"), ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous",
    "ive", "ize", "ion", "al", "er", "ic",
)


def _is_vowel(ch: str) -> bool:
    return ch in _VOWELS


def _regions(w: str) -> tuple[int, int]:
    def after_vc(start: int) -> int:
        for i in range(start + 1, len(w)):
            if not _is_vowel(w[i]) and _is_vowel(w[i - 1]):
                return i + 1
        return len(w)

    r1 = None
    for p in _R1_PREFIXES:
        if w.startswith(p):
            r1 = len(p)
            break
    if r1 is None:
        r1 = after_vc(0)
    r2 = after_vc(r1) if r1 < len(w) else len(w)
    return r1, r2


def _short_syllable_at_end(w: str) -> bool:
    n = len(w)
    if n >= 3:
        return (not _is_vowel(w[-3]) and _is_vowel(w[-2])
                and not _is_vowel(w[-1]) and w[-1] not in "wxY")
    if n == 2:
        return _is_vowel(w[0]) and not _is_vowel(w[1])
    return False


def _is_short(w: str, r1: int) -> bool:
    return r1 >= len(w) and _short_syllable_at_end(w)


def _has_vowel(s: str) -> bool:
    return any(_is_vowel(c) for c in s)


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ied") or w.endswith("ies"):
        return w[:-2] if len(w) > 4 else w[:-1]
    if w.endswith("us") or w.endswith("ss"):
        return w
    if w.endswith("s"):
        if _has_vowel(w[:-2]):
            return w[:-1]
    return w


def _step1b(w: str, r1: int) -> str:
    for suf in ("eedly", "eed"):
        if w.endswith(suf):
            if len(w) - len(suf) >= r1:
                return w[: -len(suf)] + "ee"
            return w
    for suf in ("ingly", "edly", "ing", "ed"):
        if w.endswith(suf):
            stem = w[: -len(suf)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if stem.endswith(_DOUBLES):
                return stem[:-1]
            if _is_short(stem, r1):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        return w[:-1] + "i"
    return w


def _step2(w: str, r1: int) -> str:
    for suf, rep in _STEP2:
        if w.endswith(suf):
            if len(w) - len(suf) < r1:
                return w
            if suf == "ogi":
                return w[:-3] + "og" if len(w) > 3 and w[-4] == "l" else w
            if suf == "li":
                return w[:-2] if len(w) > 2 and w[-3] in _LI_ENDINGS else w
            return w[: -len(suf)] + rep
    return w


def _step3(w: str, r1: int, r2: int) -> str:
    for suf, rep in _STEP3:
        if w.endswith(suf):
            if len(w) - len(suf) < r1:
                return w
            if suf == "ative":
                return w[:-5] if len(w) - 5 >= r2 else w
            return w[: -len(suf)] + rep
    return w


def _step4(w: str, r2: int) -> str:
    for suf in _STEP4:
        if w.endswith(suf):
            if len(w) - len(suf) < r2:
                return w
            if suf == "ion":
                return w[:-3] if len(w) > 3 and w[-4] in "st" else w
            return w[: -len(suf)]
    return w


def _step5(w: str, r1: int, r2: int) -> str:
    if w.endswith("e"):
        pos = len(w) - 1
        if pos >= r2 or (pos >= r1 and not _short_syllable_at_end(w[:-1])):
            return w[:-1]
        return w
    if w.endswith("l") and len(w) - 1 >= r2 and len(w) > 1 and w[-2] == "l":
        return w[:-1]
    return w


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """Porter2 stem of one lower-case word."""
    if word in _EXCEPTIONS:
        return _EXCEPTIONS[word]
    if len(word) <= 2:
        return word
    w = word.lstrip("'")
    if w.startswith("y"):
        w = "Y" + w[1:]
    chars = list(w)
    for i in range(1, len(chars)):
        if chars[i] == "y" and _is_vowel(chars[i - 1]):
            chars[i] = "Y"
    w = "".join(chars)
    r1, r2 = _regions(w)
    for suf in ("'s'", "'s", "'"):
        if w.endswith(suf):
            w = w[: -len(suf)]
            break
    w = _step1a(w)
    if w in _EXCEPTIONS_AFTER_1A:
        return w
    w = _step1b(w, r1)
    w = _step1c(w)
    w = _step2(w, r1)
    w = _step3(w, r1, r2)
    w = _step4(w, r2)
    w = _step5(w, r1, r2)
    return w.replace("Y", "y")


def irregular_words(stem: str) -> list[str]:
    """The words with this stem that are on the exception list."""
    return [word for word, fixed in _EXCEPTIONS.items() if fixed == stem]


def lexeme(token: str) -> str | None:
    """Lexeme of one lower-case token: None for a stop word, the token itself when
    it holds a digit, otherwise its stem."""
    if token in STOP_WORDS:
        return None
    if any(c.isdigit() for c in token):
        return token
    return stem(token)
