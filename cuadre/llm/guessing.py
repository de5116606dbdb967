"""Password strength estimation: the number of guesses needed, by minimum-cost segmentation into common patterns.

A substring that matches a dictionary word, date, repeat or keyboard walk costs the number of such patterns that are at
least as simple. Any other character costs the size of its alphabet. Costs multiply, so their logarithms add, and
dynamic programming over prefixes finds the minimum-cost segmentation of the whole value (following Wheeler, 2016).
"""

import heapq
import math
import re
import string
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Passwords and placeholders that an attacker tries first, most common first.
COMMON_PASSWORDS = """
    password 123456 qwerty admin secret test letmein welcome changeme default root user guest login pass example sample
    dummy placeholder redacted hidden your my the here token key api none null true false string value required empty
    foo bar hello iloveyou monkey dragon master sunshine princess football shadow spring summer autumn winter
""".split()

# (unshifted keys, shifted keys, horizontal offset) for each row of a US keyboard.
KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)

# Leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}

MAX_WORD_LENGTH = 24
BRUTE_FORCE = "brute_force"

_KEY_POSITIONS = {
    key: (row, offset + column)
    for row, (*layers, offset) in enumerate(KEYBOARD_LAYOUT)
    for layer in layers
    for column, key in enumerate(layer)
}
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation + " ",
)
_CHARACTER_COSTS = {
    character: math.log10(len(alphabet))
    for alphabet in _ALPHABETS
    for character in alphabet
}
_UNKNOWN_CHARACTER_COST = 2.0
_PATTERN_CHOICE_COST = math.log10(4)

_YEARS = 200
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), _YEARS)] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), 366 * _YEARS)
    for year in (_YEAR, "[0-9]{2}")
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{MAX_WORD_LENGTH}}}{lazy})\1+", re.DOTALL) for lazy in ("?", "")
]


class Segment(NamedTuple):
    """A span of a value matched by a pattern. ``cost`` is the log10 of the number of guesses required."""

    start: int
    end: int
    pattern: str
    cost: float


class GuessModel:
    """A guess estimator with a ranked dictionary: ``COMMON_PASSWORDS``, then lowercase ``words``, most common first."""

    def __init__(self, words: Iterable[str] = ()):
        vocab = dict.fromkeys(
            word
            for word in chain(COMMON_PASSWORDS, words)
            if 1 < len(word) <= MAX_WORD_LENGTH
        )
        self._word_costs = {
            word: math.log10(rank) for rank, word in enumerate(vocab, 1)
        }
        self._prefixes = {
            word[:size] for word in vocab for size in range(1, len(word) + 1)
        }

    def cost(self, value: str) -> float:
        return sum(segment.cost for segment in self.segment(value))

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, in linear time and 24 bytes of memory per character."""
        min_costs = array("d", [0.0]) + array("d", [math.inf]) * len(value)
        starts = array("q", [0]) * len(min_costs)
        patterns = [BRUTE_FORCE] * len(min_costs)
        for start, end, pattern, cost in self.candidates(value):
            if min_costs[start] + cost < min_costs[end]:
                min_costs[end], starts[end], patterns[end] = (
                    min_costs[start] + cost,
                    start,
                    pattern,
                )

        reversed_segments, end = [], len(value)
        while end:
            start = starts[end]
            while start and patterns[start] == patterns[end] == BRUTE_FORCE:
                start = starts[start]
            reversed_segments.append(
                Segment(start, end, patterns[end], min_costs[end] - min_costs[start])
            )
            end = start
        return reversed_segments[::-1]

    def candidates(self, value: str) -> Iterator[Segment]:
        """Return a candidate segment for every single character and every pattern match, ordered by start."""
        lowered = value.translate(_LOWERCASE_TABLE)
        matchers = [
            _match_brute_force(value),
            *(
                self._words(value, variant)
                for variant in dict.fromkeys([lowered, lowered.translate(_LEET_TABLE)])
            ),
            *(_match_dates(value, *date_pattern) for date_pattern in _DATE_PATTERNS),
            *(self._repeats(value, pattern) for pattern in _REPEAT_PATTERNS),
            _match_keyboard_walks(value),
        ]
        return heapq.merge(*matchers)

    def _words(self, value: str, normalized: str) -> Iterator[Segment]:
        for start in range(len(normalized)):
            for end in range(start + 2, len(normalized) + 1):
                if (word := normalized[start:end]) not in self._prefixes:
                    break
                if word in self._word_costs:
                    yield _make_pattern_segment(
                        start,
                        end,
                        "word",
                        self._word_costs[word]
                        + _variation_cost(value[start:end], word),
                    )

    def _repeats(self, value: str, pattern: re.Pattern) -> Iterator[Segment]:
        for match in pattern.finditer(value):
            yield _make_pattern_segment(
                *match.span(),
                "repeat",
                self.cost(match[1]) + math.log10(len(match[0]) / len(match[1])),
            )


def _make_pattern_segment(start: int, end: int, pattern: str, cost: float) -> Segment:
    """Create a segment whose cost includes the penalty for choosing a pattern type."""
    return Segment(start, end, pattern, cost + _PATTERN_CHOICE_COST)


def _match_brute_force(value: str) -> Iterator[Segment]:
    for i, character in enumerate(value):
        yield Segment(
            i,
            i + 1,
            BRUTE_FORCE,
            _CHARACTER_COSTS.get(character, _UNKNOWN_CHARACTER_COST),
        )


def _variation_cost(token: str, word: str) -> float:
    """Return the cost of trying case and leetspeak variants of ``word`` with up to as many changes as ``token``."""
    if token != word and token in (word.upper(), word.capitalize()):
        return math.log10(2)
    num_changes = sum(a != b for a, b in zip(token, word))
    return math.log10(sum(math.comb(len(word), n) for n in range(num_changes + 1)))


def _match_dates(value: str, pattern: re.Pattern, guesses: int) -> Iterator[Segment]:
    for match in pattern.finditer(value):
        yield _make_pattern_segment(
            *match.span(1),
            "date",
            math.log10(guesses if match[1].isdigit() else 4 * guesses),
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. The cost covers the starting key, length, turns and use of Shift."""
    directions = [_key_direction(*keys) for keys in zip(value, value[1:])]
    for start in range(len(directions)):
        turns = 0
        for i in range(start, min(len(directions), start + MAX_WORD_LENGTH)):
            if directions[i] is None:
                break
            turns += i == start or directions[i] != directions[i - 1]
            if i > start:
                walk = value[start : i + 2]
                shifted = any(key in row[1] for key in walk for row in KEYBOARD_LAYOUT)
                guesses = len(_KEY_POSITIONS) / 2 * len(walk) * 5**turns * (1 + shifted)
                yield _make_pattern_segment(start, i + 2, "walk", math.log10(guesses))


def _key_direction(from_key: str, to_key: str) -> tuple[int, bool] | None:
    """Return the direction from one key to another, or ``None`` if they are not adjacent."""
    if from_key not in _KEY_POSITIONS or to_key not in _KEY_POSITIONS:
        return None
    dy, dx = (b - a for a, b in zip(_KEY_POSITIONS[from_key], _KEY_POSITIONS[to_key]))
    is_adjacent = abs(dx) == 1 if dy == 0 else abs(dy) == 1 and abs(dx) < 1
    return (dy, dx > 0) if is_adjacent else None
