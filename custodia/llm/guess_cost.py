"""How many guesses a password takes: the cheapest way to build it from known parts."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass

# Frequent passwords and words in them, most frequent first.
COMMON = (
    "password 123456 qwerty letmein welcome admin login master hello dragon monkey football baseball shadow "
    "sunshine princess iloveyou trustno1 superman batman michael jordan secret token test guest root default "
    "changeme example user pass key love freedom summer winter spring autumn monday friday january december "
    "computer internet server database system access public private company office home family"
).split()
# Rows of a keyboard, for walks over neighbouring keys.
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")

STEP = 0.3
REPEAT = 0.1
DAYS = math.log10(366 * 200)
NEXT_KEYS = {
    a: {b for s, other in enumerate(KEYBOARD) if abs(s - r) <= 1 for b in other[max(0, i - 1) : i + 2]} - {a}
    for r, row in enumerate(KEYBOARD)
    for i, a in enumerate(row)
}


def character_cost(char: str) -> float:
    """Guesses for one character of unknown origin, as a power of ten."""
    if char.isdigit():
        return 1.0
    return math.log10(26) if char.isalpha() else math.log10(33)


DATE = re.compile(r"(\d{4})([-/._]?)(\d\d?)\2(\d\d?)|(\d\d?)([-/._]?)(\d\d?)\6(\d{4})", re.A)


def is_date(text: str) -> bool:
    """Year-month-day, day-month-year or month-day-year, as eight digits or with separators."""
    match = DATE.fullmatch(text)
    if not match or (text.isdigit() and len(text) != 8):
        return False
    year, _, month, day, first, _, second, last = match.groups()
    orders = [(year, month, day)] if year else [(last, first, second), (last, second, first)]
    if text.isdigit():
        orders = [(text[:4], text[4:6], text[6:]), (text[4:], text[2:4], text[:2]), (text[4:], text[:2], text[2:4])]
    return any(1900 <= int(y) < 2100 and 1 <= int(m) <= 12 and 1 <= int(d) <= 31 for y, m, d in orders)


@dataclass
class Dictionary:
    """Words with the power of ten of the guesses for each, and their lengths."""

    costs: dict[str, float]
    sizes: list[int]

    @classmethod
    def of(cls, *rankings: Iterable[str]) -> Dictionary:
        """Words by falling frequency; one in several rankings has its best place."""
        costs: dict[str, float] = {}
        for words in rankings:
            for i, word in enumerate(words):
                costs[word] = min(math.log10(i + 2), costs.get(word, math.inf))
        return cls(costs, sorted({len(word) for word in costs}))


def guess_cost(value: str, words: Dictionary | Iterable[str] = COMMON) -> float:
    """Power of ten of the guesses needed for ``value``; 0 if it is empty.

    The minimum over all ways to cut the value into dictionary words in either
    case, dates, repeated characters, keyboard walks and single unknown
    characters.  Repeats and walks carry their own running minimum, so the
    time grows with the length alone.
    """
    known = words if isinstance(words, Dictionary) else Dictionary.of(words)
    ranks, sizes = known.costs, known.sizes
    lowered = value.lower() if len(value.lower()) == len(value) else value
    best, repeat, walk = [0.0], math.inf, math.inf
    for end, char in enumerate(lowered, 1):
        fresh = best[-1] + character_cost(char)
        before = lowered[end - 2] if end > 1 else ""
        repeat = min(fresh, repeat + REPEAT if char == before else math.inf)
        walk = min(fresh, walk + STEP if char in NEXT_KEYS.get(before, ()) else math.inf)
        options = [fresh, repeat, walk]
        for size in sizes:
            part = lowered[end - size : end] if size <= end else ""
            if part in ranks:
                options.append(best[end - size] + ranks[part] + (STEP if value[end - size : end] != part else 0))
        for size in range(8, min(end, 10) + 1) if char.isdigit() else ():
            part = lowered[end - size : end]
            if is_date(part):
                options.append(best[end - size] + DAYS + (0 if part.isdigit() else STEP))
        best.append(min(options))
    return best[-1]
