"""Delay in minutes, read from the free-text description of a traffic event.

The reading is deliberately literal, because every report built on it must
agree with the monitor that stored the delays:

* find the first ``" minute"`` (case-sensitive) in the text;
* take the run of ASCII letters, digits and underscores that ends right
  before it;
* an all-digit run below 2^31 gives its value, an exact lower-case number
  word gives its value, anything else gives 0.

So ``"twenty-five minutes"`` reads as 5 (only ``five`` is captured) and
``"Five minutes"`` as 0. The *compound* reading additionally understands a
tens word joined to a unit word by one hyphen or one space (``25``).

Everything is a built-in Spark expression, so it runs inside whole-stage
code generation on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number words understood by the reader and their values: one to nineteen,
# then the tens twenty to ninety.
NUMBER_WORDS = {
    "one": 1, "two": 2, "three": 3, "four": 4, "five": 5, "six": 6,
    "seven": 7, "eight": 8, "nine": 9, "ten": 10, "eleven": 11, "twelve": 12,
    "thirteen": 13, "fourteen": 14, "fifteen": 15, "sixteen": 16,
    "seventeen": 17, "eighteen": 18, "nineteen": 19, "twenty": 20,
    "thirty": 30, "forty": 40, "fifty": 50, "sixty": 60, "seventy": 70,
    "eighty": 80, "ninety": 90,
}

TENS_WORDS = ["twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
UNIT_WORDS = ["one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]

MARKER = " minute"
WORD_RUN = "[A-Za-z0-9_]"
RUN_BEFORE_MARKER = f"({WORD_RUN}*){MARKER}"
COMPOUND_AT_END = (
    f"(?:^|[^A-Za-z0-9_])({'|'.join(TENS_WORDS)})[- ]({'|'.join(UNIT_WORDS)})$"
)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _word_map() -> Column:
    return F.create_map(*[x for k, v in NUMBER_WORDS.items() for x in (F.lit(k), F.lit(v))])


def _token_value(t: Column) -> Column:
    """Integer value of one word: digits with an optional sign, within 32 bits, or a number word; NULL for others."""
    digits = F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))
    return F.coalesce(digits, F.try_element_at(_word_map(), t))


def number_value(text) -> Column:
    """Integer value of a text: an integer of 32 bits, a number word, or two joined by a space or hyphen; else 0.

    Of two words each counts 0 if it is not a number word: ``forty-two`` is 42.
    """
    t = _as_col(text)
    parts = F.split(F.translate(t, "-", " "), " ")
    words = F.transform(parts, lambda w: F.coalesce(F.try_element_at(_word_map(), w), F.lit(0)))
    pair = F.when(F.size(parts) == 2, F.get(words, 0) + F.get(words, 1))
    return F.coalesce(_token_value(t), pair, F.lit(0)).cast("int")


def delay_minutes(description, compound: bool = False) -> Column:
    """Delay in minutes stated in ``description``; 0 when unreadable or NULL."""
    d = _as_col(description)
    base = F.coalesce(_token_value(F.regexp_extract(d, RUN_BEFORE_MARKER, 1)), F.lit(0)).cast("int")
    if not compound:
        return base
    before = F.when(F.instr(d, MARKER) > 0, F.substring_index(d, MARKER, 1))
    tens = F.regexp_extract(before, COMPOUND_AT_END, 1)
    units = F.regexp_extract(before, COMPOUND_AT_END, 2)
    both = F.try_element_at(_word_map(), tens) + F.try_element_at(_word_map(), units)
    return F.when(F.coalesce(tens, F.lit("")) != "", both).otherwise(base).cast("int")
