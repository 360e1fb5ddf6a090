"""Spelling variants: rare words one letter away from a much more frequent word.

Words one inserted, deleted or replaced letter apart are found by PartEnum
signatures. A word's letters, taken as a multiset, are a binary vector with a
place for every copy of a letter. One changed letter moves at most two places
of it. The alphabet is dealt into ``PARTS`` parts; leaving out two parts, among
them all in which two words differ, makes their vectors equal, so both share a
signature. One changed letter also leaves the first or the last half of the
longer word as it is. That half goes into the signature too, which keeps the
groups small. Words that share a signature are joined and their edit distance
is checked.

Every pair passes the checks under exactly one signature, so links are counted
and compared without being sorted or made distinct.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadlens.sources.sinks import written

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4

#: Pairs of parts that hold every part once. Words that differ in one part only meet by these.
_DISJOINT = [(p, p + 1) for p in range(0, PARTS, 2)]


def count_words(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, A-Z in lower case.

    Words are whole runs of letters. Each task counts the texts of a batch
    first, so frequent words cost no more to shuffle than rare ones.
    """
    import re

    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(pattern.findall(pc.ascii_lower(text).as_py() or ""))
            yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _signatures(word: str) -> Iterator[tuple[int, bool, bool, int | None, int | None]]:
    """``(signature, shorter, suffix, first_sum, second_sum)`` of a word.

    ``shorter`` marks signatures by which a word meets longer ones, ``suffix``
    those that hold the last half. The sums are those of the code points in the
    parts left out: two words that differ in one letter differ in a part exactly
    if its sums do. They are None where a difference in one part is enough.
    """
    parts, size = [""] * PARTS, len(word)
    for letter in sorted(word):
        parts[ord(letter) % PARTS] += letter
    sums = [sum(map(ord, part)) for part in parts]
    for first, second in combinations(range(PARTS), 2):
        rest = " ".join(part for p, part in enumerate(parts) if p not in (first, second))
        one_part = (first, second) in _DISJOINT
        pair = (None, None) if one_part else (sums[first], sums[second])
        # Both parts only differ when a letter is replaced, so lengths are equal then.
        for length in (size, size + 1) if one_part else (size,):
            half = length // 2
            for suffix, kept in ((False, word[:half]), (True, word[-half:])):
                key = f"{length} {first} {second} {suffix} {kept} {rest}".encode()
                yield xxh64_intdigest(key) - (1 << 63), length > size, suffix, *pair


def _spread(vocabulary: DataFrame) -> DataFrame:
    """One row for each signature of each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["signature", "shorter", "suffix", "first_sum", "second_sum"]
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.slice(at, 2_000)
                signed = [(i, *s) for i, word in enumerate(part.column(1)) for s in _signatures(word.as_py())]
                if signed:
                    row, *columns = zip(*signed)
                    kinds = [pa.int64(), pa.bool_(), pa.bool_(), pa.int32(), pa.int32()]
                    rows = part.take(pa.array(row))
                    yield pa.record_batch([*rows.columns, *map(pa.array, columns, kinds)], ["id", "word", *names])

    schema = "id bigint, word string, signature bigint, shorter boolean, suffix boolean, first_sum int, second_sum int"
    return vocabulary.select("id", "word").mapInArrow(run, schema)


def _one_edit_apart(a: str, b: str) -> Column:
    """The two signed words are one edit apart, and this is the signature that counts for them."""
    col = lambda side, name: F.col(f"{side}.{name}")
    both_differ = (col(a, "first_sum") != col(b, "first_sum")) & (col(a, "second_sum") != col(b, "second_sum"))
    one_part = col(a, "first_sum").isNull()
    half = F.floor(F.greatest(F.length(col(a, "word")), F.length(col(b, "word"))) / 2).cast("int")
    same_start = F.left(col(a, "word"), half) == F.left(col(b, "word"), half)
    return (
        ~(col(a, "shorter") & col(b, "shorter")) & (col(a, "id") < col(b, "id")) & (one_part | both_differ)
        & ~(col(a, "suffix") & col(b, "suffix") & same_start) & (F.levenshtein(col(a, "word"), col(b, "word"), 1) == 1)
    )


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word with words one edit away: how many (``n_near``) and the smallest ``id`` among them (``best``).

    ``vocabulary`` has distinct ``word`` with an ``id``.
    """
    # Both sides of the join read the same columns, so the signatures are made and shuffled once.
    # Spark can't foresee how many there are, so the hint keeps it from broadcasting them.
    signed = _spread(vocabulary)
    pairs = signed.alias("a").join(signed.alias("b").hint("merge"), "signature").filter(_one_edit_apart("a", "b"))
    # Each pair is checked once and counts for both of its words.
    links = pairs.select(F.stack(F.lit(2), "a.id", "b.id", "b.id", "a.id").alias("id", "near"))
    return links.groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of all texts with the frequent word they are a variant of.

    Words are runs of the letters in ``LETTERS``, A-Z in lower case, of at
    least ``min_letters`` letters (at least 3) and ``min_count`` occurrences.
    A word's ``form`` is the most frequent word one edit away (ties: the first
    in code-point order), if it occurs at least ``ratio`` times as often
    (``ratio`` above 1); else NULL. ``root`` is where forms lead in the end,
    the word itself if it has none. Also returned: the number of occurrences
    ``n``, ``n_near`` words one edit away and the form's ``form_n``. NULL
    texts have no words; repeated rows count each time.
    """
    # Ids follow the order in which forms are preferred, so the best of several is the smallest.
    ranked = count_words(docs, min_letters, min_count).orderBy(F.desc("n"), "word")
    words = written(ranked.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "vocabulary")
    near = near_words(words)
    best = words.select(F.col("id").alias("best"), F.col("word").alias("best_word"), F.col("n").alias("best_n"))
    formed = words.join(near, "id", "left").join(best, "best", "left")
    has_form = F.col("best_n") >= F.col("n") * ratio
    formed = written(formed.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best")).alias("form_id"), F.when(has_form, F.col("best_word")).alias("form"),
        F.when(has_form, F.col("best_n")).alias("form_n"),
    ), "word-forms")
    roots = _roots(formed.filter("form_id IS NOT NULL").select("id", F.col("form_id").alias("root_id")), formed, ratio)
    names = words.select(F.col("id").alias("root_id"), F.col("word").alias("root_word"))
    return formed.join(roots, "id", "left").join(names, "root_id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame, words: DataFrame, ratio: int) -> DataFrame:
    """Follow ``id`` to ``root_id`` until it leads no further.

    Every step multiplies the occurrences by ``ratio`` or more, which bounds
    the number of steps; each round doubles how far a row has come.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        onward = steps.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        steps = written(steps.join(onward, "root_id", "left").select("id", F.coalesce("next_id", "root_id").alias("root_id")), "roots")
    return steps
