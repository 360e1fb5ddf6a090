"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are an assignment to a name like ``password`` or ``api_key``, a
cloud access key id, and a long hexadecimal string. Beyond these, long strings
of token characters are searched for random stretches: a window slides over the
string while the counts of its characters, and with them its Shannon entropy,
are updated one character at a time. Each stretch of hexadecimal digits, of
digits with letters of one case, and of base-64 characters has a limit of its
own, since 16 symbols can't reach the entropy of 64. Strings known to be harmless
are left alone, and so are the names and words that paths, addresses and
identifiers are put together from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.tables import free_name

KINDS = ("assign", "access", "hex", "random_hex", "random_alphanumeric", "random_base64")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGNMENT = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_STRING = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Stretches of one character class, and the bits per character from which a window of them
#: counts as random. About 1 in 100 random windows of the class has less.
CLASSES = {
    "random_hex": (re.compile(r"[0-9a-fA-F-]{%d,}" % WINDOW), 2.9),
    "random_alphanumeric": (re.compile(r"[0-9a-z]{%d,}|[0-9A-Z]{%d,}" % (WINDOW, WINDOW)), 3.4),
    "random_base64": (re.compile(r"[A-Za-z0-9+/_-]{%d,}" % WINDOW), 3.65),
}
#: Harmless long strings: words, numbers and their compounds and paths, UUIDs, rules.
ALLOWED = (
    r"[A-Z]?[a-z]+(?:[-_/][A-Z]?[a-z]+)*",
    r"[A-Z]+(?:[-_/][A-Z]+)*",
    r"[0-9]+(?:[-_/][0-9]+)*",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"[-_=+/]+",
)

SEGMENT = re.compile(r"[A-Za-z0-9]+")
#: Words of a compound name: a run of capitals, a word with or without a capital, a number.
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
NUMBER = re.compile(r"[0-9]+")
#: Characters outside names that a random stretch needs.
ODD_CHARS = 12


def is_name(segment: str) -> bool:
    """Whether letters and digits look like one or several words: long parts, and one number at most."""
    parts = NAME_PART.findall(segment)
    return len(segment) >= 3 * len(parts) and len(NUMBER.findall(segment)) <= 1


def without_names(string: str, start: int, end: int) -> tuple[int, int] | None:
    """The range without the names at its ends, or None if it holds hardly anything else.

    Names are judged whole, also where the range ends inside one. Up to three
    characters between separators say nothing either way.
    """
    first, last, odd = end, start, 0
    for m in SEGMENT.finditer(string):
        a, b = max(m.start(), start), min(m.end(), end)
        if a < b and len(m[0]) > 3 and not is_name(m[0]):
            first, last, odd = min(first, a), max(last, b), odd + b - a
    if odd < ODD_CHARS:
        return None
    if not any(len(m[0]) > 3 and is_name(m[0]) for m in SEGMENT.finditer(string, start, end)):
        return start, end
    return first, last


def random_ranges(string: str, window: int, min_entropy: float) -> list[tuple[int, int]]:
    """Merged ranges of the windows whose Shannon entropy is at least ``min_entropy`` bits."""
    # Entropy is log2(window) - sum(c * log2(c)) / window over the character counts c.
    weight = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    most = (log2(window) - min_entropy) * window + 1e-9
    counts: dict[str, int] = {}
    total, ranges = 0.0, []
    for i, entering in enumerate(string):
        if i >= window:
            leaving = string[i - window]
            c = counts[leaving] = counts[leaving] - 1
            total += weight[c] - weight[c + 1]
        c = counts[entering] = counts.get(entering, 0) + 1
        total += weight[c] - weight[c - 1]
        if i >= window - 1 and total <= most:
            start = i + 1 - window
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], i + 1)
            else:
                ranges.append((start, i + 1))
    return ranges


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every finding in order; ``kind`` indexes ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX_STRING.finditer(text)]
    # Access keys are random all through; other stretches are reported once, for the narrowest class.
    settled = [(start, end) for start, kind, end in found if kind == 1]
    for m in CANDIDATE.finditer(text):
        if allowed.fullmatch(m[0]):
            continue
        for kind, (stretch, min_entropy) in CLASSES.items():
            for part in stretch.finditer(m[0]):
                if allowed.fullmatch(part[0]):
                    continue
                at = m.start() + part.start()
                for span in random_ranges(part[0], WINDOW, min_entropy):
                    span = without_names(part[0], *span)
                    if span is None:
                        continue
                    start, end = span
                    if not any(a <= at + start and at + end <= b for a, b in settled):
                        settled.append((at + start, at + end))
                        found.append((at + start, KINDS.index(kind), at + end))
    return sorted(found)


def mask(text: str, found: list[tuple[int, int, int]], label: str = "[secret]") -> str:
    """``text`` with each finding, or run of overlapping findings, replaced by ``label``."""
    out, at = [], 0
    for start, _, end in found:
        if start >= at:
            out += [text[at:start], label]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, keep: Sequence[str] | None = None, allowed: Sequence[str] = ALLOWED, masked: bool = False) -> DataFrame:
    """Add ``secrets`` to every row: kind, start and end of each finding in its whole text.

    Positions count characters, ends are exclusive; findings are ordered by
    start, then in the order of ``KINDS``. Known forms are always reported,
    random stretches may overlap them, except in access key ids. ``allowed`` are patterns of whole
    strings that are never random. With ``masked``, ``text`` has the findings
    replaced by a label. Returns the columns ``keep`` of ``docs`` (default:
    all) and ``secrets``, which replaces a column of that name. NULL texts have
    no findings and stay NULL.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    harmless = re.compile("|".join(f"(?:{p})" for p in allowed) or r"(?!)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            found = [find_secrets(t, harmless) if t else [] for t in texts]
            columns = [batch.column(i) for i in range(len(keep))]
            if masked and "text" in keep:
                columns[keep.index("text")] = pa.array([mask(t, f) if f else t for t, f in zip(texts, found)], pa.string())
            rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in f] for f in found]
            yield pa.record_batch([*columns, pa.array(rows, kind)], [*keep, "secrets"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), f"secrets {SPANS}"])
    return docs.select(*keep, docs["text"].alias(free_name(docs, "text"))).mapInArrow(run, schema)
