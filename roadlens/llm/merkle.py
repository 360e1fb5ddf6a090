"""Merkle tree fingerprints of documents: leaves in paragraphs in sections in a root.

A section ends at a blank line, a paragraph at a line break, and a paragraph is
cut into leaves at sentence ends (long sentences also by length). Every node has
a SHA-256 digest: a leaf's is taken over its text, any other over the digests
below it. So equal roots mean equal texts, following differing digests down
the tree locates an edit, and the leaves two trees have in common say how much
of their texts is shared.

Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAF = r"[^.!?]{1,64}[.!?]*|[.!?]+"
SIZE_BITS = 8
#: Steps of a binary search over up to 2^24 repeats of one leaf.
_STEPS = [1 << k for k in reversed(range(24))]


def _digest(level: str, children: Column) -> Column:
    """Digest of a node; the level keeps a lone child apart from its parent."""
    return F.sha2(F.concat(F.lit(level), F.array_join(children, "")), 256)


def merkle_sections(text: Column) -> Column:
    """The tree below the root: sections with their ``digest`` and ``paragraphs``, these with theirs and their ``leaves``.

    A leaf is its digest and its ``size`` in characters.
    """

    def paragraph(line: Column) -> Column:
        pieces = F.regexp_extract_all(line, F.lit(LEAF), F.lit(0))
        return F.transform(pieces, lambda leaf: F.struct(F.sha2(leaf, 256).alias("digest"), F.length(leaf).alias("size")))

    def node(level: str, children: Column, name: str) -> Column:
        return F.struct(_digest(level, F.transform(children, lambda c: c["digest"])).alias("digest"), children.alias(name))

    # Each level is a step of its own, so that no digest is computed twice.
    leaves = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(F.split(section, "\n", -1), paragraph)
    )
    paragraphs = F.transform(leaves, lambda section: F.transform(section, lambda p: node("paragraph", p, "leaves")))
    return F.transform(paragraphs, lambda p: node("section", p, "paragraphs"))


def merkle_root(sections: Column) -> Column:
    """The fingerprint of a text from its ``merkle_sections``."""
    return _digest("root", F.transform(sections, lambda s: s["digest"]))


def differing_paragraphs(mine: Column, other: Column) -> Column:
    """Where ``mine`` differs from ``other`` (both ``merkle_sections``), position by position.

    Sections with equal digests are skipped whole. Returns (section, paragraph)
    numbers from 0 of the paragraphs of ``mine`` that ``other`` lacks or has changed.
    """

    def in_section(section: Column, i: Column) -> Column:
        theirs = F.get(other, i)
        numbered = F.transform(
            section["paragraphs"], lambda p, j: F.struct(i.alias("section"), j.alias("paragraph"), p["digest"].alias("digest"))
        )
        changed = F.filter(numbered, lambda p: ~p["digest"].eqNullSafe(F.get(theirs["paragraphs"], p["paragraph"])["digest"]))
        return F.when(section["digest"].eqNullSafe(theirs["digest"]), F.slice(changed, 1, 0)).otherwise(changed)

    return F.transform(F.flatten(F.transform(mine, in_section)), lambda p: F.struct(p["section"], p["paragraph"]))


def _sized(key: Column, size: Column) -> Column:
    """A 64-bit key whose low bits hold a size."""
    mask = (1 << SIZE_BITS) - 1
    return key.bitwiseAND(F.lit(~mask)).bitwiseOR(F.least(size, F.lit(mask)).cast("long"))


def with_tree(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, what is kept of the tree of column ``text``: its ``fingerprint`` and its ``nodes``.

    The nodes are 64-bit keys of all leaves and the root, made from their
    digests, with their size in the low bits. Repeats of a leaf are numbered
    and so have keys of their own. NULL counts as an empty text.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns if c != name]
    keys = lambda sections: F.flatten(F.transform(sections, lambda s: F.flatten(F.transform(
        s["paragraphs"], lambda p: F.transform(p["leaves"], lambda leaf: _sized(F.xxhash64(leaf["digest"]), leaf["size"]))))))
    # Columns of their own hold what the next step uses more than once.
    rows = rows.select(*columns, merkle_sections(F.col(f"`{text}`")).alias(name))
    rows = rows.select(*columns, F.struct(merkle_root(F.col(name)).alias("root"), F.sort_array(keys(F.col(name))).alias("leaves")).alias(name))
    leaves = F.col(name)["leaves"]
    first = lambda leaf, i: F.aggregate(F.lit(_STEPS), i, lambda at, step: F.when(F.get(leaves, at - step) == leaf, at - step).otherwise(at))
    size = lambda key: key.bitwiseAND(F.lit((1 << SIZE_BITS) - 1))
    numbered = F.transform(leaves, lambda leaf, i: F.when(
        F.get(leaves, i - 1) == leaf, _sized(F.xxhash64(leaf, i - first(leaf, i)), size(leaf))).otherwise(leaf))
    root = _sized(F.xxhash64(F.col(name)["root"]), F.lit(1))
    return rows.select(*columns, F.struct(F.col(name)["root"].alias("fingerprint"), F.array_append(numbered, root).alias("nodes")).alias(name))


def likeness(mine: Column, other: Column) -> Column:
    """How much of two texts lies in nodes that both trees have, from 0 to 1 (both from ``with_tree``).

    Leaves count by their characters, the root as one more. So unequal texts,
    which differ in their roots, never reach 1, and equal ones always do.
    """
    mask = F.lit((1 << SIZE_BITS) - 1)
    size = lambda nodes: F.aggregate(nodes, F.lit(0).cast("long"), lambda n, node: n + node.bitwiseAND(mask))
    shared = F.array_intersect(mine["nodes"], other["nodes"])
    return 2.0 * size(shared) / (size(mine["nodes"]) + size(other["nodes"]))
