"""Document fingerprints as Merkle trees over sections, paragraphs and short pieces.

Blank lines part sections, line ends part paragraphs, and paragraphs are cut into pieces. A piece
is hashed with SHA-256, a paragraph over its pieces' hashes, a section over its paragraphs', and the
root over the sections'. Equal roots mean equal texts. Where roots differ, differing branches say
which section and paragraph was edited, and the leaves that two trees share say how alike they are,
even within one long paragraph.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = "\n\n"
PARAGRAPH = "\n"
# Characters of a piece. Pieces are counted from their paragraph's start.
PIECE = 32


def _over(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ","), 256)


def _paragraph(text: Column) -> Column:
    """A paragraph's hash, and its leaves: a short number for each piece's hash."""
    cut = F.filter(F.split(text, rf"(?s)(?<=\G.{{{PIECE}}})"), lambda piece: piece != "")
    # The pieces are hashed in an array of one, so that their hashes are made once and read twice.
    hashed = F.array(F.transform(cut, lambda piece: F.sha2(piece, 256)))
    return F.transform(hashed, lambda pieces: F.struct(
        _over(pieces).alias("hash"), F.transform(pieces, lambda piece: F.xxhash64(piece)).alias("leaves")))[0]


def section_tree(text: Column) -> Column:
    """The tree's branches: sections with ``hash`` and ``paragraphs``, and these with ``hash`` and ``leaves``.

    A null text counts as empty: one section with one empty paragraph."""
    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION),
                           lambda section: F.transform(F.split(section, PARAGRAPH), _paragraph))
    return F.transform(sections, lambda paragraphs: F.struct(
        _over(paragraphs["hash"]).alias("hash"), paragraphs.alias("paragraphs")))


def root(tree: Column) -> Column:
    """The fingerprint: 64 hexadecimal digits over the sections' hashes."""
    return _over(tree["hash"])


def leaves(tree: Column) -> Column:
    """The distinct leaves of a tree, to compare it with others."""
    return F.array_distinct(F.flatten(F.flatten(F.transform(tree, lambda section: section["paragraphs"]["leaves"]))))


def likeness(left: Column, right: Column) -> Column:
    """The share of leaves that two trees have in common, from 0 to 1; 1 if neither has any."""
    both = F.size(left) + F.size(right)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / both)


def edited_branches(left: Column, right: Column) -> Column:
    """Where two trees differ: ``section`` and ``paragraph`` numbers from 0, by comparing branches in place.

    Sections with equal hashes are not looked into. A part that only one tree has counts as differing."""
    def numbers(count: Column) -> Column:
        return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))

    def paragraphs(section: Column) -> Column:
        mine, theirs = F.get(left, section)["paragraphs"]["hash"], F.get(right, section)["paragraphs"]["hash"]
        most = F.greatest(F.coalesce(F.size(mine), F.lit(0)), F.coalesce(F.size(theirs), F.lit(0)))
        changed = F.filter(numbers(most), lambda i: ~F.get(mine, i).eqNullSafe(F.get(theirs, i)))
        return F.transform(changed, lambda i: F.struct(section.alias("section"), i.alias("paragraph")))

    sections = numbers(F.greatest(F.size(left), F.size(right)))
    differing = F.filter(sections, lambda s: ~F.get(left, s)["hash"].eqNullSafe(F.get(right, s)["hash"]))
    return F.flatten(F.transform(differing, paragraphs))
