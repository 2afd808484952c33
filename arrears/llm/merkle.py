"""Document fingerprints: a Merkle tree over the paragraphs and sections of a text.

A paragraph is a line; long ones are cut into pieces at places that their own words choose, so that an inserted word
moves no cut but those next to it. Sections end where a piece's digest says so, for the same reason. A piece is
hashed, a section hashes its pieces' digests, and the root hashes the sections' digests. The fingerprint holds the
root and the shortened digests of sections and pieces: equal roots mean equal texts, and where roots differ,
the branches without an equal on the other side lead to the edit.

All functions are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A piece ends at the end of its line, or after 12 characters at the first space behind one of these letters; at 64 characters at the latest.
PIECE = r"[^\n]{12,63}?(?<=[aeilnorst]) |[^\n]{1,64}\n?|\n"
#: First hexadecimal digit of the digest of a piece that ends a section; one piece in 16 has it.
SECTION_END = "0"
#: Hexadecimal digits of the root and of the digests below it, as kept in the fingerprint.
ROOT_DIGITS, BRANCH_DIGITS = 32, 8


def pieces(text: Column) -> Column:
    """The whole text cut into lines, and long lines into pieces (``PIECE``); none for a null or empty text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0))


def fingerprint(text: Column) -> Column:
    """``root:section,piece,piece,...:section,piece,...`` in hexadecimal. Equal texts have equal fingerprints; null counts as empty."""
    digests = F.transform(pieces(text), F.md5)
    short = lambda d: F.substring(d, 1, BRANCH_DIGITS)

    def ends(d: Column) -> Column:
        numbered = F.transform(d, lambda x, i: F.when(x.startswith(SECTION_END) | (i == F.size(d) - 1), i + 1))
        return F.filter(numbered, lambda i: i.isNotNull())

    def section(own: Column) -> Column:
        return F.struct(F.md5(F.array_join(own, "")).alias("digest"), F.array_join(F.transform(own, short), ",").alias("pieces"))

    def cut(d: Column, at: Column) -> Column:
        start = lambda k: F.when(k == 0, 0).otherwise(F.get(at, k - 1))
        return F.transform(at, lambda end, k: section(F.slice(d, start(k) + 1, end - start(k))))

    # One-element transforms name the digests, ends and sections, so that each is worked out once.
    sections = F.transform(F.array(digests), lambda d: F.element_at(F.transform(F.array(ends(d)), lambda at: cut(d, at)), 1))
    tree = lambda s: F.concat_ws(":", F.md5(F.array_join(F.transform(s, lambda x: x["digest"]), "")), F.array_join(F.transform(s, lambda x: F.concat_ws(",", short(x["digest"]), x["pieces"])), ":"))
    return F.element_at(F.transform(sections, tree), 1)


def root(fingerprint: Column) -> Column:
    return F.substring(fingerprint, 1, ROOT_DIGITS)


def likeness(one: Column, other: Column) -> Column:
    """Share of their distinct pieces that two fingerprints have in common (twice the common ones over the sum).

    1 for equal texts; others stay below, even if they hold the same pieces in another order.
    """
    own = lambda f: F.array_distinct(F.regexp_extract_all(f, F.lit(",[0-9a-f]+"), F.lit(0)))
    pair = F.array(F.struct(own(one).alias("a"), own(other).alias("b")))
    share = lambda p: 2 * F.size(F.array_intersect(p["a"], p["b"])) / F.greatest(F.size(p["a"]) + F.size(p["b"]), F.lit(1))
    return F.when(one == other, 1.0).otherwise(F.least(F.element_at(F.transform(pair, share), 1), F.lit(0.999)))


def edited_pieces(one: Column, other: Column) -> Column:
    """Numbers (from 0) of the pieces of ``one`` that ``other`` lacks.

    Sections are compared first, wherever they stand, and pieces only in those without an equal. What was inserted into
    ``other`` is found the other way round.
    """
    sections = lambda f: F.split(F.substring(f, ROOT_DIGITS + 2, 1 << 30), ":")
    leaves = lambda section: F.slice(F.split(section, ","), F.lit(2), F.length(section) + 1)

    def lacking(own: Column, others: Column) -> Column:
        theirs = F.flatten(F.transform(F.array_except(others, own), leaves))
        open_ = lambda s: ~F.array_contains(others, s)
        flat = F.flatten(F.transform(own, lambda s: F.transform(leaves(s), lambda x: F.when(open_(s), x))))
        missing = lambda known: F.transform(flat, lambda x, i: F.when(x.isNotNull() & ~F.array_contains(known, x), i))
        return F.filter(F.element_at(F.transform(F.array(theirs), missing), 1), lambda i: i.isNotNull())

    pair = F.array(F.struct(sections(one).alias("a"), sections(other).alias("b")))
    found = F.element_at(F.transform(pair, lambda p: lacking(p["a"], p["b"])), 1)
    return F.when(root(one) == root(other), F.array().cast("array<int>")).otherwise(found)
