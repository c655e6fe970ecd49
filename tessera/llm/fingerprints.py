"""Document fingerprints that tell which paragraphs two versions of a text do not share.

A text is known by the digests of its paragraphs: its lines, of which long ones
are cut at sentence ends.  A fingerprint is an invertible Bloom lookup table of
these digests.  Every digest is added to three of its cells, each of which keeps
a count, the exclusive or of its digests and that of their check values.
Subtracting two tables cell by cell leaves the digests that only one text has.
A cell with a single one of them shows it; taking that digest out of its other
two cells lays open further ones, until the table is empty.

A table can give back about as many digests as it has cells.  The fingerprint
itself is small and serves versions that hardly differ.  Where it fails, the
digests are dealt over sections of a few digests each, and each section is
retried with larger and larger tables.  So the work grows with the text's
length, however much was changed.

Everything here is a column expression and runs inside Spark's own operators.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A line with the line ends after it, or at least 80 characters of one up to the next sentence end.
PARAGRAPH = r"[^\n]{1,80}[^\n.!?]*[.!?]?\n*|\n+"
#: Cells for each of the three hashes: in a fingerprint, and in the tables that a section is tried with.
FINGERPRINT_WIDTH, SECTION_WIDTHS = 4, (3, 8, 24)
HASHES, SECTION_DIGESTS, ROUNDS = 3, 4, 6


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's paragraphs; a null text has none, like an empty one."""
    parts = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _entry(n: Column, key: Column, width: int) -> Column:
    """A digest with all that a table needs: its sign, its check value and its three cells."""
    places = [F.pmod(F.shiftrightunsigned(key, 20 * i), F.lit(width)) + i * width for i in range(HASHES)]
    return F.struct(n.alias("n"), key.alias("key"), F.xxhash64(key).alias("check"),
                    *[place.alias(f"at{i}") for i, place in enumerate(places)])


def _with_entries(cell: Column, i: Column, entries: Column) -> Column:
    """Cell number ``i`` after adding those of the entries that belong there."""
    here = F.filter(entries, lambda e: (e["at0"] == i) | (e["at1"] == i) | (e["at2"] == i))
    return F.aggregate(here, cell, lambda c, e: F.struct(
        (c["n"] + e["n"]).alias("n"), c["key"].bitwiseXOR(e["key"]).alias("key"),
        c["check"].bitwiseXOR(e["check"]).alias("check")))


def _table(entries: Column, width: int) -> Column:
    """The lookup table of entries; negative ones are subtracted."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    cells = F.sequence(F.lit(0), F.lit(HASHES * width - 1))
    return _let(entries, lambda own: F.transform(cells, lambda i: _with_entries(empty, i, own)))


def _difference(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"),
        a["check"].bitwiseXOR(b["check"]).alias("check")))


def _peeled(table: Column, width: int) -> Column:
    """The digests left in a difference of tables, each with its sign; null if some cannot be told apart."""
    def step(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        shown = F.array_distinct(F.transform(single, lambda c: _entry(-c["n"], c["key"], width)))
        return F.when(state["going"], _let(shown, lambda found: F.struct(
            F.transform(state["cells"], lambda c, i: _with_entries(c, i, found)).alias("cells"),
            F.concat(state["found"], F.transform(found, lambda e: _signed(-e["n"], e["key"]))).alias("found"),
            (F.size(found) > 0).alias("going")))).otherwise(state)

    start = F.struct(table.alias("cells"), F.array().cast("array<struct<n:int,key:bigint>>").alias("found"),
                     F.lit(True).alias("going"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda end: F.when(
        ~F.exists(end["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), end["found"]))


def _signed(n: Column, key: Column) -> Column:
    return F.struct(n.alias("n"), key.alias("key"))


def fingerprint(digests: Column) -> Column:
    """The small lookup table of a text's paragraph digests."""
    return _table(F.transform(digests, lambda d: _entry(F.lit(1), d, FINGERPRINT_WIDTH)), FINGERPRINT_WIDTH)


def as_text(cells: Column) -> Column:
    """A fingerprint in hexadecimal digits, 24 for each cell: its count and its digests."""
    return F.array_join(F.transform(cells, lambda c: F.concat(
        F.lpad(F.hex(c["n"]), 8, "0"), F.lpad(F.hex(c["key"]), 16, "0"))), "")


def _sections(digests: Column, side: Column) -> Column:
    """Deal signed digests over ``side * side`` sections by their bits, first roughly, then finely."""
    numbers = F.sequence(F.lit(0), side - 1)

    def part(own: Column, shift: int, i: Column) -> Column:
        return F.filter(own, lambda d: F.pmod(F.shiftrightunsigned(d["key"], shift), side) == i)
    return F.flatten(F.transform(numbers, lambda i: _let(
        part(digests, 10, i), lambda rough: F.transform(numbers, lambda j: part(rough, 32, j)))))


def changed_paragraphs(first: Column, second: Column, first_print: Column, second_print: Column) -> Column:
    """Digests that only one of two texts has: with ``n`` 1 those of the first, with -1 those of the second.

    Takes the paragraph digests and the fingerprint of each text.
    """
    def in_section(own: Column) -> Column:
        # Tables are linear: adding one text's digests and subtracting the other's gives the tables' difference.
        tries = [_peeled(_table(F.transform(own, lambda d: _entry(d["n"], d["key"], width)), width), width)
                 for width in SECTION_WIDTHS]
        alone = F.filter(own, lambda d: ~F.exists(own, lambda e: (e["key"] == d["key"]) & (e["n"] != d["n"])))
        return F.coalesce(*tries, alone)  # two digests may share all their cells even in the largest table

    both = F.concat(F.transform(first, lambda d: _signed(F.lit(1), d)),
                    F.transform(second, lambda d: _signed(F.lit(-1), d)))
    side = F.ceil(F.sqrt((F.size(first) + F.size(second) + 1) / F.lit(SECTION_DIGESTS))).cast("int")
    retried = _let(F.struct(both.alias("both"), side.alias("side")),
                   lambda v: F.flatten(F.transform(_sections(v["both"], v["side"]), in_section)))
    return F.coalesce(_peeled(_difference(first_print, second_print), FINGERPRINT_WIDTH), retried)


def likeness(first: Column, second: Column, changed: Column) -> Column:
    """Share of all paragraphs of two texts that both have, from 0 to 1; two texts without any are alike."""
    total = F.size(first) + F.size(second)
    return F.when(total == 0, 1.0).otherwise((total - F.size(changed)) / (total + F.size(changed)))
