"""Order MinHash fingerprints of texts, which tell near texts by edit distance.

MinHash compares texts as sets, so a text whose parts are moved about stays the same to it. Order MinHash
numbers the occurrences of each k-mer, here a run of ``KMER_WORDS`` words, so that repeats count; selects
k-mers by smallest hash; and hashes them in tuples in which they keep the order they have in the text.

All k-mers of a text are hashed and sorted, which numbers their occurrences. Each occurrence is then hashed with its
number. The top bits of that hash deal the occurrences out to cells, so that those of one k-mer spread over all cells,
and the smallest in each cell is selected. An empty cell takes over what was selected for the one before.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a k-mer; the last ones of a text are shorter.
KMER_WORDS = 2
#: Values in a fingerprint. Each is the hash of a pair of k-mers.
VALUES = 32
#: Bits for a word's place in its text.
PLACE_BITS = 30
_CELLS = 2 * VALUES
_CELL_BITS = _CELLS.bit_length() - 1


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _kmers(words: Column) -> Column:
    """All k-mers, sorted, so that occurrences of the same one follow each other in text order.

    Each is one number: the place in the low ``PLACE_BITS`` bits, for which no text is too long, and a hash above.
    """
    following = lambda i: [F.get(words, i + n) for n in range(1, KMER_WORDS)]
    packed = lambda w, i: F.shiftleft(F.shiftright(F.xxhash64(w, *following(i)), PLACE_BITS), PLACE_BITS) + i
    return F.sort_array(F.transform(words, packed))


def _occurrences(kmers: Column) -> Column:
    """The k-mers, packed and sorted as before, with hashes that differ between occurrences of the same one."""
    hashed = lambda kmer: F.shiftright(kmer, PLACE_BITS)
    is_first = lambda i: ~hashed(F.get(kmers, i)).eqNullSafe(hashed(F.get(kmers, i - 1)))
    firsts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), is_first)
    numbers = lambda f: F.flatten(F.transform(f, lambda i, n: F.sequence(F.lit(0), F.coalesce(F.get(f, n + 1), F.size(kmers)) - i - 1)))
    packed = lambda kmer, number: F.shiftleft(F.shiftright(F.xxhash64(hashed(kmer), number), PLACE_BITS), PLACE_BITS) + _place(kmer)
    return F.sort_array(F.zip_with(kmers, _let(firsts, numbers), packed))


def _place(packed: Column) -> Column:
    return packed.bitwiseAND((1 << PLACE_BITS) - 1)


def _cell(packed: Column) -> Column:
    """The cell of an occurrence, which grows with its hash."""
    return (F.shiftright(packed, 64 - _CELL_BITS) + VALUES).cast("int")


def _select(occurrences: Column) -> Column:
    """The selected occurrence of each cell, of sorted ones."""
    least = F.filter(occurrences, lambda o, i: ~_cell(o).eqNullSafe(_cell(F.get(occurrences, i - 1))))

    def filled(least: Column) -> Column:
        own = F.transform(least, lambda o, i: F.array_repeat(o, F.coalesce(_cell(F.get(least, i + 1)), F.lit(_CELLS)) - _cell(o)))
        return F.concat(F.array_repeat(F.element_at(least, -1), _cell(least[0])), F.flatten(own))

    return _let(least, filled)


def _pair(first: Column, second: Column) -> Column:
    ranks = [F.shiftright(o, PLACE_BITS) for o in (first, second)]
    return F.when(_place(first) <= _place(second), F.hash(*ranks)).otherwise(F.hash(*ranks[::-1]))


def fingerprint(text: Column) -> Column:
    """``VALUES`` numbers that stand for a text; equal texts have equal ones. Empty for a text without words or a null."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    pairs = lambda selected: F.zip_with(F.slice(selected, 1, VALUES), F.slice(selected, VALUES + 1, VALUES), _pair)
    select = lambda kmers: _let(_let(_occurrences(kmers), _select), pairs)
    made = lambda kmers: F.when(F.size(kmers) > 0, select(kmers)).otherwise(F.array().cast("array<int>"))
    return _let(words, lambda w: _let(_kmers(w), made))


def likeness(first: Column, second: Column) -> Column:
    """The share of equal values in two fingerprints, 0 to 1. Texts without words are alike among each other only."""
    equal = F.size(F.filter(F.zip_with(first, second, lambda a, b: a == b), lambda same: same))
    return F.when((F.size(first) == 0) & (F.size(second) == 0), 1.0).otherwise(equal / float(VALUES))
