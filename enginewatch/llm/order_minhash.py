"""Document fingerprints by order MinHash.

The k-mers of a text (runs of ``k`` words, or of characters where a script
does not part words by spaces) are numbered by occurrence and hashed, so
repeats count.  The hash range is divided into bins; the two
smallest k-mers of each bin, kept in the order in which they stand in the
text, are hashed together.  Two fingerprints thus agree on a bin only if the
same k-mers come in the same order, which follows edit distance more closely
than plain MinHash does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enginewatch.llm.columns import bind, positions

#: The lower bits of a sort key hold a k-mer's position, the upper bits its hash.
POSITION_BITS = 26
POSITION = (1 << POSITION_BITS) - 1

#: 2 ** BIN_BITS bins.
BIN_BITS = 6

#: Characters of scripts that are written without spaces; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"

#: Characters beyond which a run without spaces counts by characters in any script.
LONG_RUN = 32


def _keyed(value: Column, position: Column) -> Column:
    return value.bitwiseAND(~POSITION).bitwiseOR(position.bitwiseAND(POSITION))


def _hash_bits(key: Column) -> Column:
    return F.shiftright(key, POSITION_BITS)


def _bin(key: Column) -> Column:
    return F.shiftright(key, 64 - BIN_BITS)


def _words(text: Column) -> Column:
    """What k-mers are made of: words, and single characters where there are no spaces."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)

    def is_long(word: Column) -> Column:
        return F.length(word) > LONG_RUN

    def cut(words: Column) -> Column:
        parts = F.transform(words, lambda w: F.when(is_long(w), F.split(w, "")).otherwise(F.array(w)))
        return F.when(F.exists(words, is_long), F.flatten(parts)).otherwise(words)

    return bind(F.array_remove(F.split(spaced, r"\s+"), ""), cut)


def _kmers(words: Column, k: int) -> Column:
    """A sort key for each run of ``k`` words; a shorter text is one run."""
    runs = positions(0, F.greatest(F.size(words) - (k - 1), F.least(F.size(words), F.lit(1))))
    return F.transform(runs, lambda i: _keyed(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i.cast("long")))


def _numbered(keys: Column) -> Column:
    """Give repeated k-mers hashes of their own by their occurrence number.
    ``keys`` are sorted, so repeats are neighbours in text order; a bisection
    finds the first of them."""
    def occurrence(key: Column, at: Column) -> Column:
        earlier = F.aggregate(
            F.array(*[F.lit(1 << b) for b in range(POSITION_BITS, -1, -1)]), F.lit(0),
            lambda low, step: F.when((low + step <= at) & (_hash_bits(F.get(keys, low + step - 1)) < _hash_bits(key)),
                                     low + step).otherwise(low))
        repeated = (at > 0) & (_hash_bits(F.get(keys, at - 1)) == _hash_bits(key))
        return F.when(repeated, at - earlier).otherwise(0)

    return F.transform(keys, lambda key, at: _keyed(F.xxhash64(_hash_bits(key), occurrence(key, at)), key))


def _sketch(keys: Column) -> Column:
    """A value per bin that holds k-mers: the bin and a hash of its two smallest."""
    def pair(at: Column) -> Column:
        first, second = F.get(keys, at), F.get(keys, at + 1)
        in_order = first.bitwiseAND(POSITION) < second.bitwiseAND(POSITION)
        both = F.when(in_order, F.xxhash64(_hash_bits(first), _hash_bits(second))).otherwise(
            F.xxhash64(_hash_bits(second), _hash_bits(first)))
        value = F.when(_bin(first) == _bin(second), both).otherwise(F.xxhash64(_hash_bits(first)))
        low = 32 - BIN_BITS
        return F.shiftleft(_bin(first).bitwiseAND((1 << BIN_BITS) - 1), low).bitwiseOR(value.bitwiseAND((1 << low) - 1))

    starts = F.filter(positions(0, F.size(keys)),
                      lambda at: (at == 0) | (_bin(F.get(keys, at - 1)) != _bin(F.get(keys, at))))
    return F.transform(starts, pair)


def fingerprint(text: Column, k: int = 2) -> Column:
    """The fingerprint of a whole text, an array of up to 64 numbers below 2^32.

    Equal texts have equal fingerprints; a null, empty or blank text has an
    empty one.
    """
    return bind(_words(F.coalesce(text, F.lit(""))), lambda w: bind(F.sort_array(_kmers(w, k)),
                                      lambda keys: bind(F.sort_array(_numbered(keys)), _sketch)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either fingerprint on which both agree; 1 for
    two empty fingerprints."""
    def bins(f: Column) -> Column:
        return F.transform(f, lambda v: F.shiftright(v, 32 - BIN_BITS))

    used = F.size(F.array_union(bins(a), bins(b)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(fingerprint: Column) -> Column:
    """Eight lower-case hex digits per number."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 8, "0")), ""))
