"""Document fingerprints by winnowing.

Every run of `GRAM` words is hashed, and of each `WINDOW` neighbouring hashes
the smallest is kept, the rightmost of equal ones, with its position. Two texts
that share a passage of `GRAM + WINDOW - 1` words therefore keep a hash of it
in common, wherever the passage stands, while most hashes are dropped.

Words are compared in lower case. Unbroken text counts as words of `LONGEST`
characters. A text with fewer words than a gram has one gram, all its words; one
without words has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents, named

GRAM = 3
WINDOW = 6
LONGEST = 24

# A kept hash and its position travel as one number: the hash in the upper 33 bits, then how far the
# position is from the last possible one. So the smallest number is the smallest hash, rightmost first.
_POSITION_BITS = 30
_LAST = (1 << _POSITION_BITS) - 1
_HASH_MASK = (1 << (63 - _POSITION_BITS)) - 1


def _grams(words: Column) -> Column:
    """The hash and place of every gram, packed into one number each."""
    hashed = F.transform(words, lambda word, i: F.shiftleft(
        F.xxhash64(word, *[F.get(words, i + k) for k in range(1, GRAM)]).bitwiseAND(F.lit(_HASH_MASK)),
        _POSITION_BITS) + (_LAST - i))
    return F.slice(hashed, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(1)))


def _smallest(packed: Column, covered: int) -> Column:
    """The different minima of all windows; `packed` holds those of `covered` neighbours each."""
    if covered == WINDOW:
        # What hangs over the end is no window, unless there is no other.
        return F.array_distinct(F.slice(packed, 1, F.greatest(F.size(packed) - (WINDOW - 1), F.lit(1))))
    # The smallest of two stretches that overlap or touch is the smallest of both together.
    reach = min(covered, WINDOW - covered)
    further = F.slice(packed, reach + 1, F.greatest(F.size(packed) - reach, F.lit(0)))
    return named(F.zip_with(packed, further, lambda a, b: F.least(a, b)), lambda both: _smallest(both, covered + reach))


def fingerprint(text: Column) -> Column:
    """A text's fingerprint (null: that of an empty text): an ascending list of positions with their
    hashes, for `hashes`, `positions`, `written` and `likeness` to read."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(rf"\S{{1,{LONGEST}}}"), F.lit(0))
    return named(words, lambda found: named(_grams(found), lambda packed: _smallest(packed, 1)))


def hashes(fingerprint: Column) -> Column:
    """The different hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """The fingerprint as a list of (position, hash); a position is the number of a gram's first word."""
    return F.transform(fingerprint, lambda x: F.struct(
        (_LAST - x.bitwiseAND(F.lit(_LAST))).alias("position"), F.shiftright(x, _POSITION_BITS).alias("hash")))


def written(fingerprint: Column) -> Column:
    """The fingerprint as text: `hash@position`, hashes in hexadecimal, joined by blanks."""
    return F.array_join(F.transform(positions(fingerprint), lambda x: F.concat(
        F.lower(F.hex(x["hash"])), F.lit("@"), x["position"].cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """The share of the different hashes of two fingerprints that both have, from 0 to 1; 1 for two
    empty ones."""
    def shared(sides: Column) -> Column:
        both, either = (F.size(f(sides["a"], sides["b"])) for f in (F.array_intersect, F.array_union))
        return F.when(either == 0, 1.0).otherwise(both / either)

    return named(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), shared)


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint, a list of (position, hash), of every document, row by row. Null texts count
    as empty, and rows that repeat an id or a text are treated like any other."""
    return documents(docs, "doc_id", "text").select("doc_id", positions(fingerprint(F.col("text"))).alias("fingerprint"))
