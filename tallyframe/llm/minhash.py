"""Document fingerprints: one-permutation MinHash with optimal densification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
WORDS = r"[^\p{L}\p{N}]+"
#: Scripts written without blanks between words; each character counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*)"


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside its array functions."""
    return F.transform(F.array(value), body)[0]


def _least_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin that has one. The first bits of a hash name its bin."""
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    return _let(F.sort_array(hashes), lambda s: F.filter(s, lambda h, k: (k == 0) | (bin_of(h) != bin_of(F.get(s, k - 1)))))


def signature(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """A text's fingerprint: one byte for each of 128 bins; empty without words.

    Every shingle of lower-cased words is hashed once and falls into one bin. A
    bin without a shingle takes its value from a bin that has one, chosen by a
    hash of the two bins' numbers: alike texts choose alike, and no filled bin
    is favoured. The low eight bits of each bin's smallest hash are kept. A
    text of fewer words is one shingle. In scripts without blanks every
    character is a word.
    """
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $1 ")).otherwise(text)
    words = F.filter(F.split(F.lower(spaced), WORDS), lambda w: w != "")
    last = lambda w: F.greatest(F.size(w) - shingle_words, F.lit(0))
    shingles = lambda w: F.transform(F.sequence(F.lit(0), last(w)), lambda k: F.xxhash64(*[F.get(w, k + j) for j in range(shingle_words)]))
    hashes = _let(F.transform(words, lambda w: F.xxhash64(w)), shingles)
    number = lambda h: F.shiftrightunsigned(h, 64 - BIN_BITS)
    low = lambda h: h.bitwiseAND(F.lit((1 << STORED_BITS) - 1))

    def fill(filled: Column) -> Column:
        own = F.transform(filled, lambda h: F.shiftleft(number(h), STORED_BITS) + low(h))
        empty = F.array_except(F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long")), F.transform(filled, number))
        donor = lambda k: F.array_min(F.transform(filled, lambda h: F.shiftleft(F.hash(k, number(h)).cast("long"), STORED_BITS) + low(h)))
        taken = F.transform(empty, lambda k: F.shiftleft(k, STORED_BITS) + low(donor(k)))
        return F.transform(F.sort_array(F.concat(own, taken)), lambda v: F.lpad(F.hex(low(v)), 2, "0"))

    packed = F.unhex(F.array_join(_let(_least_per_bin(hashes), fill), ""))
    return F.when(text.rlike(r"[\p{L}\p{N}]"), packed).otherwise(F.unhex(F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, from their fingerprints, 0 to 1.

    Values of different shingles agree by chance once in 256 bins, which the
    estimate takes off. Two texts without words are alike; one is unlike any
    other text.
    """
    chance = 2.0**-STORED_BITS
    same = F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda k: F.substring(a, k, F.lit(1)) == F.substring(b, k, F.lit(1)))
    estimate = F.greatest((F.size(same) / BINS - chance) / (1 - chance), F.lit(0.0))
    return F.when(a == b, 1.0).when((F.length(a) == 0) | (F.length(b) == 0), 0.0).otherwise(estimate)


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """The input rows with their text's fingerprint in the binary column ``name``, which is replaced if it exists.

    Null texts count as empty, whose fingerprint is empty. Equal texts have
    equal fingerprints.
    """
    return docs.withColumn(name, signature(F.coalesce(F.col(text_col), F.lit("")), shingle_words))
