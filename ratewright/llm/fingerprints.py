"""Document fingerprints by one-permutation MinHash, with built-in functions only.

Each shingle is hashed once. The top bits of the hash choose a bin, and a bin keeps its smallest hash (Li, Owen and
Zhang, 2012). An empty bin borrows from the first filled one on a random probe sequence of its own (Shrivastava,
2017). Only a few low bits of each bin are stored, and the chance agreements that this causes are taken out of the
estimate (Li and König, 2010).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    bit_count,
    coalesce,
    concat,
    conv,
    get,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from ratewright.errors import SettingsError
from ratewright.llm.columns import ngram_hashes, let, extract_lowercase_words

# A probe sequence begins with this many independent draws and goes on with a random order of all bins, so it ends.
_DRAWS = 8
_WORD_BITS = 64


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprints of `bins * bits` bits over shingles of `shingle_words` words. Compare only those of one setting."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bins < _WORD_BITS
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8)
        ):
            raise SettingsError(
                "bins must be a power of two from 64 on, and bits one of 1, 2, 4 and 8."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """The fingerprint of the whole text, in hexadecimal. ASCII case and the kind of white space do not matter.

        A text with too few words for a shingle is one shingle, so all null, empty and blank texts are alike.
        """
        minima = self._minima(
            ngram_hashes(extract_lowercase_words(text), self.shingle_words)
        )
        return let(let(minima, self._densified), self._packed)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """The estimated Jaccard similarity of the shingles behind two fingerprints, from 0 to 1; null if one is."""
        lowest_bits = sum(1 << shift for shift in range(0, 32, self.bits))

        def differing_bins(start: Column) -> Column:
            ours, theirs = (
                conv(substring(side, start, 8), 16, 10).cast("bigint")
                for side in (first, second)
            )
            return let(
                ours.bitwiseXOR(theirs),
                lambda bits: bit_count(self._folded(bits).bitwiseAND(lowest_bits)),
            )

        starts = sequence(lit(1), lit(self.bins * self.bits // 4), lit(8))
        differing = aggregate(
            starts, lit(0), lambda total, start: total + differing_bins(start)
        )
        estimate = 1 - differing / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: when(value < 0, 0.0).otherwise(value))

    def _folded(self, bits: Column) -> Column:
        """The lowest bit of each bin is set if any of its bits was."""
        folded = bits
        for shift in range(1, self.bits):
            folded = folded.bitwiseOR(shiftright(bits, shift))
        return folded

    def _minima(self, hashes: Column) -> Column:
        """The smallest hash of each bin, or null. The largest value of every bin is sorted in to mark its end."""
        shift = _WORD_BITS - (self.bins.bit_length() - 1)
        end = 2**shift - 1
        bin_numbers = sequence(
            lit(-self.bins // 2).cast("bigint"), lit(self.bins // 2 - 1)
        )
        ends = transform(bin_numbers, lambda number: shiftleft(number, shift) + end)

        def firsts(ordered: Column) -> Column:
            def opens_bin(value: Column, at: Column) -> Column:
                return (at == 0) | (
                    shiftright(get(ordered, at - 1).bitwiseXOR(value), shift) != 0
                )

            return transform(
                F.filter(ordered, opens_bin),
                lambda value: when(value.bitwiseAND(end) != end, value),
            )

        return let(sort_array(concat(hashes, ends)), firsts)

    def _densified(self, minima: Column) -> Column:
        def borrowed(empty: Column, filled: Column) -> Column:
            draws = [
                F.hash(empty, lit(draw)).bitwiseAND(self.bins - 1)
                for draw in range(_DRAWS)
            ]
            ranked = transform(
                filled,
                lambda other: xxhash64(empty, other).bitwiseAND(-self.bins) + other,
            )
            first_in_order = array_min(ranked).bitwiseAND(self.bins - 1).cast("int")
            return coalesce(*[get(minima, probe) for probe in (*draws, first_in_order)])

        def fill(filled: Column) -> Column:
            return transform(
                minima, lambda own, number: coalesce(own, borrowed(number, filled))
            )

        numbers = sequence(lit(0), lit(self.bins - 1))
        return let(
            F.filter(numbers, lambda number: get(minima, number).isNotNull()), fill
        )

    def _packed(self, values: Column) -> Column:
        """A value is hashed with its bin's number, so that bins with one lender agree by chance independently."""
        per_word = _WORD_BITS // self.bits

        def append(word: Column, number: Column) -> Column:
            low_bits = xxhash64(get(values, number), number).bitwiseAND(
                2**self.bits - 1
            )
            return shiftleft(word, self.bits).bitwiseOR(low_bits)

        def digits(first: Column) -> Column:
            word = aggregate(
                sequence(first, first + (per_word - 1)), lit(0).cast("bigint"), append
            )
            return lpad(F.hex(word), _WORD_BITS // 4, "0")

        firsts = sequence(lit(0), lit(self.bins - 1), lit(per_word))
        return lower(array_join(transform(firsts, digits), ""))


def with_fingerprint(
    documents: DataFrame, fingerprinter: Fingerprinter | None = None
) -> DataFrame:
    """Add each row's `fingerprint`. It depends on the text alone and needs no shuffle."""
    return documents.withColumn(
        "fingerprint", (fingerprinter or Fingerprinter()).fingerprint("text")
    )
