"""Order MinHash fingerprints, whose similarity correlates with the edit similarity of two texts.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). A k-mer is `k`
consecutive words. Each k-mer is hashed together with its occurrence index, so repetition affects the
result. A signature consists of the few (k-mer, index) pairs with the smallest hashes, *in text order*,
so two texts share a signature only if they contain those k-mers in the same order.

All signatures use a single hash function, whose top bits assign each pair to a signature's bin. A bin
with too few entries borrows from the following bins, wrapping around, so that order also matters in
short texts. Every step is a row-wise column expression, so no shuffle is required.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.corpus import WORD_PATTERN

_SIGNATURE_DIGITS = 8
_EMPTY_SIGNATURE = "-" * _SIGNATURE_DIGITS

# An entry is a long that packs a hash into the upper 32 bits and a text position into the lower 32 bits.
_POSITION_MASK = "4294967295L"


@dataclass(frozen=True)
class OrderMinHash:
    """Computes fingerprints of `2 ** signature_bits` signatures, each built from `tuple_size` k-mers of `k` words."""

    k: int = 5
    tuple_size: int = 2
    signature_bits: int = 6

    def with_fingerprint(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Add or replace `output_col` with the signatures of `text_col`, concatenated into one hex string.

        The fingerprint depends only on the words, so identical texts and duplicate rows get the same value.
        The leading k-mers of a text are shorter, so a single word is enough to produce a signature. Null text
        or text without words has only empty signatures, and long text is not truncated. All other columns
        pass through unchanged, including nulls, and empty input produces empty output.
        """
        words = F.regexp_extract_all(
            F.coalesce(F.col(text_col).cast("string"), F.lit("")),
            F.lit(WORD_PATTERN),
            0,
        )
        staged_df = df.select(F.struct("*").alias("row"), words.alias("value"))
        # Use a separate projection per step so that each array is computed once rather than per reference.
        for step_expr in (
            self._kmers(),
            self._ranked_occurrences(),
            self._least_entries(),
            self._signatures(),
        ):
            staged_df = staged_df.selectExpr("row", f"{step_expr} AS value")
        return staged_df.select(
            F.col("row").withField(f"`{output_col}`", F.col("value")).alias("row")
        ).select("row.*")

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the fraction of matching signatures, ignoring those empty on both sides, or 1 if all are empty."""
        left, right = (
            F.regexp_extract_all(side, F.lit(f".{{{_SIGNATURE_DIGITS}}}"), 0)
            for side in (left, right)
        )
        matches = F.array_compact(
            F.zip_with(
                left,
                right,
                lambda a, b: F.when((a != b) | (a != _EMPTY_SIGNATURE), a == b),
            )
        )
        return F.coalesce(
            F.try_divide(F.size(F.array_remove(matches, False)), F.size(matches)),
            F.lit(1.0),
        )

    def _kmers(self) -> str:
        """Return SQL that builds an entry for the k-mer ending at each word, sorted by hash and then position."""
        previous_words = ", ".join(
            f"get(value, place - {lag})" for lag in range(1, self.k)
        )
        return f"sort_array(transform(value, (word, place) -> shiftleft(xxhash64(word, {previous_words or 0}), 32) | place))"

    def _ranked_occurrences(self) -> str:
        """Return SQL that rehashes each k-mer with its occurrence index and sorts by the new hash."""

        def is_same_kmer(lag: str) -> str:
            return f"shiftrightunsigned(entry ^ get(value, at - ({lag})), 32) = 0"

        # Binary search for the start of the run of equal k-mers.
        candidate_lag = "found + shiftleft(1, bit)"
        occurrence_index = f"aggregate(sequence(int(log2(at)), 0), 1, (found, bit) -> IF({is_same_kmer(candidate_lag)}, {candidate_lag}, found))"
        occurrence_hash = f"xxhash64(shiftright(entry, 32), IF({is_same_kmer('1')}, {occurrence_index}, 0))"
        return f"sort_array(transform(value, (entry, at) -> shiftleft({occurrence_hash}, 32) | (entry & {_POSITION_MASK})))"

    def _least_entries(self) -> str:
        """Return SQL that keeps the `tuple_size` smallest entries in each signature's bin, along with their bin IDs."""
        shift = 64 - self.signature_bits
        is_among_smallest = f"NOT (shiftright(get(value, at - {self.tuple_size}), {shift}) <=> shiftright(entry, {shift}))"
        wrapped_entries = f"concat(least, slice(least, 1, least({self.tuple_size}, greatest(size(least), 1)) - 1))"
        bin_ids = f"transform(least, entry -> int(shiftright(entry, {shift})))"
        binned_entries = f"struct({wrapped_entries} AS entries, {bin_ids} AS numbers)"
        return f"transform(array(filter(value, (entry, at) -> {is_among_smallest})), least -> {binned_entries})[0]"

    def _signatures(self) -> str:
        """Return SQL that hashes each signature's entries in text order and concatenates the results as hex."""
        half_num_bins = 1 << self.signature_bits >> 1
        shift = 64 - self.signature_bits
        bin_start = "nullif(int(array_position(value.numbers, signature)), 0)"
        entries = f"slice(value.entries, {bin_start}, least({self.tuple_size}, size(value.numbers)))"
        sorted_entries = f"sort_array(transform({entries}, entry -> shiftleft(entry, 32) | shiftrightunsigned(entry, 32)))"
        signature_hash = f"aggregate({sorted_entries}, int(NULL), (so_far, entry) -> hash(so_far, entry & {_POSITION_MASK}))"
        signature_hex = f"coalesce(lpad(lower(hex({signature_hash} & {_POSITION_MASK})), {_SIGNATURE_DIGITS}, '0'), '{_EMPTY_SIGNATURE}')"
        return f"array_join(transform(sequence({-half_num_bins}, {half_num_bins - 1}), signature -> {signature_hex}), '')"
