"""Build a suffix array over many symbol sequences using prefix doubling on DataFrames.

Pass `k` assigns each suffix a rank (the `name` column) that orders it by its first `2 ** k` symbols. The next
pass ranks the pair of that rank and the one `2 ** k` positions ahead. A very frequent pair becomes a splitter
of that sort instead of a hot key, and a sequence is excluded from later passes once it is fully ranked.

The ranks from all passes also give the longest common prefix (LCP) of adjacent suffixes in the array. Each
interval of suffixes that share a prefix is a repeated substring, and its earliest suffix is the first occurrence.
"""

import json
from functools import reduce
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.ordered import long_array_literal, add_global_row_number
from rollbook.operators.partitioning import look_up, get_shuffle_partitions
from rollbook.workspace import Store

BLOCK_ENTRIES = 32_768

_MERGE_FAN_IN = 1024
_DIGIT_BITS = 4
_RANGES_PER_PARTITION = 8
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 8
_RANK_BITS = 32
_MATCH_COLUMNS = ("slot", "place", "matched", "source", "lcp")


def find_longest_previous_matches(
    symbols: DataFrame, store: Store, block_entries: int = BLOCK_ENTRIES
) -> DataFrame:
    """Return `(place, matched, source)`: the longest substring at each position that also starts at an earlier one.

    `symbols` has one row per symbol: a non-negative rank `name`, a unique position `place` that is consecutive
    within a sequence, the following symbol's `next_name` or -1, the sequence's `length`, and its exclusive
    `end` position. It should be cheap to scan repeatedly. Positions without a match are omitted.
    """
    passes = _rank_prefixes(symbols, store)
    suffixes = reduce(
        DataFrame.union,
        (ranked.filter(F.col("length") <= 1 << k) for k, ranked in enumerate(passes)),
    )
    suffixes = suffixes.selectExpr("place", "end - place AS remaining", "names")

    # Deduplicate identical suffixes into one array slot, represented by the earliest occurrence.
    distinct = suffixes.groupBy("names", "remaining").agg(F.min("place").alias("place"))
    suffix_array = add_global_row_number(distinct, ["names"], "slot", store)
    duplicates = look_up(
        suffixes, suffix_array.selectExpr("names", "place AS source"), ["names"]
    ).filter("source < place")

    entries = suffix_array.join(
        _compute_lcp(suffix_array, passes), "slot", "left"
    ).fillna({"lcp": 0})
    matches = _match_in_intervals(
        entries.select("slot", "place", "lcp"),
        suffix_array.count(),
        block_entries,
        store,
    )
    best_match = F.min(
        F.struct((-F.col("matched")).alias("shortfall"), "source")
    ).alias("best")
    longest = (
        matches.union(duplicates.select("place", "remaining", "source"))
        .groupBy("place")
        .agg(best_match)
    )
    return longest.selectExpr("place", "-best.shortfall AS matched", "best.source")


def _rank_prefixes(symbols: DataFrame, store: Store) -> list[DataFrame]:
    """Return one DataFrame per pass. `names` lists the ranks that covered more of a suffix, and is its sort key."""
    # Count symbols by the number of doubling passes their sequence needs.
    counts = dict(
        symbols.filter("length > 1")
        .groupBy(F.length(F.bin(F.col("length") - 1)))
        .count()
        .collect()
    )
    passes = [
        symbols.select(
            "place",
            "length",
            "end",
            "name",
            "next_name",
            F.array("name").alias("names"),
        )
    ]
    for k in range(max(counts, default=0)):
        span = 1 << k
        num_rows = sum(count for doublings, count in counts.items() if doublings > k)
        reranked = _rank_pairs(
            passes[k].filter(F.col("length") > span), num_rows
        ).selectExpr(
            "place",
            "length",
            "end",
            "pair AS name",
            f"lead(pair, {2 * span}, -1) OVER (PARTITION BY end ORDER BY place) AS next_name",
            f"IF(end - place > {span}, array_append(names, pair), names) AS names",
        )
        passes.append(store(reranked))
    return passes


def _rank_pairs(df: DataFrame, num_rows: int) -> DataFrame:
    """Add a `pair` column: a rank that preserves the equality and ordering of `(name, next_name)`.

    This is a sample sort. Splitters range-partition the pairs, and each range is ranked independently. A splitter
    is the last pair in its range and gets a fixed rank, so its rows can be salted across all tasks.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sort_key = F.array("name", "next_name")
    stride = (
        num_rows
        // (
            min(num_partitions * _RANGES_PER_PARTITION, _MAX_RANGES)
            * _SAMPLES_PER_RANGE
        )
        + 1
    )
    sample = (
        df.filter(F.xxhash64("place") % stride == 0)
        .select(sort_key)
        .toArrow()[0]
        .to_pylist()
    )
    splitter_values = [
        pair for pair, _ in groupby(sorted(sample)[::_SAMPLES_PER_RANGE])
    ]

    splitters = F.from_json(F.lit(json.dumps(splitter_values)), "ARRAY<ARRAY<BIGINT>>")
    steps = long_array_literal(
        [1 << bit for bit in reversed(range(len(splitter_values).bit_length()))]
    ).cast("ARRAY<INT>")
    range_id = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(splitters, acc + step - 1) < sort_key, acc + step
        ).otherwise(acc),
    )
    salt = F.when(
        F.get(splitters, "range") == sort_key,
        F.pmod("place", num_partitions * _RANGES_PER_PARTITION),
    )
    salted = df.withColumn("range", range_id).withColumn("salt", salt)
    rank = F.dense_rank().over(
        Window.partitionBy("range", "salt").orderBy("name", "next_name")
    )
    local_rank = F.when(F.isnull("salt"), rank).otherwise((1 << _RANK_BITS) - 1)
    return salted.withColumn(
        "pair", F.shiftleft(F.col("range").cast("long"), _RANK_BITS) + local_rank
    )


def _compute_lcp(suffix_array: DataFrame, passes: list[DataFrame]) -> DataFrame:
    """Return `(slot, lcp)` for suffixes that share their first symbol with the previous suffix.

    The LCP is computed most significant digit first. Each digit counts consecutive spans with equal ranks in one pass.
    """
    current = suffix_array.selectExpr(
        "slot", "names[0] AS head", "place AS a", "remaining AS a_remaining"
    )
    previous = suffix_array.selectExpr(
        "slot + 1 AS slot", "names[0] AS head", "place AS b", "remaining AS b_remaining"
    )
    pairs = current.join(previous, ["slot", "head"])
    pairs = pairs.selectExpr(
        "slot", "a", "b", "least(a_remaining, b_remaining) AS shorter", "0L AS lcp"
    )
    for k in reversed(range(0, len(passes) - 1, _DIGIT_BITS)):
        lookahead = _collect_lookahead_ranks(passes[k], 1 << k)
        for side in ("a", "b"):
            pairs = pairs.join(lookahead.toDF(side, f"{side}_ahead"), side, "left")
        num_equal = "array_position(array_append(zip_with(a_ahead, b_ahead, (x, y) -> x <=> y), false), false) - 1"
        pairs = pairs.withColumn(
            "step",
            F.expr(
                f"least(zeroifnull({num_equal}), (shorter - lcp) DIV {1 << k}) * {1 << k}"
            ),
        )
        pairs = pairs.selectExpr(
            "slot", "a + step AS a", "b + step AS b", "shorter", "lcp + step AS lcp"
        )
    return pairs.select("slot", "lcp")


def _collect_lookahead_ranks(ranked: DataFrame, span: int) -> DataFrame:
    """Return each position with the ranks of the consecutive spans starting there, enough for one LCP digit."""
    window = Window.partitionBy("end").orderBy("place")
    next_ranks = [
        F.lead("name", i * span).over(window) for i in range(1, (1 << _DIGIT_BITS) - 1)
    ]
    return ranked.select("place", F.array_compact(F.array("name", *next_ranks)))


def _match_in_intervals(
    entries: DataFrame, num_slots: int, block_size: int, store: Store
) -> DataFrame:
    """Traverse LCP intervals block by block, resolving those that cross a boundary in progressively larger blocks."""
    results = []
    while True:
        blocks = entries.withColumn("block", F.expr(f"slot DIV {block_size}")).groupBy(
            "block"
        )
        results.append(
            store(
                blocks.applyInArrow(
                    _walk_intervals, ", ".join(f"{c} BIGINT" for c in _MATCH_COLUMNS)
                )
            )
        )
        if block_size >= num_slots:
            break
        entries = results[-1].filter("lcp IS NOT NULL")
        block_size = block_size * min(block_size, _MERGE_FAN_IN)
    return (
        reduce(DataFrame.union, results)
        .filter("matched > 0")
        .select("place", "matched", "source")
    )


def _walk_intervals(block: pa.Table) -> pa.Table:
    """Match each suffix in a block to the earliest suffix of the deepest LCP interval that contains an earlier one.

    The earliest suffix of an interval that may extend beyond the block is carried over to the next
    round, with `lcp` set to its LCP with the previous carried suffix. All other suffixes get a null `lcp`.
    """
    block = block.sort_by("slot")
    positions = block["place"].to_pylist()
    lcps = block["lcp"].to_pylist()
    match_lengths = [0] * len(positions)
    sources = [None] * len(positions)

    # Stack of open intervals, each stored as (depth, earliest entry of each child seen so far).
    stack = [(0, [])]
    for entry, depth in enumerate([*lcps[1:], 0]):
        earliest = entry
        while stack[-1][0] > depth:
            closed_depth, children = stack.pop()
            earliest, *later = sorted([*children, earliest], key=positions.__getitem__)
            for child in later:
                match_lengths[child], sources[child] = closed_depth, positions[earliest]
        if stack[-1][0] < depth:
            stack.append((depth, []))
        stack[-1][1].append(earliest)

    sentinel = max(lcps) + 1
    left_boundary_lcps = accumulate(lcps, min)
    right_boundary_lcps = reversed(
        list(accumulate(reversed(lcps[1:]), min, initial=sentinel))
    )
    carried_lcps, min_lcp = [], sentinel
    for lcp, length, *boundary_lcps in zip(
        lcps, match_lengths, left_boundary_lcps, right_boundary_lcps
    ):
        min_lcp = min(min_lcp, lcp)
        carried_lcps.append(min_lcp if max(boundary_lcps) > length else None)
        if carried_lcps[-1] is not None:
            min_lcp = sentinel
    columns = (block["slot"], positions, match_lengths, sources, carried_lcps)
    return pa.table(
        columns, schema=pa.schema(dict.fromkeys(_MATCH_COLUMNS, pa.int64()))
    )
