"""Exact nearest-neighbour search for names by Levenshtein distance, within groups.

Each name is split into disjoint chunks, and one edit changes at most one chunk. So of any `r + 1` chunks, a
candidate within `r` edits contains at least one unchanged, at nearly the same offset. Each name probes an
inverted index of candidate substrings with its rarest chunks. The search radius grows with each pass, capped
at the name's best distance so far. Once that distance is within the radius, the name is resolved and skips
later passes. A name too short for that many chunks looks up candidates by length instead.

The index has two rows per character, which only pays off for large groups. The candidates of a small group
are collected into a single `roster` array, and each pass compares them by brute force, up to the radius.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.partitioning import look_up, tiled_join
from rollbook.workspace import Store, materialize_as_table, scratch_tables

_SEARCH_RADII = (2, 6, 2**30)
_LONG_CHUNK, _SHORT_CHUNK = 5, 3
_LENGTH_BUCKET_WIDTH = 4
_MAX_BRUTE_FORCE_CANDIDATES = 128
_UNRESOLVED_CONDITION = "(best.distance > searched) IS TRUE"


class _CandidateIndex(NamedTuple):
    """Materialized candidate arrays of small groups (`rosters`), the `index` of large groups, and its key `counts`."""

    rosters: DataFrame
    index: DataFrame
    counts: DataFrame


def find_nearest_names(names: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each distinct `(group, name)`, find the nearest of the `(group, candidate, candidate_id)` rows.

    Returns those four columns, the `distance` and the number of pairs `compared`, for names that have
    no exact match. Ties are broken by the lowest id. A name in a group without candidates gets nulls.
    """
    with scratch_tables(names.sparkSession) as store:
        candidates = store(
            candidates.groupBy("group", "candidate").agg(
                F.min("candidate_id").alias("candidate_id")
            )
        )
        candidate_index = _build_candidate_index(candidates, store)
        unmatched = names.distinct().join(
            candidates.selectExpr("group", "candidate AS name"),
            ["group", "name"],
            "anti",
        )

        # Any candidate gives an upper bound on the distance. The shortest is the cheapest to compare.
        shortest = F.min_by(
            F.struct("candidate_id", "candidate"),
            F.struct(F.length("candidate"), "candidate_id"),
        )
        searches = look_up(
            unmatched,
            candidates.groupBy("group").agg(shortest.alias("first")),
            ["group"],
        ).selectExpr(
            "group",
            "name",
            "struct(levenshtein(name, first.candidate) AS distance, first.candidate_id, first.candidate) AS best",
            "0 AS searched",
            "1L AS compared",
        )
        resolved_dfs = []
        for radius in _SEARCH_RADII:
            searches = store(searches)
            if searches.filter(_UNRESOLVED_CONDITION).isEmpty():
                break
            resolved_dfs.append(searches.filter(f"NOT ({_UNRESOLVED_CONDITION})"))
            searches = _search_within_radius(
                searches.filter(_UNRESOLVED_CONDITION), candidate_index, radius, store
            )
        result_df = reduce(DataFrame.unionByName, resolved_dfs, searches)
        return materialize_as_table(
            result_df.select("group", "name", "best.*", "compared")
        )


def _build_candidate_index(candidates: DataFrame, store: Store) -> _CandidateIndex:
    large_groups = (
        candidates.groupBy("group")
        .count()
        .filter(F.col("count") > _MAX_BRUTE_FORCE_CANDIDATES)
        .select("group")
    )
    candidate_array = F.collect_list(F.struct("candidate_id", "candidate")).alias(
        "roster"
    )
    small_groups = store(
        look_up(candidates, large_groups, ["group"], "anti")
        .groupBy("group")
        .agg(candidate_array)
    )
    index = store(_index(look_up(candidates, large_groups, ["group"], "semi")))
    return _CandidateIndex(small_groups, index, store(index.groupBy("key").count()))


def _index(candidates: DataFrame) -> DataFrame:
    """Build the inverted index: a `key` for each candidate's length bucket and each substring, at offset `place`."""
    substring_keys = [
        f"""transform(sequence(0, greatest(length(candidate) - {size}, 0)),
                      place -> struct(xxhash64(group, substr(candidate, place + 1, {size})) AS key, place))"""
        for size in (_LONG_CHUNK, _SHORT_CHUNK)
    ]
    length_key = f"array(struct(xxhash64(group, length(candidate) DIV {_LENGTH_BUCKET_WIDTH}) AS key, 0 AS place))"
    return candidates.selectExpr(
        "group AS candidate_group",
        "candidate",
        "candidate_id",
        f"inline(concat({', '.join(substring_keys)}, {length_key}))",
    )


def _search_within_radius(
    searches: DataFrame, candidate_index: _CandidateIndex, radius: int, store: Store
) -> DataFrame:
    """Compare each name with the candidates that may be within `radius` edits, and update its best match."""
    pending = searches.selectExpr(
        "group",
        "name",
        "best.distance AS bound",
        f"least(best.distance, {radius}) AS radius",
    )
    # `levenshtein` returns -1 above the threshold; `pmod` maps that to a very large distance.
    distance_expr = (
        f"pmod(levenshtein(name, {{}}, {{}}), {_SEARCH_RADII[-1]}) AS distance".format
    )

    small_groups = candidate_index.rosters.hint("shuffle_hash")
    match_expr = f"struct({distance_expr('one.candidate', 'radius')}, one.candidate_id, one.candidate)"
    brute_force_matches = look_up(pending, small_groups, ["group"], "inner").selectExpr(
        "group",
        "name",
        f"array_min(transform(roster, one -> {match_expr}))",
        "0",
        "bigint(size(roster))",
    )

    probes = store(
        _build_probe_keys(
            look_up(pending, small_groups, ["group"], "anti"), candidate_index.counts
        )
    )
    index_hits = store(
        look_up(
            candidate_index.index,
            probes.select("key").distinct().hint("shuffle_hash"),
            ["key"],
            "semi",
        )
    )
    pair_filter = "group = candidate_group AND greatest(abs(start - place), abs(length(name) - length(candidate))) <= radius"
    pairs = tiled_join(probes, index_hits, "key").filter(pair_filter)
    pair_expr = (
        f"struct({distance_expr('candidate', 'bound')}, candidate_id, candidate)"
    )
    return (
        searches.union(brute_force_matches)
        .union(pairs.selectExpr("group", "name", pair_expr, "0", "1L"))
        .groupBy("group", "name")
        .agg(
            F.min("best").alias("best"),
            F.lit(radius).alias("searched"),
            F.sum("compared").alias("compared"),
        )
    )


def _build_probe_keys(pending: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Return the index keys to probe for each name, with the `start` offset of each within the name."""
    size_cases = " ".join(
        f"WHEN length(name) DIV {size} > radius THEN {size}"
        for size in (_LONG_CHUNK, _SHORT_CHUNK)
    )
    sized_df = pending.selectExpr("*", f"CASE {size_cases} END AS size")
    chunks = sized_df.filter("size IS NOT NULL").selectExpr(
        "*", "explode(sequence(0, length(name) - size, size)) AS start"
    )
    chunks = chunks.selectExpr(
        "*", "xxhash64(group, substr(name, start + 1, size)) AS key"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("group", "name").orderBy("count", "start")
    )
    ranked_chunks = look_up(
        chunks, key_counts.hint("shuffle_hash"), ["key"]
    ).withColumn("rarity", frequency_rank)
    chunk_probes = ranked_chunks.filter("rarity <= radius + 1 AND count > 0")

    buckets_expr = "sequence(greatest(length(name) - radius, 0) DIV {0}, (length(name) + radius) DIV {0})".format(
        _LENGTH_BUCKET_WIDTH
    )
    length_probes = sized_df.filter("size IS NULL").selectExpr(
        "*", f"explode({buckets_expr}) AS band"
    )
    length_probes = length_probes.selectExpr(
        *pending.columns, "xxhash64(group, band) AS key", "0 AS start"
    )
    return chunk_probes.select(length_probes.columns).union(length_probes)
