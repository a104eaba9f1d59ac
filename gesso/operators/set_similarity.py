"""Exact set similarity matching that uses prefix filtering to avoid comparing all pairs in a block.

Both sides have the columns `id`, `block` and `members`, an array of distinct values. Sets match if they
are in the same block and have a Jaccard similarity of at least 3/4.

In a matching pair, at most a quarter of either set's members are missing from the other. With members
sorted rarest first, the first shared member must fall within a short prefix of both, so sets are bucketed
by those prefix members only. Oversized buckets are split recursively on the next shared member.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    collect_list,
    count_if,
    expr,
    least,
    lit,
    min_by,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gesso.operators.buckets import bucket_count, store_bucketed
from gesso.operators.joins import splittable, union_all
from gesso.sources.scratch import Scratch, materialize

MIN_SIMILARITY = 0.75

# A bucket with at most this many sets on one side is never worth splitting.
_SMALL_BUCKET_SETS = 24
# Bytes of stored sets per verification task; each set may appear in several pairs.
_VERIFIED_BYTES = 4 * 1024 * 1024


def match_similar_sets(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the `id`, one `match_id` and their exact `similarity` for every row that matches a candidate."""
    with Scratch(rows.sparkSession, "similar-sets") as scratch:
        num_tasks = max(
            bucket_count(side, _VERIFIED_BYTES) for side in (rows, candidates)
        )
        store_by_id = partial(
            store_bucketed, keys=["id"], count=num_tasks, scratch=scratch
        )
        deduplicated = store_by_id(
            candidates.groupBy("block", "members").agg(F.min("id").alias("id"))
        )
        verify = partial(
            _best_matches,
            rows=store_by_id(rows),
            candidates=deduplicated,
            scratch=scratch,
        )
        sets = union_all(
            [
                rows.withColumn("is_row", lit(True)),
                deduplicated.withColumn("is_row", lit(False)),
            ]
        )
        token_sets = store_bucketed(
            _sort_tokens_by_frequency(sets), ["is_row", "id"], num_tasks, scratch
        )
        prefixes, matches = _bucket_by_size(token_sets), []
        for overlap in count(1):
            entries = scratch.store(_extend_prefixes(prefixes, overlap))
            buckets, metrics = scratch.measure(
                _summarise_buckets(entries, overlap), crowded=count_if("is_crowded")
            )
            entries = entries.join(buckets, "bucket")

            # Checking the smallest candidate first resolves any number of near-duplicates. It is also the best
            # match for a row that shares only the bucket's members, so splitting the bucket loses no matches.
            matches.append(
                scratch.store(
                    verify(
                        entries.filter("is_row").selectExpr(
                            "id", "smallest AS match_id"
                        )
                    )
                )
            )
            probes = entries.filter("is_row").join(matches[-1], "id", "left_anti")
            index = entries.filter("NOT is_row")
            matches.append(
                scratch.store(
                    verify(
                        _find_candidate_pairs(
                            probes.filter("NOT is_crowded"), index, overlap
                        )
                    )
                )
            )
            if not metrics["crowded"]:
                return materialize(union_all(matches))
            entries_to_split = union_all(
                [probes.join(matches[-1], "id", "left_anti"), index]
            ).filter("is_crowded")
            prefixes = entries_to_split.select("is_row", "id", "bucket", "used").join(
                token_sets, ["is_row", "id"]
            )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's `size` and `tokens`: its hashed members found on both sides, rarest in the block first.

    `spare` is the number of those tokens a match may lack. Sets with too few tokens to match are dropped.
    """
    members = sets.selectExpr(
        "is_row", "id", "block", "size(members) AS size", "explode(members) AS member"
    )
    postings = members.select(
        "is_row", "id", "size", xxhash64("block", "member").alias("token")
    )
    counts = postings.groupBy("token").agg(
        expr("double(count_if(is_row)) * count_if(NOT is_row) AS pairs")
    )
    tokens = sort_array(collect_list(struct("pairs", "token")))["token"].alias("tokens")
    ordered = (
        postings.join(splittable(counts.filter("pairs > 0")), "token")
        .groupBy("is_row", "id", "size")
        .agg(tokens)
    )
    max_missing = F.size("tokens") - ceil(MIN_SIMILARITY * col("size")).cast("int")
    return ordered.withColumn("spare", max_missing).filter("spare >= 0")


def _bucket_by_size(token_sets: DataFrame) -> DataFrame:
    """Assign initial buckets by log2 of set size: one per candidate, and for a row, all that could hold a match."""
    lower, upper = (
        f"int(log2({size}))"
        for size in (f"size * {MIN_SIMILARITY}", f"size / {MIN_SIMILARITY}")
    )
    size_buckets = expr(
        f"explode(if(is_row, sequence({lower}, {upper}), array(int(log2(size)))))"
    )
    return token_sets.withColumn("bucket", size_buckets).withColumn("used", lit(0))


def _extend_prefixes(prefixes: DataFrame, overlap: int) -> DataFrame:
    """Extend each set's bucket key with every token that could be its nth shared member, for n = `overlap`.

    `used` is that token's 1-based position, and `left` is the number of tokens after it.
    """
    end = f"least(spare + {overlap}, size(tokens))"
    extended = prefixes.filter(f"used < {end}").withColumn(
        "used", expr(f"explode(sequence(used + 1, {end}))")
    )
    bucket = "xxhash64(bucket, tokens[used - 1]) AS bucket"
    return extended.selectExpr(
        "is_row", "id", "size", "spare", "used", "size(tokens) - used AS left", bucket
    )


def _summarise_buckets(entries: DataFrame, overlap: int) -> DataFrame:
    """Return the `smallest` candidate and an `is_crowded` flag for each bucket with sets from both sides.

    A bucket is flagged if a set in it needs more comparisons than it could have buckets after a split.
    """
    # Pack the size and a tie-breaking hash into one number, as structs force a sort-based aggregation.
    sort_key = when(
        ~col("is_row"), shiftleft(col("size").cast("bigint"), 32) + F.hash("id")
    )
    buckets = entries.groupBy("bucket").agg(
        min_by("id", sort_key).alias("smallest"),
        expr("least(count_if(is_row), count_if(NOT is_row)) AS partners"),
        F.max("spare").alias("spare"),
    )
    max_split_buckets = f"aggregate(sequence(1, {overlap + 1}), 1D, (ways, n) -> ways * (spare + n) / n)"
    is_crowded = f"partners > {_SMALL_BUCKET_SETS} AND partners > {max_split_buckets} AS is_crowded"
    return buckets.filter("partners > 0").selectExpr("bucket", "smallest", is_crowded)


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, overlap: int
) -> DataFrame:
    """Return the id pairs in each bucket that have enough tokens left to reach the similarity threshold."""
    unverified = index.filter("id <> smallest")
    candidates = unverified.selectExpr(
        "bucket", "id AS match_id", "size AS other", "left AS other_left"
    )
    bound = least("left", "other_left") + overlap
    pairs = splittable(probes).join(splittable(candidates), "bucket")
    return pairs.filter(
        bound >= MIN_SIMILARITY * (col("size") + col("other") - bound)
    ).select("id", "match_id")


def _best_matches(
    pairs: DataFrame, rows: DataFrame, candidates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute the Jaccard similarity of each distinct id pair and keep every row's best match.

    Both sides are bucketed by `id`, so the only sets shuffled are the candidates referenced by a pair.
    """
    pairs = scratch.store(pairs.distinct())
    candidate_sets = candidates.selectExpr(
        "id AS match_id", "block", "members AS others"
    )
    referenced_sets = candidate_sets.join(
        splittable(pairs.select("match_id").distinct()), "match_id"
    )
    enriched_pairs = pairs.join(
        splittable(referenced_sets), "match_id"
    ).withColumnRenamed("block", "other_block")
    # A plain equality on the blocks would become a second join key, which the rows aren't bucketed by.
    joined = rows.join(enriched_pairs, "id").filter(
        array_contains(array("block"), col("other_block"))
    )
    similarity = expr(
        "size(array_intersect(members, others)) / size(array_union(members, others))"
    )
    matches = joined.withColumn("similarity", similarity).filter(
        col("similarity") >= MIN_SIMILARITY
    )
    return (
        matches.groupBy("id")
        .agg(F.max(struct("similarity", "match_id")).alias("best"))
        .select("id", "best.*")
    )
