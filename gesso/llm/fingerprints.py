"""I-Match document fingerprints with randomised lexicons, with built-in functions only.

A text is reduced to its distinct terms of middling frequency (Chowdhury et al., 2002), so stop words,
typos, case and word order don't matter. Hashing them once for each of several random subsets of the
lexicon (Kołcz et al., 2004) lets part of a fingerprint survive an edit that does touch such a term.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    log,
    lower,
    posexplode_outer,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gesso.llm.columns import hex_digits, let, materialize_lookup, text_or_empty
from gesso.session import shuffles_freed_early

# How often the lexicon is halved for each subset. Large subsets notice small edits; small ones outlast large edits.
# A part outlasts a large edit only if it holds very few of the text's terms, and then only by chance. So texts
# of any length, up to tens of thousands of lexicon terms, get several subsets that are about that sparse.
HALVINGS = (0, *sorted(2 * [*range(1, 15)]), *sorted(2 * [*range(3, 15)]))


def _term_hashes() -> Column:
    """The distinct lower-cased runs of letters and digits in `text`, each as a 64-bit hash."""
    terms = array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), "")
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(20), max_idf: float = math.log(10_000)
) -> DataFrame:
    """The hash of each `term` whose inverse document frequency, ln(rows / rows with it), is in the band.

    All rows count, and a term in only one row never qualifies. The upper limit keeps the lexicon below
    exp(`max_idf`) times the distinct terms of an average document, however large the corpus is.
    """
    frequencies = (
        docs.select(explode(_term_hashes()).alias("term")).groupBy("term").count()
    )
    idf = log(lit(docs.count()) / col("count"))
    with shuffles_freed_early(docs.sparkSession):
        return materialize_lookup(
            frequencies.filter(
                (col("count") > 1) & idf.between(min_idf, max_idf)
            ).select("term")
        )


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    *,
    halvings: Sequence[int] = HALVINGS,
    min_terms: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Each document's `doc_id` and `fingerprint`: one hash per lexicon subset, joined by dashes.

    A part is the hash of the document's sorted distinct terms in that subset, or empty if there is none.
    A text with fewer than `min_terms` lexicon terms would match unrelated ones, so all its parts are
    taken over all its terms instead. Equal texts get equal fingerprints, and null counts as empty.
    Rows that are equal in id and text give one row; a null id is an id like any other.
    """
    terms = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        sort_array(_term_hashes()).alias("terms"),
    )
    terms = terms.withColumn("all_terms", xxhash64("terms"))
    identity = ["text_hash", "doc_id", "all_terms"]
    occurrences = terms.select(
        *identity, posexplode_outer("terms").alias("place", "term")
    )
    # A 32-bit code is enough within the lexicon and halves the shuffle. Each text keeps at least one row.
    coded = occurrences.join(lexicon.withColumn("code", F.hash("term")), "term", "left")
    kept = coded.filter("code IS NOT NULL OR coalesce(place, 0) = 0")
    codes = kept.groupBy(identity).agg(sort_array(collect_list("code")).alias("codes"))

    chance = random.Random(seed)
    masks = [
        sum(1 << bit for bit in chance.sample(range(31), count)) for count in halvings
    ]
    by_subset = [_subset_hash(col("codes"), mask) for mask in masks]
    by_all_terms = [
        hex_digits(xxhash64(lit(part), "all_terms"), 8) for part in range(len(masks))
    ]
    parts = when(size("codes") >= min_terms, array(by_subset)).otherwise(
        array(by_all_terms)
    )
    return codes.select("doc_id", array_join(parts, "-").alias("fingerprint"))


def _subset_hash(codes: Column, mask: int) -> Column:
    """Hash the terms of one subset: those whose code has none of the bits of `mask`."""
    members = F.filter(codes, lambda code: code.bitwiseAND(mask) == 0)
    return let(
        members,
        lambda found: when(size(found) > 0, hex_digits(xxhash64(found), 8)).otherwise(
            ""
        ),
    )


def likeness(fingerprint: Column, other: Column) -> Column:
    """The share of equal parts, from 0 to 1, among those that either fingerprint has."""
    compared = zip_with(
        split(fingerprint, "-"),
        split(other, "-"),
        lambda a, b: when((a != "") | (b != ""), a == b),
    )
    return let(
        array_compact(compared),
        lambda same: try_divide(size(array_remove(same, False)), size(same)),
    )
