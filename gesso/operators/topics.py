"""Topic modelling for short documents, using a mixture of unigrams fitted by expectation maximisation (EM).

Each document is a short list of terms, so it is assumed to come from a single topic (Nigam et al., 2000).
The model is a table with one row per term that is joined to the documents, so the vocabulary may be of any
size, and every iteration trains on all rows. Documents are bucketed by id once; as long as the model can be
broadcast, an iteration shuffles only each task's partial term counts.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    desc,
    explode,
    expr,
    posexplode,
    size,
)

from gesso.operators.buckets import bucket_count, store_bucketed
from gesso.operators.ranking import top_per_group
from gesso.sources.scratch import Scratch, materialize

_LEADING_TERMS = 5
# Pseudocount added to every term in every topic, so that no document has zero probability.
_SMOOTHING = 0.01
# Training stops when the relative improvement in log-likelihood falls below this tolerance.
_TOLERANCE = 0.002
# A task holds one sum per document and topic, which takes far more space than the stored document.
_BUCKET_BYTES = 4 * 1024 * 1024
# A model with this many counts takes a few tens of megabytes.
_MAX_BROADCAST_COUNTS = 5_000_000
_ODDS_SUM_SQL = "aggregate(odds, 0D, (total, one) -> total + one)"


class _Model(NamedTuple):
    """A stored table of each `term`'s expected `counts` per topic, with normalising totals and topic priors."""

    table: DataFrame
    terms: int
    term_totals: list[float]
    row_shares: list[float]


def assign_topics(documents: DataFrame, row_id: str, num_topics: int) -> DataFrame:
    """Return each row's most likely `topic`, its probability as `weight` and its top terms as `topic_terms`.

    `terms` must be an array of distinct terms. The three columns are null only for rows with no terms.
    """
    with Scratch(documents.sparkSession, "topics") as scratch:
        documents = scratch.store(documents.select(col(row_id).alias("id"), "terms"))
        documents = store_bucketed(
            documents, ["id"], bucket_count(documents, _BUCKET_BYTES), scratch
        )
        corpus = documents.filter(size("terms") > 0)
        # Initialise by hashing each term to a topic and weighting each document towards the topics of its terms.
        has_topic_term = (
            f"exists(terms, term -> pmod(hash(term), {num_topics}) = topic)"
        )
        initial_odds = f"transform(sequence(0, {num_topics - 1}), topic -> 1e-3 + int({has_topic_term}))"
        initial_assignments = corpus.selectExpr(
            "terms", f"{initial_odds} AS odds", "0D AS highest"
        )
        model, _ = _maximisation_step(initial_assignments, num_topics, scratch)
        previous_loglik = -math.inf
        while True:
            model, loglik = _maximisation_step(
                _expectation_step(corpus, model).join(corpus, "id"), num_topics, scratch
            )
            if loglik - previous_loglik <= _TOLERANCE * -loglik:
                break
            previous_loglik = loglik

        best_topics = _expectation_step(corpus, model).selectExpr(
            "id",
            "int(array_position(odds, 1D)) - 1 AS topic",
            f"1 / {_ODDS_SUM_SQL} AS weight",
        )
        labelled = best_topics.join(broadcast(_build_topic_labels(model)), "topic")
        assigned = documents.join(labelled, "id", "left")
        return materialize(
            assigned.select(col("id").alias(row_id), "topic", "weight", "topic_terms")
        )


def _expectation_step(corpus: DataFrame, model: _Model) -> DataFrame:
    """Compute each document's `highest` log-probability over topics, and each topic's `odds` relative to it."""
    sums = ", ".join(
        f"sum(ln(counts[{n}] + {_SMOOTHING}D))" for n in range(len(model.term_totals))
    )
    table = (
        broadcast(model.table)
        if model.terms * len(model.term_totals) <= _MAX_BROADCAST_COUNTS
        else model.table
    )
    document_terms = corpus.select("id", explode("terms").alias("term")).join(
        table, "term"
    )
    summed = document_terms.groupBy("id").agg(
        expr(f"array({sums}) AS logs"), F.count("*").alias("length")
    )
    # Array literals, unlike scalar literals, keep Spark's generated code identical across iterations.
    priors = _log_array_sql(model.row_shares)
    totals = _log_array_sql(model.term_totals)
    scored = summed.selectExpr(
        "id",
        f"transform(logs, (log, n) -> log + {priors}[n] - length * {totals}[n]) AS scores",
    )
    return scored.selectExpr("id", "scores", "array_max(scores) AS highest").selectExpr(
        "id", "highest", "transform(scores, score -> exp(score - highest)) AS odds"
    )


def _log_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{math.log(value)}D' for value in values)})"


def _maximisation_step(
    corpus: DataFrame, num_topics: int, scratch: Scratch
) -> tuple[_Model, float]:
    """Re-estimate the model from the documents' `odds`, and return it with the previous model's log-likelihood."""
    scored = corpus.withColumn("total", expr(_ODDS_SUM_SQL)).selectExpr(
        "*", "highest + ln(total) AS fit"
    )
    # Append a null sentinel term to every document, so that its row accumulates the corpus-level totals.
    table = (
        scored.withColumn("term", explode(array_append("terms", None)))
        .groupBy("term")
        .agg(
            F.sum("fit").alias("fit"),
            expr(
                f"array({', '.join(f'sum(odds[{n}] / total)' for n in range(num_topics))}) AS counts"
            ),
        )
    )
    table, metrics = scratch.measure(
        table,
        terms=F.count("*"),
        fit=expr("coalesce(max(if(term IS NULL, fit, NULL)), 0D)"),
        lists=expr(
            f"coalesce(max(if(term IS NULL, counts, NULL)), array_repeat(0D, {num_topics}))"
        ),
        uses=expr(
            f"array({', '.join(f'coalesce(sum(counts[{n}]), 0D)' for n in range(num_topics))})"
        ),
    )
    smoothing_mass = _SMOOTHING * (metrics["terms"] + 1)
    term_totals = [
        total - doc_count + smoothing_mass
        for total, doc_count in zip(metrics["uses"], metrics["lists"])
    ]
    weights = [count + _SMOOTHING for count in metrics["lists"]]
    return (
        _Model(
            table,
            metrics["terms"],
            term_totals,
            [weight / sum(weights) for weight in weights],
        ),
        metrics["fit"],
    )


def _build_topic_labels(model: _Model) -> DataFrame:
    """Return one row per `topic`, with its most frequent terms as `topic_terms`."""
    term_counts = model.table.filter("term IS NOT NULL").select(
        "term", posexplode("counts").alias("topic", "count")
    )
    top_terms = top_per_group(
        term_counts, ["topic"], [desc("count"), "term"], _LEADING_TERMS
    )
    return top_terms.groupBy("topic").agg(
        expr("listagg(term, ', ') WITHIN GROUP (ORDER BY row_no) AS topic_terms")
    )
