"""URL classification using explicit rules, falling back to a tree of path templates learned per host."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from gesso.operators.joins import salted_join, splittable
from gesso.sources.scratch import Scratch, materialize

_NODE_KEY = ["host", "template"]


class Rule(NamedTuple):
    """Allows or blocks the paths that start with `path`, on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    min_urls: segments with fewer URLs than this are treated as variables, such as slugs or user names.
    significance: the minimum z-score for a branch's bad-label rate to count as different from its siblings'.
    purity_bands: the number of bad-label rate bands. Significant siblings in the same band are merged.
    smoothing: the prior's weight, in labels. Templates use the host rate as prior, and hosts the global rate.
    block_from: the smoothed bad-label rate at or above which a template is blocked.
    levels: the maximum tree depth. The remainder of a longer path becomes its last segment.
    """

    min_urls: int = 5
    significance: float = 3.0
    purity_bands: int = 4
    smoothing: float = 4.0
    block_from: float = 0.6
    levels: int = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host after the first `://`, with A-Z lowercased, and the path without query or fragment.

    Both are empty if the URL is null or has no `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def path_shape(path: Column) -> Column:
    """Normalise a path by dropping empty segments and replacing long hex ids and numbers with placeholders."""
    segments = array_join(array_remove(split(path, "/"), ""), "/")
    return regexp_replace(
        regexp_replace(segments, "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign each row's `url` a `verdict` of allow or block. `is_bad` is its label, or null if unlabelled.

    The longest matching `rule` applies, with ties going to the first. If no rule matches, the URL is blocked
    when the `badness` of its path `template` is at least `settings.block_from`. Returns those four columns
    with `page_id`, `host` and `path`, one row per input row. Duplicate rows are each counted, ids may be
    null, and unparseable URLs are grouped under the empty host. Without any labels, only rules block.
    """
    host, path = host_and_path(col("url"))
    urls = pages.select(
        "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
    )
    urls = urls.withColumn("shape", path_shape(col("path")))
    templates = learn_templates(urls, settings)
    scored = salted_join(
        urls.drop("bad"), templates, ["host", "shape"], "left", row_id="page_id"
    )
    rule = _match_longest_rule(rules)
    template_verdict = when(col("badness") >= settings.block_from, "block").otherwise(
        "allow"
    )
    verdict = coalesce(rule["verdict"], template_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "badness",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name: string, verdict: string>"),
    )


def learn_templates(urls: DataFrame, settings: TreeSettings) -> DataFrame:
    """Learn a `template` and its smoothed `badness` for each `host` and `shape` from the `bad` labels.

    The trees of all hosts are built together, top-down, one level per iteration. They are represented as
    count tables throughout, so no task ever has to hold all of a host's data.
    """
    with Scratch(urls.sparkSession, "templates") as scratch:
        shapes = urls.groupBy("host", "shape").agg(
            count("*").alias("urls"),
            count("bad").alias("labelled"),
            count_if("bad").alias("bad"),
        )
        segments = array_remove(split("shape", "/", settings.levels), "")
        shapes, stats = scratch.measure(
            shapes.withColumns({"segments": segments, "template": lit("")}),
            depth=F.max(size("segments")),
            badness=try_divide(F.sum("bad"), F.sum("labelled")),
        )
        for level in range(stats["depth"] or 0):
            shapes = scratch.store(
                _extend_templates(
                    shapes.withColumn("segment", get("segments", level)), settings
                )
            )

        def smoothed(prior: Column) -> Column:
            return (col("bad") + settings.smoothing * prior) / (
                col("labelled") + settings.smoothing
            )

        hosts = _sum_url_counts(shapes, ["host"]).select(
            "host", smoothed(lit(stats["badness"] or 0.0)).alias("prior")
        )
        leaves = _sum_url_counts(shapes, _NODE_KEY).join(splittable(hosts), "host")
        leaves = leaves.select(*_NODE_KEY, smoothed(col("prior")).alias("badness"))
        return materialize(shapes.select("shape", *_NODE_KEY).join(leaves, _NODE_KEY))


def _sum_url_counts(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return shapes.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("urls", "labelled", "bad"))
    )


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each `template` with the branch of its next `segment`.

    Segments that are rare or not significantly different from their siblings map to `*`. The rest are merged
    by purity band into branches named after the first segment and the number of others, such as `tag|+2`.
    """
    active = shapes.filter("segment IS NOT NULL")
    parents = _sum_url_counts(active, _NODE_KEY).selectExpr(
        *_NODE_KEY, "labelled AS all_labelled", "bad AS all_bad"
    )
    children = _sum_url_counts(active, [*_NODE_KEY, "segment"]).filter(
        col("urls") >= settings.min_urls
    )
    band = least(
        floor(try_divide("bad", "labelled") * settings.purity_bands),
        lit(settings.purity_bands - 1),
    )
    significant = children.join(splittable(parents), _NODE_KEY).filter(
        _sibling_z_score() >= settings.significance
    )
    significant = significant.select(*_NODE_KEY, "segment", band.alias("band"))
    branch_name = concat_ws("|+", F.min("segment"), nullif(count("*") - 1, lit(0)))
    merged = significant.groupBy(*_NODE_KEY, "band").agg(branch_name.alias("branch"))
    branches = significant.join(splittable(merged), [*_NODE_KEY, "band"]).drop("band")
    suffix = when(col("segment").isNotNull(), coalesce("branch", lit("*")))
    joined = shapes.join(branches, [*_NODE_KEY, "segment"], "left")
    return joined.withColumn("template", concat_ws("/", "template", suffix)).drop(
        "segment", "branch"
    )


def _sibling_z_score() -> Column:
    """Return the two-proportion z-score between a child and its siblings, or null if it is undefined."""
    n_child = col("labelled").cast("double")
    n_rest = col("all_labelled") - col("labelled")
    pooled = try_divide("all_bad", "all_labelled")
    diff = try_divide("bad", n_child) - try_divide(col("all_bad") - col("bad"), n_rest)
    return try_divide(
        F.abs(diff),
        sqrt(pooled * (1 - pooled) * try_divide("all_labelled", n_child * n_rest)),
    )
