"""Learn a tree of path templates for each host from partially labelled URLs.

The tree is built one level at a time. At each node:

- generated-looking segments are already wildcards: ``{n}`` for digits, ``{id}`` for hex ids;
- rare segments with many siblings are replaced by the wildcard ``*``;
- labelled siblings whose bad-URL rates do not differ significantly are merged into one branch,
  named ``{first..last}`` after the first and last of their names in sort order.

Merged branches share a subtree, so the next level is evaluated on their pooled counts. Levels where
a node does not branch are consumed in a single iteration, so depth alone adds no iterations.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    try_divide,
    when,
    xxhash64,
)

from streamledger.plans.folds import max_agg, min_agg, total
from streamledger.plans.joins import LookupTable, hash_salt, with_group_aggregates
from streamledger.plans.scratch import materialize

UUID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
HEX_ID = f"(?i)(?<![a-z0-9])(?:{UUID}|[0-9a-f]{{16,}}+)(?![a-z0-9])"
COUNT_COLUMNS = ("urls", "labelled", "bad")
NODE_KEYS = ["host", "template"]


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building the template tree.

    ``depth``: optional maximum tree depth; deeper segments match a trailing ``**``.
    ``min_fanout``, ``min_urls``: a segment becomes a wildcard if it has fewer than ``min_urls``
    URLs and its node has at least ``min_fanout`` such segments.
    ``min_labelled``: minimum labelled URLs for a branch to be compared with its siblings.
    ``max_z``: maximum z-score at which two bad-URL rates are considered similar.
    """

    depth: int | None = None
    min_fanout: int = 8
    min_urls: int = 5
    min_labelled: int = 3
    max_z: float = 1.96


def normalize_path(path: Column) -> Column:
    """Trim outer slashes, collapse repeated ones, and replace numbers and hex ids with wildcards."""
    cleaned = regexp_replace(btrim(path, lit("/")), "//+", "/")
    return regexp_replace(regexp_replace(cleaned, HEX_ID, "{id}"), "[0-9]+", "{n}")


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn path templates from rows of ``host, shape, label``.

    ``label`` is true for a bad URL, false for a good one, or null. Returns one row of
    ``(host, shape, template, urls, labelled, bad)`` per distinct host and shape, with the counts
    aggregated over the whole template.
    """
    segments = split("shape", "/")
    remaining, suffix = segments, lit("")
    if settings.depth is not None:
        remaining = F.slice(segments, 1, settings.depth)
        suffix = when(size(segments) > settings.depth, "/**").otherwise("")
    paths = materialize(
        urls.groupBy("host", "shape")
        .agg(
            count("*").alias("urls"),
            count("label").alias("labelled"),
            count_if("label").alias("bad"),
        )
        .withColumns({"template": lit(""), "rest": remaining})
    )
    finished = []
    while True:
        paths = _consume_common_prefix(paths, settings)
        finished.append(paths.filter(~_has_remaining_segments()))
        paths = paths.filter(_has_remaining_segments())
        if paths.isEmpty():
            break
        paths = _extend_templates(paths, settings)
    leaves = reduce(DataFrame.union, finished).withColumn(
        "template", concat("template", suffix)
    )
    return _with_totals(leaves, NODE_KEYS, "template").select(
        "host",
        "shape",
        "template",
        *(col(f"template_{name}").alias(name) for name in COUNT_COLUMNS),
    )


def _has_remaining_segments() -> Column:
    return get("rest", 0).isNotNull()


def _consume_common_prefix(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move the common prefix of each node's paths from ``rest`` to ``template``."""
    # On a hash collision, both nodes stop at the earlier branch point; the result is unaffected.
    keyed = paths.withColumn("node", xxhash64(*NODE_KEYS))
    needs_wildcard = (F.sum("urls") < settings.min_urls) & lit(settings.min_fanout <= 1)
    branch_points = materialize(
        keyed.select("node", "urls", posexplode("rest").alias("level", "segment"))
        .groupBy("node", "level")
        .agg(((F.min("segment") != F.max("segment")) | needs_wildcard).alias("forks"))
        .filter("forks")
        .groupBy("node")
        .agg(F.min("level").alias("agreed"))
    )
    prefix_length = coalesce("agreed", array_size("rest"))
    updates = {
        "template": concat_ws("/", "template", F.slice("rest", 1, prefix_length)),
        "rest": F.slice("rest", prefix_length + 1, array_size("rest")),
    }
    joined = LookupTable(branch_points, ["node"]).join(
        keyed, "left", hash_salt("shape")
    )
    return materialize(joined.withColumns(updates).select(paths.columns))


def _extend_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template with the branch that its next segment belongs to."""
    with_branch = paths.withColumn("branch", get("rest", 0))
    merged = _merge_similar_branches(
        materialize(_generalise_variable_segments(with_branch, settings)), settings
    )
    updates = {
        "template": concat("template", lit("/"), "branch"),
        "rest": F.slice("rest", 2, size("rest")),
    }
    return materialize(merged.withColumns(updates).select(paths.columns))


def _generalise_variable_segments(
    paths: DataFrame, settings: TreeSettings
) -> DataFrame:
    is_rare = col("branch_urls") < settings.min_urls
    # Weight each path by its fraction of the branch's URLs, so each rare branch is counted once.
    rare_count_agg = {
        "rare_branches": total(when(is_rare, col("urls") / col("branch_urls")))
    }
    branches = materialize(_with_totals(paths, [*NODE_KEYS, "branch"], "branch"))
    is_variable = is_rare & (F.round("rare_branches") >= settings.min_fanout)
    return (
        with_group_aggregates(branches, NODE_KEYS, rare_count_agg, hash_salt("shape"))
        .withColumn("branch", when(is_variable, "*").otherwise(col("branch")))
        .select(paths.columns)
    )


def _merge_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Pool siblings by majority label and merge those whose bad-URL rate is close to the pool's."""
    labelled = col("branch_labelled")
    bad = col("branch_bad")
    is_comparable = (labelled >= settings.min_labelled) & (col("branch") != "*")
    majority_label = (
        when(~is_comparable, "unknown")
        .when(2 * bad > labelled, "bad")
        .otherwise("good")
    )
    pool_keys = [*NODE_KEYS, "leaning"]
    branches = _with_totals(paths, [*NODE_KEYS, "branch"], "branch").withColumn(
        "leaning", majority_label
    )

    # Two-proportion z-test, squared and cross-multiplied to avoid division by zero.
    pool_labelled = col("pool_labelled").cast("double")
    pool_rate = try_divide("pool_bad", pool_labelled)
    variance = (
        pool_rate
        * (1 - pool_rate)
        * labelled
        * (1 - try_divide(labelled, pool_labelled))
    )
    is_similar = is_comparable & (
        (bad - pool_rate * labelled) ** 2 <= settings.max_z**2 * variance
    )
    tested = _with_totals(materialize(branches), pool_keys, "pool").withColumn(
        "similar", is_similar
    )

    similar_branch = when(col("similar"), col("branch"))
    name_range_aggs = {
        "first": min_agg(similar_branch),
        "last": max_agg(similar_branch),
    }
    merged_name = concat(lit("{"), "first", lit(".."), "last", lit("}"))
    should_merge = col("similar") & (col("first") != col("last"))
    return with_group_aggregates(
        materialize(tested), pool_keys, name_range_aggs, hash_salt("shape")
    ).withColumn("branch", when(should_merge, merged_name).otherwise(col("branch")))


def _with_totals(paths: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    totals = {f"{prefix}_{name}": total(col(name)) for name in COUNT_COLUMNS}
    return with_group_aggregates(paths, keys, totals, hash_salt("shape"))
