"""PII detection using rules, followed by bootstrapping from the contexts of known identifiers.

Each candidate mention links its value, the *instance*, to a few lexical *patterns* such as
"preceded by 'call me on'". Starting from seeds, the algorithm alternates between scoring patterns
by the instances they match and instances by their matching patterns (Agichtein and Gravano,
"Snowball", 2000). Values are hashed on extraction, so no intermediate table holds a raw identifier.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    isnull,
    lit,
    product,
    sha2,
    size,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from streamledger.llm.corpus import all_columns, sanitize_text
from streamledger.llm.personal_mentions import PLAIN, Mentions
from streamledger.llm.personal_rules import KINDS
from streamledger.llm.spans import Span, redact_spans
from streamledger.plans.joins import LookupTable, hash_salt, partition_id_salt
from streamledger.plans.scratch import materialize

# Pattern confidence = support / (support + weighted conflicts + weighted unknowns + smoothing).
# Conflicts are instances of another kind; unknowns are unlabelled instances.
CONFLICT_WEIGHT = 2.0
UNKNOWN_WEIGHT = 0.2
CONFIDENCE_SMOOTHING = 2.0
# A plain token is treated as a common word, like "the" in "call me on the phone", unless at least
# this fraction of its distinct contexts matches a trusted pattern.
MIN_TRUSTED_SHARE = 0.1


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int = 3,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each ``doc_id, text`` row, sorting spans by kind and start.

    Rule matches for ``email``, ``ip``, ``card`` and ``phone`` are always reported and act as seeds.
    ``seeds`` can supply additional ``kind, value`` identifiers, including custom kinds. Once an
    instance is discovered, every occurrence is reported with its confidence as the score. Any token
    can be discovered, including short or purely alphabetic ones, and seeds may be multi-token.

    Null or empty texts have no spans. Rows with null or duplicate ids are reported individually,
    and duplicate texts do not increase a pattern's support. Other columns are ignored. If two kinds
    are equally likely for an instance, the one that sorts last alphabetically is chosen.
    """
    mentions = Mentions(docs, seeds)
    seed_labels = mentions.rows.select("instance", "kind")
    if seeds is not None:
        valid_seeds = seeds.filter(col("value").isNotNull())
        seed_labels = seed_labels.union(valid_seeds.select(xxhash64("value"), "kind"))
    labels = bootstrap(mentions, seed_labels.dropna(), iterations, min_confidence)
    by_document = mentions.by_document
    mention_rows = mentions.rows
    discovered = (
        LookupTable(labels, ["instance"])
        .join(
            mention_rows.filter(col("kind").isNull()).drop("kind"),
            "inner",
            hash_salt("row"),
        )
        .groupBy("row")
        .agg(
            collect_list(_build_span(struct("*"), col("confidence"), False)).alias(
                "discovered"
            )
        )
    )
    rule_spans = transform(
        F.filter("mentions", lambda mention: mention.kind.isNotNull()),
        lambda mention: _build_span(mention, lit(1.0), True),
    )
    spans = concat(rule_spans, coalesce("discovered", array()))
    return by_document.join(discovered, "row", "left").select(
        "doc_id", _sort_by_kind_and_start(spans).alias("spans")
    )


def redact_personal_data(docs: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Replace each identifier in ``text`` with a placeholder such as ``[EMAIL]``, keeping all rows.

    Null texts and texts without identifiers are unchanged. The join key for spans is a hash of the
    text, so ids may be null or duplicated.
    """

    @udf("string", useArrow=True)
    def redact_text(text, spans):
        return text and redact_spans(
            text, (Span(s["kind"], s["start"], s["end"]) for s in spans)
        )

    keyed_docs = docs.select(
        sha2(sanitize_text(), 256).alias("doc_id"),
        struct(*all_columns(docs)).alias("row"),
    )
    detections = find_personal_data(keyed_docs.select("doc_id", "row.text"), seeds)
    spans = LookupTable(
        materialize(detections.filter(size("spans") > 0).distinct()), ["doc_id"]
    )
    # Send only the few texts with detected spans back to the Python workers.
    text = redact_text(
        when(col("spans").isNotNull(), sanitize_text("row.text")), "spans"
    )
    row = col("row").withField("text", coalesce(text, "row.text"))
    return (
        spans.join(keyed_docs, "left", partition_id_salt())
        .select(row.alias("row"))
        .select("row.*")
    )


def bootstrap(
    mentions: Mentions, seeds: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Expand ``instance, kind`` seeds into ``(instance, kind, confidence)`` labels.

    Labels propagate over the mentions' ``instance, pattern`` edges. To limit semantic drift, an
    instance keeps its first accepted kind. Stops early when an iteration adds no new instances.
    """
    labels = materialize(
        _select_most_likely_kind(seeds.withColumn("confidence", lit(1.0)))
    )
    for _ in range(iterations):
        labelled_edges, trusted_patterns = _find_trusted_patterns(
            mentions.edges, labels, min_confidence
        )
        if trusted_patterns.isEmpty():
            break
        # Newly matched tokens are all unlabelled, so they cannot make another pattern trusted.
        if mentions.add_fillers(trusted_patterns):
            labelled_edges, trusted_patterns = _find_trusted_patterns(
                mentions.edges, labels, min_confidence
            )
        unlabelled_edges = labelled_edges.filter(col("kind").isNull()).select(
            "instance", "pattern"
        )
        new_labels = materialize(
            _select_most_likely_kind(
                LookupTable(trusted_patterns, ["pattern"])
                .join(unlabelled_edges, "inner", hash_salt("instance"))
                .groupBy("instance", "kind")
                .agg(F.round(1 - product(1 - col("trust")), 6).alias("confidence"))
            )
        )
        if new_labels.isEmpty():
            break
        mentions.add_instances(new_labels)
        common_words = _find_common_words(mentions.rows, trusted_patterns)
        new_labels = materialize(new_labels.join(common_words, "instance", "left_anti"))
        if new_labels.isEmpty():
            break
        labels = labels.union(new_labels)
    return labels


def _find_trusted_patterns(
    edges: DataFrame, labels: DataFrame, min_confidence: float
) -> tuple[DataFrame, DataFrame]:
    """Return the edges joined to instance labels, and the patterns that meet ``min_confidence``."""
    labelled_edges = LookupTable(labels, ["instance"]).join(
        edges, "left", hash_salt("pattern")
    )
    return labelled_edges, materialize(
        _score_patterns(labelled_edges).filter(col("trust") >= min_confidence)
    )


def _find_common_words(mentions: DataFrame, trusted_patterns: DataFrame) -> DataFrame:
    contexts = mentions.filter(col("form") == PLAIN).select(
        "instance",
        xxhash64("patterns").alias("context"),
        explode("patterns").alias("pattern"),
    )
    return (
        LookupTable(trusted_patterns, ["pattern"])
        .join(contexts, "left", hash_salt("context"))
        .groupBy("instance", "context")
        .agg(F.max(col("trust").isNotNull().cast("int")).alias("trusted"))
        .groupBy("instance")
        .agg(avg("trusted").alias("share"))
        .filter(col("share") < MIN_TRUSTED_SHARE)
    )


def _score_patterns(labelled_edges: DataFrame) -> DataFrame:
    """Compute ``(pattern, kind, trust)`` confidence scores from edges joined to instance labels."""
    pattern_window = Window.partitionBy("pattern")
    support = col("support")
    conflict = F.sum(support).over(pattern_window) - support
    unknown = F.sum("unknown").over(pattern_window)
    confidence = support / (
        support
        + CONFLICT_WEIGHT * conflict
        + UNKNOWN_WEIGHT * unknown
        + CONFIDENCE_SMOOTHING
    )
    return (
        labelled_edges.groupBy("pattern", "kind")
        .agg(
            F.sum("confidence").alias("support"),
            count_if(isnull("kind")).alias("unknown"),
        )
        .select("pattern", "kind", F.round(confidence, 6).alias("trust"))
    )


def _select_most_likely_kind(labels: DataFrame) -> DataFrame:
    best = F.max(struct("confidence", "kind"))
    return labels.groupBy("instance").agg(
        best["kind"].alias("kind"), best["confidence"].alias("confidence")
    )


def _build_span(mention: Column, score: Column, by_rule: bool) -> Column:
    fields = [mention[name].alias(name) for name in Span._fields]
    return struct(*fields, score.alias("score"), lit(by_rule).alias("by_rule"))


def _sort_by_kind_and_start(spans: Column) -> Column:
    """Sort spans by kind (``KINDS`` order, then custom kinds by name) and start offset."""

    def with_sort_key(span: Column) -> Column:
        reverse_position = array_position(lit(list(reversed(KINDS))), span.kind)
        return struct((-reverse_position).alias("order"), span.alias("span"))

    return array_sort(transform(spans, with_sort_key))["span"]
