"""Allow or block URLs using explicit rules, falling back to learned path templates."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    try_divide,
    when,
)

from streamledger.llm.corpus import all_columns
from streamledger.llm.url_templates import TreeSettings, learn_templates, normalize_path
from streamledger.plans.joins import LookupTable, partition_id_salt
from streamledger.plans.scratch import materialize

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    label: Column | None = None,
    smoothing: float = 4.0,
    prior: float = 0.1,
    max_purity: float = 0.8,
    tree: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row by its ``url``, adding or overwriting these columns:

    ``host, path``  ASCII-lowercased host, and path; both empty if the URL is null or lacks ``://``
    ``rule``        longest matching rule, or null; ties prefer the longer host, then ``block``
    ``template``    the URL's template in its host's tree
    ``purity``      fraction of the template's labelled URLs that are bad, smoothed towards
                    ``prior`` with a pseudo-count of ``smoothing``
    ``verdict``     the rule's verdict, if any; else ``block`` above ``max_purity``, else ``allow``

    ``label`` is true for a known bad page, false for a good one and null otherwise. An unlabelled
    page takes its label from the matching rule, if any. A template without labels has a purity of
    ``prior``. Duplicate rows are each counted and classified. Empty input returns no rows.
    Columns named ``_shape`` or ``_salt`` are dropped.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    url_parts = {"host": host, "path": regexp_extract(url, HOST_AND_PATH, 2)}
    rule = _match_longest_rule(rules)

    explicit_label = (lit(None) if label is None else label).cast("boolean")
    examples = pages.select(explicit_label.alias("label"), "url").withColumns(url_parts)
    templates = learn_templates(
        examples.select(
            "host",
            normalize_path(col("path")).alias("shape"),
            coalesce("label", rule["verdict"] == "block").alias("label"),
        ),
        tree,
    )
    purity = try_divide(col("bad") + smoothing * prior, col("labelled") + smoothing)
    purity_lookup = templates.select(
        "host", col("shape").alias("_shape"), "template", purity.alias("purity")
    )

    parsed = pages.drop(*RESULT_COLUMNS, "_shape", "_salt").withColumns(url_parts)
    template_verdict = when(col("purity") > max_purity, "block").otherwise("allow")
    return (
        LookupTable(materialize(purity_lookup), ["host", "_shape"])
        .join(
            parsed.withColumn("_shape", normalize_path(col("path"))),
            "left",
            partition_id_salt(),
        )
        .select(
            *all_columns(parsed),
            rule["name"].alias("rule"),
            coalesce(rule["verdict"], template_verdict).alias("verdict"),
            "template",
            "purity",
        )
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``."""
    dotted_host = concat(lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    )
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name:string, verdict:string>"))
