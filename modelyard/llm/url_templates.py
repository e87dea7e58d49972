"""Judging URLs by fixed rules and by a tree of each host's path templates, in SQL alone."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.corpus import settle, materialize_lookup
from modelyard.operators.lookup import SkewAwareLookup

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

_COUNT_CONDITIONS = {
    "uses": "true",
    "labelled": "int(label) IN (0, 1)",
    "bad": "int(label) = 1",
}
_PARENT_COUNTS = {"all_labelled": "labelled", "all_bad": "bad"}
_NODE_KEYS = ["host", "template"]
_BRANCH_KEYS = [*_NODE_KEYS, "segment"]
# Each level is a join, so the rows are stored after this many to keep the plan of a deep tree small.
_LEVELS_PER_STEP = 6


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, wherever the path starts with `path`."""

    verdict: str
    host: str
    path: str


def parse_urls(pages: DataFrame, *carried: str | Column) -> DataFrame:
    """The `carried` columns with the `host`, in lower case, and `path` of `url`. Both are empty without a `://`."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)", part)
        for part in (1, 2)
    )
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.select(*carried, lowered.alias("host"), path.alias("path"))


@dataclass(frozen=True)
class TemplateTree:
    """For each depth the `levels` say which branches keep their name. `templates` and `hosts` hold the `purity`."""

    levels: Sequence[SkewAwareLookup]
    templates: SkewAwareLookup
    hosts: SkewAwareLookup
    base_rate: float

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        min_pages: int = 5,
        z_limit: float = 3.0,
        smoothing: float = 10.0,
        max_depth: int | None = None,
    ) -> TemplateTree:
        """Learn from rows of `url` and `label`: 1 for an unwanted page, 0 for a wanted one, anything else unknown.

        Numbers and hexadecimal ids become placeholders. Then, from the root down, a branch is merged into its
        parent's wildcard if it has fewer than `min_pages` pages, or if its share of unwanted pages is within
        `z_limit` standard errors of its siblings'. The tree ends where no node has `min_pages` pages below it, as no
        deeper branch could keep its name, or at `max_depth` if one is given. All that lies below is one more wildcard.

        A template's purity is its share of unwanted pages after adding `smoothing` pages at the rate of the rest of
        its host, which is smoothed likewise towards the rate of all hosts.
        """
        counts = [
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNT_CONDITIONS.items()
        ]
        totals = [F.sum(name).alias(name) for name in _COUNT_CONDITIONS]
        paths = settle(
            _init_templates(parse_urls(pages, "label"))
            .groupBy("host", "template", "segments")
            .agg(*counts),
            "paths",
        )
        depth, _, labelled, bad = (
            value or 0
            for value in paths.agg(F.max(F.size("segments")), *totals).first()
        )
        base_rate = bad / (labelled + 1)

        levels = []
        for level in range(depth if max_depth is None else min(depth, max_depth)):
            below = paths.withColumn("segment", F.get("segments", level)).filter(
                "segment IS NOT NULL"
            )
            branches = settle(below.groupBy(*_BRANCH_KEYS).agg(*totals), "branches")
            families = materialize_lookup(
                branches.groupBy(*_NODE_KEYS).agg(*totals), _NODE_KEYS, "families"
            )
            if families.table.filter(F.col("uses") >= min_pages).isEmpty():
                break
            compared = families.attach(
                branches.filter(F.col("uses") >= min_pages), _PARENT_COUNTS
            )
            name = F.when(_is_significant_branch(z_limit), F.col("segment")).otherwise(
                WILDCARD
            )
            levels.append(
                materialize_lookup(
                    compared.select(*_BRANCH_KEYS, "uses", name.alias("name")),
                    _BRANCH_KEYS,
                    "level",
                )
            )
            paths = settle(_descend(paths, levels[-1], level), "paths")

        def smoothed(
            rate: Column | float, bad: str = "bad", labelled: str = "labelled"
        ) -> Column:
            return (
                (F.expr(bad) + smoothing * rate) / (F.expr(labelled) + smoothing)
            ).alias("purity")

        hosts = materialize_lookup(
            paths.groupBy("host").agg(*totals).select("*", smoothed(base_rate)),
            ["host"],
            "hosts",
        )
        leaves = hosts.attach(
            _finalize_templates(paths, len(levels)).groupBy(*_NODE_KEYS).agg(*totals),
            _PARENT_COUNTS,
        )
        elsewhere = smoothed(base_rate, "all_bad - bad", "all_labelled - labelled")
        templates = materialize_lookup(
            leaves.select(*_NODE_KEYS, *_COUNT_CONDITIONS, smoothed(elsewhere)),
            _NODE_KEYS,
            "templates",
        )
        return cls(levels, templates, hosts, base_rate)

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), max_purity: float = 0.7
    ) -> DataFrame:
        """Per `page_id`: `host`, `path`, `rule`, `verdict`, `template` and `purity`.

        The longest rule that fits decides, and the first among equals. Without one, `rule` is null and the page is
        blocked if its purity exceeds `max_purity`. A new template has its host's purity; a new host the base rate.
        A null `url` has an empty host and path. Every row is judged, also if it is repeated or has no id.
        """
        rows = _init_templates(parse_urls(pages, "page_id"))
        for level, branches in enumerate(self.levels):
            if level and level % _LEVELS_PER_STEP == 0:
                rows = settle(rows, "descended")
            rows = _descend(rows, branches, level)
        rows = self.templates.attach(
            _finalize_templates(rows, len(self.levels)), {"own": "purity"}
        )
        rows = self.hosts.attach(rows, {"inherited": "purity"})
        purity = F.coalesce("own", "inherited", F.lit(self.base_rate))
        rule = _match_longest_rule(rules)
        verdict = F.coalesce(
            rule["verdict"], F.when(purity > max_purity, BLOCK).otherwise(ALLOW)
        )
        results = {
            "rule": rule["name"],
            "verdict": verdict,
            "template": F.col("template"),
            "purity": purity,
        }
        return rows.select(
            "page_id",
            "host",
            "path",
            *(value.alias(name) for name, value in results.items()),
        )


def _init_templates(rows: DataFrame) -> DataFrame:
    shape = F.regexp_replace(
        F.regexp_replace("path", "[0-9A-Fa-f][0-9A-Fa-f-]{15,}", "{id}"),
        "[0-9]+",
        "{n}",
    )
    return rows.withColumns(
        {"segments": F.array_remove(F.split(shape, "/"), ""), "template": F.lit("")}
    )


def _descend(rows: DataFrame, branches: SkewAwareLookup, level: int) -> DataFrame:
    segment = F.get("segments", level)
    named = branches.attach(
        rows, {"name": "name"}, on=[F.col("host"), F.col("template"), segment]
    )
    step = F.when(segment.isNotNull(), F.coalesce("name", F.lit(WILDCARD)))
    return named.withColumn("template", F.concat_ws("/", "template", step)).drop("name")


def _finalize_templates(rows: DataFrame, depth: int) -> DataFrame:
    return rows.withColumn(
        "template",
        F.concat_ws("/", "template", F.when(F.size("segments") > depth, 2 * WILDCARD)),
    )


def _is_significant_branch(z_limit: float) -> Column:
    """A two-proportion z-test of a branch against the rest of its family; null if either has no labels."""
    own = F.col("labelled").cast("double")
    others = F.expr("all_labelled - labelled")
    pooled = F.try_divide("all_bad", "all_labelled")
    difference = F.try_divide("bad", own) - F.try_divide(
        F.expr("all_bad - bad"), others
    )
    variance = pooled * (1 - pooled) * F.try_divide("all_labelled", own * others)
    return difference * difference > z_limit**2 * variance


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def fitting(rule: UrlRule) -> Column:
        fits = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            fits,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(fitting, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )
