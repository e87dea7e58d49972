"""Remove boilerplate lines by template, using a fixed-depth parse tree (He et al., 2017) in pure Spark SQL.

The tree routes each line by its token count and then by its leading tokens. Within a leaf, fields that match other
lines are treated as constants and the rest become wildcards. This is based on corpus-wide counts, so unlike a
streaming log parser, the result does not depend on line order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.corpus import (
    DOC_KEY,
    key_columns,
    key_documents,
    let,
    settle,
    materialize_lookup,
    text_or_empty,
    split_on_whitespace,
)
from modelyard.operators.lookup import SkewAwareLookup

WILDCARD = "<*>"

# A field is constant if its support is at least this fraction of the support of the line's template.
_CONSTANT_SHARE = 0.75


@dataclass(frozen=True)
class LineTemplates:
    """Recurring line templates in a corpus, and the lines that match them.

    `templates` has one row per `template`, with its document count (`documents`) and line count (`uses`).
    """

    templates: DataFrame
    lines: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        leading_tokens: int = 2,
        similarity: float = 0.7,
        min_documents: int = 2,
    ) -> LineTemplates:
        """Find templates that occur in at least `min_documents` documents. Exact duplicates count as one document.

        `similarity` is the minimum fraction of a template's fields that must be constant. In lines containing a letter,
        all numbers are treated as equal. Text is split on line feeds, and blank lines have no template.
        """
        if min_documents < 2 or not 0 < similarity <= 1:
            raise ValueError(
                "min_documents must be at least 2, and the similarity above 0 and at most 1"
            )
        lines = _parse_lines(docs, leading_tokens)
        leaf_lookup = _build_recurring_lookup(lines, "leaf", min_documents)
        lines = settle(
            leaf_lookup.attach(lines, {"busy": "uses"})
            .filter("busy IS NOT NULL")
            .drop("busy"),
            "leaf-lines",
        )

        line_counts = settle(
            lines.groupBy("leaf", "line").agg(*_frequency_aggregates()), "line-forms"
        )
        line_templates = settle(
            _infer_templates(line_counts, similarity, min_documents), "templates"
        )
        template_lookup = SkewAwareLookup.measure(
            line_templates.drop("template"), ["line_id"], "uses"
        )
        lines = template_lookup.attach(
            lines, {"template_id": "template_id"}, on=[F.xxhash64("line")]
        )
        lines = settle(
            lines.filter("template_id IS NOT NULL").drop("leaf", "line"),
            "templated-lines",
        )

        first_text_hash = F.min(
            F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
        )["text_hash"].alias("first_text")
        recurring_lookup = _build_recurring_lookup(
            lines, "template_id", min_documents, first_text_hash
        )
        matched_lines = recurring_lookup.attach(
            lines, {"first_text": "first_text"}
        ).filter("first_text IS NOT NULL")
        distinct_templates = line_templates.select("template_id", "template").distinct()
        return cls(
            recurring_lookup.table.join(distinct_templates, "template_id").select(
                "template", "documents", "uses"
            ),
            matched_lines.selectExpr(
                *DOC_KEY, "line_no", "text_hash = first_text AS is_first"
            ),
        )

    def drop_from(self, docs: DataFrame, spare_first: bool = False) -> DataFrame:
        """Remove lines that match a recurring template from each document. Null text stays null.

        With `spare_first`, each template is kept in the document with the lowest `doc_id` that contains it, and in
        exact duplicates of that document, so no content is removed from the corpus entirely.
        """
        cleaned_row = F.col("row").withField("text", _text_without_dropped_lines())
        return (
            self._marked(docs, spare_first)
            .select(cleaned_row.alias("row"))
            .select("row.*")
        )

    def report(self, docs: DataFrame, spare_first: bool = False) -> DataFrame:
        """Return each document's `text` after `drop_from`, its original `n_lines` and zero-based `dropped_lines`."""
        return self._marked(docs.select("doc_id", "text"), spare_first).select(
            "row.doc_id",
            _text_without_dropped_lines().alias("text"),
            F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
            .cast("long")
            .alias("n_lines"),
            F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped_lines"),
        )

    def _marked(self, docs: DataFrame, spare_first: bool) -> DataFrame:
        lines = self.lines.filter("NOT is_first") if spare_first else self.lines
        dropped_lines = lines.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_set("line_no")).alias("dropped")
        )
        return key_documents(docs).join(
            settle(dropped_lines, "dropped-lines").hint("merge"), DOC_KEY, "left"
        )


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its document key, `line_no`, `leaf` and normalised `line`."""
    keyed_docs = docs.select(
        "doc_id", *key_columns(), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = keyed_docs.select(
        "doc_id", *DOC_KEY, F.posexplode("lines").alias("line_no", "raw")
    ).filter(F.col("raw").rlike(r"\S"))
    raw = F.col("raw")
    masked = F.when(
        raw.rlike("[0-9]") & raw.rlike(r"\p{L}"), F.regexp_replace(raw, "[0-9]+", "0")
    ).otherwise(raw)
    # Most lines need no digit masking or whitespace normalisation, so they are routed without being fully tokenised.
    needs_normalising = raw.rlike(r"[0-9\x09-\x0D]") | raw.contains("  ")
    lines = lines.withColumn(
        "line",
        F.when(
            needs_normalising, F.array_join(split_on_whitespace(masked), " ")
        ).otherwise(F.trim(raw)),
    )
    token_count = (
        1 + F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    )
    prefix = F.split(F.substring_index("line", " ", leading_tokens), " ")
    masked_prefix = F.transform(
        prefix, lambda token: F.when(token.rlike("[0-9]"), WILDCARD).otherwise(token)
    )
    return lines.select(
        "doc_id",
        *DOC_KEY,
        "line_no",
        F.xxhash64(token_count, masked_prefix).alias("leaf"),
        "line",
    )


def _frequency_aggregates() -> list[Column]:
    return [
        F.count_distinct("text_hash").alias("documents"),
        F.count("*").alias("uses"),
    ]


def _build_recurring_lookup(
    lines: DataFrame, key: str, min_documents: int, *extra_aggs: Column
) -> SkewAwareLookup:
    counts = lines.groupBy(key).agg(*_frequency_aggregates(), *extra_aggs)
    return materialize_lookup(
        counts.filter(F.col("documents") >= min_documents), [key], "recurring"
    )


def _infer_templates(
    line_counts: DataFrame, similarity: float, min_documents: int
) -> DataFrame:
    """Return the `template` for each distinct line that has one, keyed by line hash.

    A field's support is the total document count of the leaf's lines with the same token at that position. A template's
    support is the minimum over the line's top fields by support, where `similarity` is the fraction of fields required.
    """
    keyed_lines = line_counts.withColumn("line_id", F.xxhash64("line"))
    tokens = keyed_lines.select(
        "*", F.posexplode(F.split("line", " ")).alias("place", "token")
    ).drop("line")
    tokens = tokens.withColumn("cell", F.xxhash64("leaf", "place", "token"))
    field_counts = (
        tokens.groupBy("cell")
        .agg(F.sum("documents").alias("support"))
        .filter(F.col("support") >= min_documents)
    )
    # With both join sides materialised, Spark can split skewed partitions caused by very common fields.
    frequent_tokens = tokens.join(
        settle(field_counts, "field-counts").hint("merge"), "cell"
    )
    fields = frequent_tokens.groupBy("line_id").agg(
        F.expr("sort_array(collect_list(struct(place, support))) AS fields")
    )
    lines = keyed_lines.join(fields, "line_id").withColumn(
        "tokens", F.split("line", " ")
    )
    min_constants = F.ceil(
        F.size("tokens") * F.lit(similarity).cast("decimal(7, 6)")
    ).cast("int")

    def mask_variables(is_constant: Column) -> Column:
        return F.transform(
            "tokens",
            lambda token, i: F.when(F.get(is_constant, i), token).otherwise(WILDCARD),
        )

    def build_template(support: Column) -> Column:
        constant_positions = F.filter(
            "fields", lambda field: field["support"] >= _CONSTANT_SHARE * support
        )["place"]
        return F.when(
            support.isNotNull(),
            F.array(
                F.array_join(
                    let(let(constant_positions, _positions_to_mask), mask_variables),
                    " ",
                )
            ),
        )

    template = F.explode(
        let(
            F.get(F.sort_array("fields.support", asc=False), min_constants - 1),
            build_template,
        )
    )
    return lines.select("line_id", "uses", template.alias("template")).withColumn(
        "template_id", F.xxhash64("template")
    )


def _positions_to_mask(places: Column) -> Column:
    """Convert sorted positions to a boolean mask for constant-time lookups. The mask ends at the last position."""
    gaps = F.transform(
        places, lambda pos, i: pos - F.coalesce(F.get(places, i - 1), F.lit(-1)) - 1
    )
    return F.flatten(
        F.transform(
            gaps,
            lambda gap: F.concat(
                F.array_repeat(F.lit(False), gap), F.array(F.lit(True))
            ),
        )
    )


def _text_without_dropped_lines() -> Column:
    """Return `row.text` without the lines listed in `dropped`."""

    def filter_lines(is_dropped: Column) -> Column:
        return F.filter(
            F.split("row.text", "\n"),
            lambda _, line_no: ~F.get(is_dropped, line_no).eqNullSafe(True),
        )

    cleaned_text = F.array_join(
        let(_positions_to_mask(F.col("dropped")), filter_lines), "\n"
    )
    return F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(cleaned_text)
