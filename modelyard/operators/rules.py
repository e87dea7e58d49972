"""Association rule mining over document terms, and term suggestions based on the mined rules.

Frequent itemsets are extended by one item per iteration, least frequent item first. An item that occurs in every
basket containing an itemset (a perfect extension) is never added, since it changes neither the supporting baskets nor
the rules. An itemset with `n` perfect extensions, counted in the `free` column, represents `2 ** n` itemsets. This
avoids enumerating every subset of a heavily duplicated basket.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.lookup import SkewAwareLookup
from modelyard.operators.ordering import number_rows
from modelyard.operators.terms import TermCounts
from modelyard.runtime.frames import union_by_name
from modelyard.runtime.scratch import ScratchTable, store

# Sentinel item added to every basket. It sorts before all other items and is the root of the search.
_ROOT = -1


def suggest_terms(
    term_counts: TermCounts, min_support: float, min_confidence: float
) -> DataFrame:
    """Mine association rules from the documents' term sets and apply them to the same documents.

    A rule applies to a document that contains its whole antecedent but not its consequent. The result has one row per
    document and suggested term, with the `rule_count` and maximum `confidence` of the rules suggesting that term.
    A count that overflows bigint raises an error.
    """
    doc_terms_df = store(
        term_counts.listed().select(term_counts.document, term_counts.term).distinct(),
        "listed",
    )
    min_count = math.ceil(
        Fraction(str(min_support))
        * doc_terms_df.select(term_counts.document).distinct().count()
    )
    frequent_df = (
        doc_terms_df.groupBy(term_counts.term)
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= min_count)
    )
    (ranks,) = number_rows(
        frequent_df.withColumn("all", F.lit(0)),
        [F.col("uses"), F.col(term_counts.term)],
        "all",
        1,
        "uses",
    )
    items_df = ranks.rows(doc_terms_df.sparkSession).withColumn(
        "item", F.col("number").cast("int")
    )

    encoded_df = SkewAwareLookup.measure(items_df, [term_counts.term], "uses").attach(
        doc_terms_df, {"item": "item"}
    )
    baskets_df = encoded_df.groupBy(term_counts.document).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    baskets_df = store(
        baskets_df.withColumn("basket", F.unhex(F.md5(F.col("items").cast("string")))),
        "baskets",
    )
    unique_baskets_df = baskets_df.groupBy("basket", "items").agg(
        F.count("*").alias("weight")
    )

    overflow_error = F.raise_error(
        F.lit("more rules lead to one term than a bigint can count")
    )
    suggestions_df = (
        _match_association_rules(unique_baskets_df, min_count, min_confidence)
        .groupBy("basket", "weight", "item")
        .agg(
            F.coalesce(F.sum("rules").try_cast("bigint"), overflow_error).alias(
                "rule_count"
            ),
            F.max("confidence").alias("confidence"),
        )
    )
    decoded_df = SkewAwareLookup.measure(items_df, ["item"], "uses").attach(
        suggestions_df, {term_counts.term: term_counts.term}
    )
    suggestions_agg = F.collect_list(
        F.struct(term_counts.term, "rule_count", "confidence")
    ).alias("suggestions")
    basket_lookup = SkewAwareLookup.build(
        decoded_df.groupBy("basket", "weight").agg(suggestions_agg),
        ["basket"],
        "weight",
    )
    return basket_lookup.attach(baskets_df, {"suggestions": "suggestions"}).select(
        term_counts.document, F.inline("suggestions")
    )


def _match_association_rules(
    baskets_df: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Return rule matches: a basket, a consequent `item` it lacks, a count of `rules` and their `confidence`."""
    # Each row pairs an itemset (`path`) with a basket that contains it, and lists the basket's remaining candidates.
    initial_exprs = [
        f"array_prepend(items, {_ROOT}) AS items",
        f"array({_ROOT}) AS path",
        "0 AS free",
    ]
    frontier = ScratchTable(baskets_df.selectExpr("basket", "weight", *initial_exprs))
    match_dfs = []
    while True:
        item_counts = frontier.rows.select(
            "path", "weight", F.explode("items").alias("item")
        ).groupBy("path", "item")
        item_counts = item_counts.agg(
            F.sum("weight").alias("held"), F.count("*").alias("uses")
        ).filter(F.col("held") >= min_count)
        agg_exprs = [
            "collect_list(struct(item, held)) AS frequent",
            "max(held) AS support",
            "max(uses) AS uses",
        ]
        itemset_lookup = SkewAwareLookup.build(
            item_counts.groupBy("path").agg(*map(F.expr, agg_exprs)), ["path"], "uses"
        )

        is_after_last_item = "element_at(path, -1) <"
        joined_df = itemset_lookup.attach(
            frontier.rows, {"frequent": "frequent", "support": "support"}
        ).withColumn(
            "free",
            F.expr(
                f"free + size(filter(frequent, own -> own.held = support AND {is_after_last_item} own.item))"
            ),
        )
        is_consequent = f"own.held / support >= {min_confidence}D AND NOT array_contains(items, own.item)"
        num_antecedents = "CAST(shiftleft(1L, least(free, 62)) AS decimal(28)) * if(free > 62, 4, 1) - int(size(path) = 1)"
        matches_df = joined_df.selectExpr(
            "*", f"inline(filter(frequent, own -> {is_consequent}))"
        ).selectExpr(
            "basket",
            "weight",
            "item",
            f"{num_antecedents} AS rules",
            "held / support AS confidence",
        )
        match_dfs.append(store(matches_df.filter("rules > 0"), "rules"))

        candidate_items = F.expr(
            "array_intersect(items, filter(frequent, own -> own.held < support).item)"
        )
        next_item = F.explode(
            F.expr(f"filter(items, item -> {is_after_last_item} item)")
        )
        extended_df = joined_df.withColumn("items", candidate_items).withColumn(
            "added", next_item
        )
        prev_frontier = frontier
        frontier = ScratchTable(
            extended_df.selectExpr(
                "basket", "weight", "items", "array_append(path, added) AS path", "free"
            )
        )
        prev_frontier.free()
        if frontier.rows.isEmpty():
            return union_by_name(match_dfs)
