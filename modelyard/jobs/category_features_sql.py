"""DuckDB reference queries for the categorical feature jobs."""

from modelyard.jobs.datasets_sql import (
    DISTINCT_REVIEWS,
    double_array,
    string_index_query,
    side,
    trains,
)

_MIXED_COLUMNS = ["review_id", "drug_name", "condition_name", "review", "review_date"]


def _index_or_unknown(name: str) -> str:
    return f"coalesce({name}s.number, (SELECT count(*) FROM {name}s))"


def _index_ctes(names: list[str], source: str) -> str:
    return ", ".join(f"{name}s AS {string_index_query(name, source)}" for name in names)


def _index_joins(names: list[str]) -> str:
    return " ".join(
        f"LEFT JOIN {name}s ON {name}::VARCHAR = {name}s.value" for name in names
    )


CATEGORY_INDICES = f"""
WITH training AS (SELECT * FROM drug_reviews WHERE {trains("review_id")}),
{_index_ctes(["drug_name", "condition_name"], "training")}
SELECT review_id, {side("review_id")}, {_index_or_unknown("drug_name")}::INTEGER AS drug_index,
       {_index_or_unknown("condition_name")}::INTEGER AS condition_index
FROM drug_reviews {_index_joins(["drug_name", "condition_name"])}
"""

MIXED_EXAMPLES = f"""
WITH {_index_ctes(_MIXED_COLUMNS, "drug_reviews")}
SELECT review_id, rating AS label, {double_array([*map(_index_or_unknown, _MIXED_COLUMNS), "useful_count"])} AS features
FROM drug_reviews {_index_joins(_MIXED_COLUMNS)} WHERE useful_count IS NOT NULL
"""

ONE_HOT_INDICES = f"""
WITH training AS (SELECT * FROM {DISTINCT_REVIEWS} WHERE {trains("review_id")}),
{_index_ctes(["drug_name", "condition_name"], "training")}
SELECT review_id, ((SELECT count(*) FROM condition_names) + (SELECT count(*) FROM drug_names))::INTEGER AS width,
       [
           slot::INTEGER
           FOR slot IN [condition_names.number, drug_names.number + (SELECT count(*) FROM condition_names)]
           IF slot IS NOT NULL
       ] AS ones
FROM {DISTINCT_REVIEWS} {_index_joins(["drug_name", "condition_name"])}
"""

PREDICTED_CONDITIONS = f"""
WITH conditions AS {string_index_query("condition_name", DISTINCT_REVIEWS)},
reviews AS (SELECT * FROM {DISTINCT_REVIEWS} JOIN conditions ON condition_name = value),
commonest AS (
    SELECT drug_name, number AS guess FROM reviews WHERE {trains("review_id")} GROUP BY drug_name, number
    QUALIFY row_number() OVER (PARTITION BY drug_name ORDER BY count(*) DESC, number) = 1
)
SELECT review_id, condition_name, conditions.number::INTEGER AS predicted_index, conditions.value AS predicted_condition
FROM reviews LEFT JOIN commonest USING (drug_name) JOIN conditions ON conditions.number = coalesce(guess, 0)
WHERE NOT {trains("review_id")}
"""

FORMULA_EXAMPLES = f"""
WITH reviews AS (SELECT * FROM {DISTINCT_REVIEWS} WHERE isfinite(rating) AND useful_count IS NOT NULL),
conditions AS (SELECT *, count(*) OVER () AS k FROM {string_index_query("condition_name", "reviews")}),
entries AS (
    SELECT *, [useful_count != 0, number < k - 1, useful_count != 0] AS filled
    FROM reviews JOIN conditions ON condition_name = value
)
SELECT review_id, rating AS label, (2 * k)::INTEGER AS width,
       list_where([0, 1 + number, k + number], filled)::INTEGER[] AS slots,
       list_where([useful_count, 1, useful_count], filled)::DOUBLE[] AS slot_values
FROM entries
"""
