"""Quality rules as a short-circuit cascade, in SQL expressions alone.

A document meets a rule only if it passed all earlier ones. The rules are ordered by what they reject per unit of
time on a sample, which changes the work but never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.corpus import (
    deterministic_uniform,
    let,
    text_or_empty,
    split_on_whitespace,
)

# Takes a text that is never null and says whether to reject it.
QualityRule = Callable[[Column], Column]

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
_NGRAM_SIZE = 8


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[#*$%&|<>]"))


def duplicate_line_count(text: Column) -> Column:
    """The lines with a word that equal an earlier line."""
    return let(
        _non_blank_lines(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def repeated_word_count(words: Column) -> Column:
    """How many of `words` lie in a run of eight that occurs twice or more. Runs are compared by 64-bit hashes."""

    def doubled(runs: Column, length: int) -> Column:
        def paired(own: Column) -> Column:
            return F.zip_with(
                own,
                F.slice(own, length + 1, F.size(own)),
                lambda head, tail: F.xxhash64(head, tail),
            )

        return let(runs, paired)

    def twice(ordered: Column) -> Column:
        def hash_at(index: Column) -> Column:
            return F.get(ordered, index)["hash"]

        return F.filter(
            ordered,
            lambda run, at: (run["hash"] == hash_at(at - 1))
            | (run["hash"] == hash_at(at + 1)),
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda start, at: F.least(
                F.lit(_NGRAM_SIZE), F.get(starts, at + 1) - start
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(runs: Column) -> Column:
        ordered = F.sort_array(
            F.transform(
                runs, lambda run, at: F.struct(run.alias("hash"), at.alias("start"))
            )
        )
        repeats = F.size(F.array_distinct(runs)) < F.size(runs)
        return F.when(
            repeats, let(F.sort_array(let(ordered, twice)["start"]), covered)
        ).otherwise(0)

    windows = F.slice(
        doubled(doubled(doubled(words, 1), 2), 4), 1, F.size(words) - _NGRAM_SIZE + 1
    )
    return F.when(F.size(words) > _NGRAM_SIZE, let(windows, count)).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`."""

    def of(words: Column) -> Column:
        figures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": symbol_count(text),
            "n_dup_lines": duplicate_line_count(text),
            "n_repeat_words": repeated_word_count(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in figures.items())
        )

    return let(split_on_whitespace(text), of)


def make_pattern_ratio_rule(pattern: str, share: float) -> QualityRule:
    """The rule that rejects a text of which matches of `pattern` make up more than `share`."""
    return lambda text: F.length(F.regexp_replace(text, pattern, "")) < (
        1 - share
    ) * F.length(text)


def _has_too_few_words(text: Column) -> Column:
    return ~text.rlike(rf"\A\s*+(?:\S++\s*+){{{MIN_WORDS}}}")


def _has_excessive_repetition(text: Column) -> Column:
    def too_many(words: Column) -> Column:
        return 100 * repeated_word_count(words).cast(
            "long"
        ) > MAX_REPEATED_PERCENT * F.size(words).cast("long")

    return let(split_on_whitespace(text), too_many)


def _has_excessive_duplicate_lines(text: Column) -> Column:
    def size(lines: Column) -> Column:
        return F.octet_length(F.array_join(lines, ""))

    return let(
        _non_blank_lines(text),
        lambda lines: size(F.array_distinct(lines)) < 0.7 * size(lines),
    )


# The verdicts of the word rules also follow from the `measures`.
WORD_RULES: Mapping[str, QualityRule] = {
    "too_few_words": _has_too_few_words,
    "repeats_itself": _has_excessive_repetition,
}
CONTENT_RULES: Mapping[str, QualityRule] = {
    "duplicate_lines": _has_excessive_duplicate_lines,
    "symbols": make_pattern_ratio_rule("[#*$%&|<>]+", 0.04),
    "shouting": make_pattern_ratio_rule(r"\p{Lu}\p{Lu}+", 0.3),
    "few_letters": make_pattern_ratio_rule(r"[\x21-\x40\x5B-\x60\x7B-\x7E]+", 0.4),
}
RULES = {**WORD_RULES, **CONTENT_RULES}


@dataclass(frozen=True)
class RuleProfile:
    """A rule, the share of sampled documents that it was the first to reject, and its nanoseconds per document."""

    name: str
    rejects: QualityRule
    selectivity: float
    cost: float


@dataclass(frozen=True)
class QualityFilterCascade:
    steps: Sequence[RuleProfile]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Mapping[str, QualityRule] = RULES,
        sample_size: int = 1000,
    ) -> QualityFilterCascade:
        """Time every rule on about `sample_size` documents, drawn by a hash of their id, and order the rules."""
        if not rules:
            raise ValueError("a cascade needs at least one rule")
        sample = docs.filter(
            deterministic_uniform("doc_id") < sample_size / max(docs.count(), 1)
        )
        trials = sample.select(
            F.array(*(_profile_rule(rule) for rule in rules.values())).alias("trials")
        )
        nanoseconds = F.array(
            *(F.sum(F.col("trials")[slot]["time"]) for slot in range(len(rules)))
        )
        outcomes = (
            trials.groupBy("trials.rejects").agg(F.count("*"), nanoseconds).collect()
        )
        size = max(sum(count for _, count, _ in outcomes), 1)
        costs = [
            max(sum(times[slot] for _, _, times in outcomes) / size, 1.0)
            for slot in range(len(rules))
        ]
        return cls.ordered(
            rules,
            {tuple(verdicts): count / size for verdicts, count, _ in outcomes},
            costs,
        )

    @classmethod
    def ordered(
        cls,
        rules: Mapping[str, QualityRule],
        shares: Mapping[tuple, float],
        costs: Sequence[float],
    ) -> QualityFilterCascade:
        """Take next the rule that rejects most of the remaining documents per cost, and among equals the cheapest.

        `shares` says how often each combination of the rules' verdicts occurs.
        """
        waiting, steps = dict(enumerate(rules)), []
        while waiting:
            rejected = {
                slot: sum(share for verdicts, share in shares.items() if verdicts[slot])
                for slot in waiting
            }
            best = min(
                waiting, key=lambda slot: (-rejected[slot] / costs[slot], costs[slot])
            )
            name = waiting.pop(best)
            steps.append(RuleProfile(name, rules[name], rejected[best], costs[best]))
            shares = {
                verdicts: share
                for verdicts, share in shares.items()
                if not verdicts[best]
            }
        return cls(steps)

    def rejected_by(self, text: Column) -> Column:
        """The name of the first rule that rejects the text, or null if it is kept. Later rules are not evaluated."""
        first, *others = self.steps
        verdict = F.when(let(text, first.rejects), first.name)
        for step in others:
            verdict = verdict.when(let(text, step.rejects), step.name)
        return verdict

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that pass every rule, repeated ones too. By default a null or empty text has too few words."""
        return docs.filter(self.rejected_by(text_or_empty()).isNull())


def _profile_rule(rule: QualityRule) -> Column:
    """A rule's verdict on the text, and the time that the executor took for it."""

    def clock() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def outcome(verdict: Column, began: Column) -> Column:
        return F.struct(verdict.alias("rejects"), (clock() - began).alias("time"))

    return let(
        clock(),
        lambda began: let(
            rule(text_or_empty()), lambda verdict: outcome(verdict, began)
        ),
    )
