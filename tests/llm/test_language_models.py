import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from modelyard.llm import context_mixing, context_tables, jobs, jobs_sql, word_tables
from modelyard.llm.context_mixing import (
    NUM_PREDICTORS,
    EventCounts,
    Mixer,
    EvidenceCache,
    EncodedTexts,
    EventTable,
)
from modelyard.llm.language_models import ContextMixingModel, UnigramModel
from modelyard.llm.shards import split_short_words, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    lowercase_ascii,
    prose,
    split_on_whitespace,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_indexed_pandas,
    collect_tuples,
)

TRAINING_ROWS = [(seed, prose(seed, 200)) for seed in range(200)]


@pytest.fixture(scope="module")
def model(spark):
    return ContextMixingModel.fit(corpus(spark, TRAINING_ROWS))


def code_lengths(
    model: ContextMixingModel, texts: list[str], mixer: Mixer | None = None
) -> np.ndarray:
    return (mixer or model.mixer).code_lengths(
        EncodedTexts(pa.array(texts)), model.table.common.value
    )


def test_event_table_includes_counts_from_all_documents(model):
    counts = EncodedTexts(pa.array([text for _, text in TRAINING_ROWS])).counts()
    table = model.table.common.value
    assert counts.uses.sum() == NUM_PREDICTORS * sum(
        len(text) + 1 for _, text in TRAINING_ROWS
    )
    np.testing.assert_equal(
        (table.events, table.counts.uses), (counts.events, counts.uses)
    )
    np.testing.assert_equal(table.cells, counts.cells(counts.events))


def test_counts_match_per_position_events():
    stream = EncodedTexts(
        pa.array(
            [
                "",
                "a",
                "\0\0 é\tword\n",
                "abcde abcdef abcdefg abcdefgh abcdefghijk",
                prose(0, 500),
            ]
        )
    )
    (positions,) = stream.chunks(10**6)
    events, expected_counts = np.unique(stream.events(positions), return_counts=True)
    counts = stream.counts()
    np.testing.assert_equal(
        (counts.events, counts.uses, stream.union(events[:9])),
        (events, expected_counts, events),
    )


def test_event_table_lookup_handles_hash_collisions():
    rng = np.random.default_rng(0)
    contexts = rng.integers(1 << 56, size=(10_000, 1), dtype=np.uint64)
    events = np.unique(
        contexts << 8 | rng.integers(256, size=(10_000, 12), dtype=np.uint64)
    )
    counts = EventCounts(events[::2].copy(), rng.integers(1, 1000, len(events[::2])))
    np.testing.assert_equal(EventTable.of(counts).look_up(events), counts.cells(events))


def test_weight_update_skips_last_block_of_each_text(monkeypatch):
    stream = EncodedTexts(pa.array(["a" * (size - 1) for size in (1, 64, 65, 300)]))
    descend_spy = Mock(wraps=context_mixing._descend)
    monkeypatch.setattr(context_mixing, "_descend", descend_spy)
    Mixer.untrained().code_lengths(stream, EventTable.of(stream.counts()))
    assert sum(len(call.args[1]) for call in descend_spy.call_args_list) == 2 * (
        64 + 256
    )


def test_batched_code_lengths_match_block_by_block_scoring():
    stream = EncodedTexts(
        pa.array(
            [
                prose(seed, num_words)
                for seed, num_words in enumerate([0, 3000, 5, 40, 900] * 8)
            ]
        )
    )
    mixer = Mixer.untrained()
    table = EventTable.of(EncodedTexts(pa.array([prose("other", 2000)])).counts())
    expected = np.zeros(len(stream.sizes))
    for row, (start, size) in enumerate(zip(stream.starts, stream.sizes)):
        weights = mixer.weights.copy()
        block_ends = [64, 128, 256, 512, 1024, 2048, *range(4096, size, 4096)]
        for block in filter(len, np.split(np.arange(start, start + size), block_ends)):
            inverse_probs = mixer.predict(
                stream, table, block, np.zeros_like(block), weights
            ).surprise
            expected[row] += np.log2(inverse_probs, dtype=float).sum()
    np.testing.assert_allclose(mixer.code_lengths(stream, table), expected, rtol=1e-6)


def test_tuning_batches_table_lookups():
    stream = EncodedTexts(pa.array([prose(0, 3000)[:10_000]]))
    table = Mock(wraps=EventTable.of(stream.counts()))
    Mixer.untrained().learn(stream, table)
    assert table.look_up.call_count == 1


def test_fast_argsort_respects_low_context_bits():
    rng = np.random.default_rng(0)
    high_bits = np.array([0, 1 << 40, 1 << 63, (1 << 64) - (1 << 20)], np.uint64)
    events = rng.choice(high_bits, 5000) | rng.integers(
        1 << 20, size=5000, dtype=np.uint64
    )
    np.testing.assert_equal(
        events[context_mixing._fast_argsort(events)], np.sort(events)
    )


@pytest.mark.parametrize(
    ("largest", "width"), [(255, 1), (256, 2), (1 << 16, 4), (1 << 32, 8)]
)
def test_counts_round_trip_using_smallest_integer_width(largest, width):
    counts = EventCounts(
        np.array([0, 7, (1 << 64) - 1], np.uint64), np.array([1, largest, 200])
    )
    (row,) = context_tables._build_count_chunks(1, counts).to_pylist()
    assert len(zstandard.decompress(row["payload"])) == 3 * width
    np.testing.assert_equal(vars(context_tables._counts(row)), vars(counts))


def test_vocabulary_lookups_are_batched_across_shards(monkeypatch):
    index_in_spy = Mock(wraps=word_tables.pc.index_in)
    monkeypatch.setattr(word_tables.pc, "index_in", index_in_spy)
    shards = (
        pa.record_batch({"text": [text]}) for text in ["b x a b", "", "c", "x c", ""]
    )
    results = word_tables._lookup_shard_words(
        shards, split_words, pa.array(["a", "b", "c"])
    )
    assert [indices[words.ids].tolist() for _, words, indices in results] == [
        [1, -1, 0, 1],
        [],
        [2],
        [-1, 2],
        [],
    ]
    assert index_in_spy.call_count == 2


def test_whitespace_runs_collapse_to_single_space():
    stream = EncodedTexts(pa.array(["  A \t\n b  c ", " \r ", "", "d   e"]))
    normalized = [
        stream.data[start : start + size].tobytes()
        for start, size in zip(stream.starts, stream.sizes)
    ]
    assert normalized == [b"a b c\n", b"\n", b"\n", b"d e\n"]


def test_repeated_context_lookups_are_cached():
    stream = EncodedTexts(pa.array([prose(seed, 2000) for seed in range(50)]))
    table = Mock(wraps=EventTable.of(stream.counts()))
    Mixer.untrained().code_lengths(stream, table)
    assert (
        sum(len(call.args[0]) for call in table.look_up.call_args_list)
        < NUM_PREDICTORS * stream.sizes.sum() / 2
    )


def test_cached_evidence_matches_uncached_evidence(monkeypatch):
    # Synthetic noise with more distinct cache keys than slots, and zero bytes that resemble shorter contexts.
    monkeypatch.setattr(context_mixing, "_SITUATION_BITS", 17)
    noise = np.random.default_rng(0).choice(
        np.frombuffer(b"\0\0\0abcd ", np.uint8), (100, 5000)
    )
    stream = EncodedTexts(pa.array([row.tobytes().decode() for row in noise]))
    table = EventTable.of(stream.counts())
    cache = EvidenceCache()
    used_columns = np.s_[:, : 4 * NUM_PREDICTORS + 1]
    for positions in stream.chunks(10_000):
        expected = context_mixing._compute_evidence(stream, table, positions)
        np.testing.assert_equal(
            cache.at(stream, table, positions)[used_columns], expected[used_columns]
        )


def test_batched_tuning_matches_sequential_tuning():
    texts = [
        prose(seed, num_words) for seed, num_words in enumerate([0, 700, 5, 40, 300])
    ]
    table = EventTable.of(EncodedTexts(pa.array(texts[:2])).counts())
    batched = Mixer.untrained()
    sequential = Mixer.untrained()
    batched.learn(EncodedTexts(pa.array(texts)), table)
    for text in texts:
        sequential.learn(EncodedTexts(pa.array([text])), table)
    np.testing.assert_equal(tuple(batched), tuple(sequential))


def test_merged_partial_counts_match_per_position_events(monkeypatch):
    monkeypatch.setattr(context_mixing, "_LOOKUP_BATCH", 700)
    monkeypatch.setattr(context_tables, "_TASK_ENTRIES", 5000)
    texts = [text for _, text in TRAINING_ROWS[:30]]
    partials = list(
        context_tables._iter_partial_counts(
            pa.record_batch({"text": [text]}) for text in texts
        )
    )
    assert 1 < len(partials) < len(texts)
    stream = EncodedTexts(pa.array(texts))
    counts = EventCounts.total([partial.counts() for partial in partials])
    (positions,) = stream.chunks(10**6)
    np.testing.assert_equal(
        (counts.events, counts.uses),
        np.unique(stream.events(positions), return_counts=True),
    )


def test_repartition_is_balanced_with_no_empty_partitions(spark):
    cores = max(spark.sparkContext.defaultParallelism, 2)
    repartitioned_df = context_tables._repartition_and_sort(
        spark.range(6 * cores), 6 * cores, "id"
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in repartitioned_df.selectExpr(
            "spark_partition_id()"
        ).collect()
    )
    assert partition_sizes == dict.fromkeys(range(2 * cores), 3)


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_split_short_words_matches_split_words(size):
    # Synthetic noise with words shorter and longer than 16 bytes, many of which differ only in zero bytes.
    rng = np.random.default_rng(0)
    alphabet = [*"\0" * 20, *"aAé \t"]
    texts = [
        "".join(alphabet[i] for i in rng.integers(len(alphabet), size=size))
        for _ in range(50)
    ]
    strings = pa.array(["", *texts, " "])
    actual = split_short_words(strings)
    expected = split_words(strings)
    assert actual.vocabulary == expected.vocabulary
    np.testing.assert_equal(actual[1:], expected[1:])


def test_partial_word_counts_are_combined_up_to_task_limit(monkeypatch):
    monkeypatch.setattr(word_tables, "_TASK_COUNTS", 6)
    batch = pa.record_batch(
        {"word": ["a", "a", "b"], "group": [0, 1, 0], "count": [1, 10, 100]}
    )
    combined = pa.Table.from_batches(
        word_tables._combine_partial_counts(
            iter([batch, batch.slice(0, 0), batch, batch])
        )
    )
    rows = sorted(tuple(row.values()) for row in combined.to_pylist())
    assert rows == [
        ("a", 0, 1),
        ("a", 0, 2),
        ("a", 1, 10),
        ("a", 1, 20),
        ("b", 0, 100),
        ("b", 0, 200),
    ]


def test_cells_match_brute_force(model):
    next_char_counts = Counter(
        suffix[0] for _, text in TRAINING_ROWS for suffix in text.split("a ")[1:]
    )
    codes = [f"{ord(letter):08b}" for letter in next_char_counts.elements()]
    for letter in "uwé":
        target_code = f"{letter.encode()[0]:08b}"
        counts = [
            sum(code.startswith(target_code[:bits]) for code in codes)
            for bits in range(9)
        ]
        log_odds = [
            round(
                10
                * math.log(
                    (counts[bit + 1] + 0.3) / (counts[bit] - counts[bit + 1] + 0.3)
                )
            )
            for bit in range(8)
        ]
        high, low = (math.ceil(math.log2(1 + counts[bits]) / 3) for bits in (0, 4))
        event = EncodedTexts(pa.array([f"a {letter}"])).events(np.array([2]))[0]
        assert model.table.common.value.look_up(event).tolist() == [
            [*log_odds[:4], high, *log_odds[4:], low]
        ]


def test_unrelated_contexts_do_not_share_counts(spark):
    # Synthetic noise with a few hundred thousand contexts, none of which contains a letter.
    rng = np.random.default_rng(0)
    noise = [
        (doc_id, "".join(rng.choice(list("0123456789+-*/=<>"), 4000)))
        for doc_id in range(100)
    ]
    noise_model = ContextMixingModel.fit(corpus(spark, noise))
    word = prose("unseen", 200).replace(" ", "")
    bits = to_indexed_pandas(
        noise_model.score(corpus(spark, [(0, word[:20]), (1, word)])), "doc_id"
    ).bits
    assert bits[1] - bits[0] == pytest.approx(8 * (len(word) - 20))


def test_scores_are_unchanged_when_contexts_exceed_broadcast_limit(
    spark, model, tiny_broadcasts, monkeypatch
):
    monkeypatch.setattr("modelyard.llm.language_models._SLICE_BYTES", 100_000)
    join_model = ContextMixingModel.fit(corpus(spark, TRAINING_ROWS))
    assert (
        model.table.is_whole
        and not join_model.table.is_whole
        and join_model.table.slices > 1
    )
    assert join_model.table.events == model.table.events
    docs = corpus(spark, EDGE_CASE_ROWS + TRAINING_ROWS[:20])
    assert_rows_equal(join_model.score(docs), collect_tuples(model.score(docs)))
    assert join_model.score(corpus(spark, [])).count() == 0


def test_next_byte_probabilities_sum_to_one(model):
    total = 0.0
    for value in range(256):
        stream = EncodedTexts(pa.array(["kalo mi"]))
        stream.data = np.where(np.arange(8) == 6, value, stream.data).astype(np.uint8)
        weights = model.mixer.weights.copy()
        prediction = model.mixer.predict(
            stream, model.table.common.value, np.array([6]), np.array([0]), weights
        )
        total += 1 / prediction.surprise.prod(dtype=float)
    assert total == pytest.approx(1)


def test_in_domain_text_tuning_and_online_learning_reduce_code_length(model):
    in_domain = prose("new", 2000)
    out_of_domain = prose("new", 2000, "zy xq fj bh gd")
    bits = code_lengths(model, [in_domain, out_of_domain, out_of_domain[:64]])
    assert bits[0] / len(in_domain) < 2 < 5 < bits[1] / len(out_of_domain)
    assert bits[0] < code_lengths(model, [in_domain], Mixer.untrained())[0]
    assert bits[1] / len(out_of_domain) < 0.9 * bits[2] / 65


def test_documents_are_scored_independently(spark, model):
    docs = corpus(spark, EDGE_CASE_ROWS, 1)
    for (doc_id, text, *_), row in zip(
        docs.collect(), model.score(docs).collect(), strict=True
    ):
        assert row.doc_id == doc_id
        assert row.bits / row.bits_per_byte == pytest.approx(
            len(" ".join(split_on_whitespace(text)).encode()) + 1
        )
        assert (
            0
            < row.bits
            == pytest.approx(code_lengths(model, [lowercase_ascii(text)])[0], rel=1e-5)
        )


def test_fit_is_independent_of_partitioning(spark, model):
    repartitioned_model = ContextMixingModel.fit(corpus(spark, TRAINING_ROWS, 7))
    expected = model.table.common.value
    actual = repartitioned_model.table.common.value
    np.testing.assert_equal(
        (actual.events, actual.cells), (expected.events, expected.cells)
    )
    assert np.allclose(repartitioned_model.mixer.weights, model.mixer.weights)


def test_tuning_share_changes_the_mixer_but_not_the_counts(spark, model):
    retuned_model = ContextMixingModel.fit(
        corpus(spark, TRAINING_ROWS), tuning_share=0.5
    )
    np.testing.assert_equal(
        retuned_model.table.common.value.cells, model.table.common.value.cells
    )
    assert not np.allclose(retuned_model.mixer.weights, model.mixer.weights)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    untrained = ContextMixingModel.fit(corpus(spark, []))
    assert untrained.score(
        corpus(spark, [(1, "any text")])
    ).first().bits_per_byte == pytest.approx(8)
    assert untrained.score(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("training", [TRAINING_ROWS[:20] + EDGE_CASE_ROWS[:7], []])
def test_unigram_scores_match_brute_force(spark, tiny_broadcasts, training):
    def tokenize(text):
        return [*split_on_whitespace(lowercase_ascii(text)), None]

    counts = Counter(token for _, text in training for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        freqs = [counts[token] for token in tokenize(text)]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((count + 1) / denominator) for count in freqs),
            )
        )
    assert_rows_equal(
        UnigramModel.fit(corpus(spark, training)).score(corpus(spark, EDGE_CASE_ROWS)),
        expected,
    )


def test_job_matches_sql_and_compresses_unseen_text(spark, small_dir):
    scores = spark.createDataFrame(
        jobs.language_model_scores(spark, small_dir).toArrow()
    )
    assert_matches_sql(
        scores.drop("score", "bits_per_byte"), jobs_sql.UNIGRAM_SCORES, small_dir
    )
    held_out = to_indexed_pandas(scores.where("held_out"), "doc_id")
    assert (held_out.score < 0).all() and held_out.bits_per_byte.median() < 2.7
