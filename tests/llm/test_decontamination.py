"""Tests for detecting verbatim and paraphrased benchmark leaks. All data is synthetic."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodwire.llm import arrays, decontamination, latent_space
from moodwire.llm.decontamination import (
    SHARD_BYTES,
    BenchmarkIndex,
    LeakConfig,
    lcs_length,
    find_leaks,
    flag_contaminated,
)
from moodwire.llm.latent_space import N_TERMS, LatentSpace, HashedPassages
from moodwire.llm.words import SPLIT_DROP_PUNCTUATION, WordSpans
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    NON_NULL_ID_ROWS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SHARED_TEXT,
    documents,
    replace_random_words,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string, answer string"
BENCHMARK_ITEMS = [(n, generate_text(1000 + n, 14 + n % 50)) for n in range(150)]


def wrap_in_filler_text(text: str, seed: int) -> str:
    return (
        f"{generate_text(seed, 60 + seed % 40)} {text} {generate_text(5000 + seed, 60)}"
    )


@settings(max_examples=100, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=80)] * 2)
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_word in pattern:
        prev_row = list(row)
        for i, text_word in enumerate(text):
            row[i + 1] = (
                prev_row[i] + 1
                if pattern_word == text_word
                else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(pattern, text) == row[-1]


def test_randomised_svd_finds_leading_singular_vectors(spark):
    texts = [replace_random_words(generate_text(n % 4, 30), n, 3) for n in range(40)]
    docs = documents(spark, list(enumerate(texts))).select(
        "text", F.lit(1.0).alias("weight")
    )
    idf, n_passages = latent_space.compute_idf(docs)
    passages = HashedPassages.of(pa.array(texts))
    passage_ids, term_ids, counts = passages.term_counts()
    matrix = np.zeros((n_passages, len(idf)))
    matrix[passage_ids, term_ids] = counts * idf[term_ids]
    exact_u = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1)[:, None], full_matrices=False
    ).U

    embeddings = latent_space.fit_latent_space(docs, idf, rank=4, power_steps=2).embed(
        passages
    )
    assert embeddings @ embeddings.T == pytest.approx(
        exact_u[:, :4] @ exact_u[:, :4].T, abs=0.01
    )


@pytest.mark.parametrize("n_picks", [0, 1, 60_000])
def test_scatter_add_rows_matches_numpy_add_at(n_picks):
    rng = np.random.default_rng(0)
    rows = rng.integers(-9, 9, (50, 3))
    row_indices = rng.integers(0, 50, n_picks)
    targets = rng.zipf(1.5, n_picks) % 1000
    actual, expected = np.ones((2, 1000, 3), np.int64)
    arrays.scatter_add_rows(actual, targets, rows, row_indices)
    np.add.at(expected, targets, rows[row_indices])
    assert (actual == expected).all()


def test_scatter_add_rows_has_low_peak_memory_with_many_targets():
    totals = np.zeros((30_000, 136), np.float32)
    rows = np.ones((100, 136), np.float32)
    targets = np.arange(60_000) % len(totals)
    row_indices = np.arange(60_000) % len(rows)
    tracemalloc.start()
    try:
        arrays.scatter_add_rows(totals, targets, rows, row_indices)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (totals == 2).all()
    assert peak < totals.nbytes / 2


def test_normalisation_fast_path_matches_regex_path():
    texts = pa.array(
        ["", *(f"A{chr(code)}b" for code in range(0xD800)), "", "Ⱥ𠀀x", ""]
    )
    normalised = pc.utf8_lower(
        pc.replace_substring_regex(texts, latent_space.NON_ASCII_PUNCTUATION, " ")
    )
    spaced = pc.replace_substring_regex(
        normalised, latent_space.UNSPACED_CHARACTER, r" \0 "
    )
    expected = WordSpans.of(spaced, SPLIT_DROP_PUNCTUATION)
    hashes, offsets = latent_space.hash_normalised_words(texts)
    assert np.array_equal(hashes, expected.hashes()) and np.array_equal(
        offsets, expected.offsets
    )


def test_packed_terms_preserve_passage_positions_and_embeddings():
    texts = [
        "",
        "a",
        "a " * 70,
        "?!",
        "a b b c c c " * 9,
        *(generate_text(n, n) for n in range(70)),
        "",
    ]
    passages = HashedPassages.of(pa.array(texts))
    rng = np.random.default_rng(0)
    idf = np.append(rng.uniform(1, 9, N_TERMS), 0).astype(np.float32)
    basis = rng.standard_normal((len(idf), 3))
    positions, vectors = [], []
    for row in range(len(texts)):
        terms = (passages.words_of(row) % N_TERMS).astype(int)
        for start in range(0, max(len(terms) - 16, len(terms) > 0), 16):
            tf_idf = np.bincount(terms[start : start + 32], minlength=len(idf)) * idf
            positions.append((row, start))
            vectors.append(tf_idf @ basis / np.linalg.norm(tf_idf))

    packed = pa.concat_arrays([passages.pack()] * 6)[len(texts) :]
    unpacked = latent_space.PassageTerms.unpack(packed)
    assert list(zip(unpacked.row % len(texts), unpacked.start)) == positions * 5
    embeddings = LatentSpace(idf, basis * idf[:, None]).embed(unpacked)
    assert embeddings == pytest.approx(np.array(vectors * 5), abs=1e-5)


def test_documents_are_scanned_once_for_statistics_and_once_for_search(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    rows = [(n, wrap_in_filler_text(text, n)) for n, text in BENCHMARK_ITEMS[:20]]
    docs = documents(spark, rows).select("doc_id", "text")
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:5]),
    )
    assert_same_rows(leaks["doc_id", "item_id"], [(n, n) for n in range(5)])
    assert n_read.value == 2 * len(rows)


def test_final_svd_pass_aggregates_small_matrix_without_losing_accuracy(
    spark, monkeypatch
):
    original_sum_over_texts = latent_space.sum_over_texts
    shapes = []

    def spy_sum_over_texts(texts, add, shape, *args):
        shapes.append(shape)
        return original_sum_over_texts(texts, add, shape, *args)

    rows = [(generate_text(n, 30), 3.0 + n) for n in range(6)]
    docs = spark.createDataFrame(rows, "text string, weight double")
    idf, _ = latent_space.compute_idf(docs)
    monkeypatch.setattr(latent_space, "sum_over_texts", spy_sum_over_texts)
    space = latent_space.fit_latent_space(docs, idf, rank=6)
    assert shapes == [(N_TERMS + 1, 6 + latent_space.OVERSAMPLING), (6, 6)]
    # At full rank, the weighted passage embeddings are the rows of the orthogonal factor.
    texts, weights = zip(*rows)
    embeddings = (
        space.embed(HashedPassages.of(pa.array(texts))) * np.sqrt(weights)[:, None]
    )
    assert embeddings @ embeddings.T == pytest.approx(np.eye(6), abs=0.002)


@pytest.mark.parametrize("n_slots", [2**20, 2**16], ids=["roomy", "crowded"])
def test_prefilter_prunes_most_candidates_without_false_negatives(monkeypatch, n_slots):
    monkeypatch.setattr(decontamination, "SCREEN_SLOTS", n_slots, raising=False)
    items = [text for _, text in BENCHMARK_ITEMS[:50:2]]
    texts = [
        wrap_in_filler_text(replace_random_words(text, n, len(text.split()) // 3), n)
        for n, text in enumerate(items)
    ]
    texts += [
        wrap_in_filler_text(" ".join(text.split()[: 12 + n % 2]), n)
        for n, text in enumerate(items)
    ]
    passages = HashedPassages.of(pa.array([*texts, "", *items]))
    frequencies = np.bincount(passages.term_counts()[1], minlength=N_TERMS)[:N_TERMS]
    idf = np.append(np.log1p(len(passages.row) / (1 + frequencies)), 0).astype(
        np.float32
    )
    answers = pa.nulls(len(items), pa.string())
    table = pa.table({"item_id": range(len(items)), "text": items, "answer": answers})
    # In this latent space, every passage-item pair passes the cosine similarity threshold.
    index = BenchmarkIndex.of(
        table, LatentSpace(idf, idf[:, None]), LeakConfig(min_cosine=0)
    )

    positions = zip(passages.row.tolist(), passages.start.tolist())
    all_pairs = {
        (row, start, item) for row, start in positions for item in range(len(items))
    }
    leaks = {
        pair
        for pair in all_pairs
        if index._verify(passages.words_of(pair[0]), *pair[1:])
    }
    candidates = {candidate[1:] for candidate in index.candidates(passages)}
    assert len(leaks) > 2 * len(items) and leaks <= candidates
    assert len(candidates) < len(all_pairs) / 2


def test_latent_space_is_fitted_on_every_passage_of_large_corpus(spark, monkeypatch):
    spaces = []

    def spy_fit_latent_space(*args):
        spaces.append(latent_space.fit_latent_space(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", spy_fit_latent_space)
    rows = [(n, f"own{n} {generate_text(n, 3200)}") for n in range(300)]
    find_leaks(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS[:5])
    )
    # A word not seen during fitting has a zero embedding.
    unique_words = HashedPassages.of(pa.array([f"own{n}" for n, _ in rows]))
    assert spaces[0].embed(unique_words).any(axis=1).sum() == len(rows)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES.default, 25_000])
def test_finds_all_copies_and_paraphrases_without_false_positives(
    spark, configure, shard_bytes
):
    configure({SHARD_BYTES.name: shard_bytes})
    perturbations = [
        lambda text: text,
        lambda text: "“" + text.upper().replace(" ", ", ") + "”",
        lambda text: replace_random_words(text, 0, len(text.split()) // 4),
        lambda text: " ".join(
            w + " well" * (i % 4 == 0) for i, w in enumerate(text.split())
        ),
    ]
    contaminated = [
        (n, wrap_in_filler_text(perturbations[n % 4](text), n))
        for n, text in BENCHMARK_ITEMS
    ]
    reordered = [
        (200 + n, wrap_in_filler_text(" ".join(text.split()[::-1]), n))
        for n, text in BENCHMARK_ITEMS[20:45]
    ]
    clean = [(n, generate_text(n, 300)) for n in range(300, 500)]
    docs = documents(spark, contaminated + reordered + clean)
    leaks = find_leaks(docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    assert_same_rows(leaks["doc_id", "item_id"], [(n, n) for n, _ in BENCHMARK_ITEMS])


def test_recall_on_short_quotations_is_close_to_brute_force_ngram_matching(spark):
    def get_ngrams(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = [(n, generate_text(2000 + n, 60 + n % 100)) for n in range(400)]
    quotations = [" ".join(text.split()[n % 40 :][: 13 + n % 4]) for n, text in items]
    rows = [
        (n, wrap_in_filler_text(quotation, n)) for n, quotation in enumerate(quotations)
    ]
    item_by_ngram = {ngram: n for n, text in items for ngram in get_ngrams(text)}
    expected = {
        (n, item_by_ngram[ngram])
        for n, text in rows
        for ngram in get_ngrams(text) & item_by_ngram.keys()
    }

    leaks = find_leaks(documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items))
    actual = set(map(tuple, leaks["doc_id", "item_id"].collect()))
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected)


def test_loose_paraphrase_requires_answer_and_quotation_requires_13_words(spark):
    question = " ".join(f"q{n}" for n in range(30))
    paraphrase = replace_random_words(question, 0, 15)
    rows = [
        (1, wrap_in_filler_text(f"{paraphrase} It is Blue Whale.", 1)),
        (2, wrap_in_filler_text(f"{paraphrase} a red whale", 2)),
    ]
    rows += [
        (n, wrap_in_filler_text(" ".join(question.split()[:n]), n)) for n in (12, 13)
    ]
    rows += [(n, generate_text(n, 300)) for n in range(20, 50)]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, [(9, question, "blue whale")])
    leaks = find_leaks(
        documents(spark, rows), benchmark, LeakConfig(rank=16), answer_col="answer"
    )
    expected = [(1, 9, 0.5, True), (13, 9, 13 / 30, False)]
    assert_same_rows(leaks["doc_id", "item_id", "overlap", "has_answer"], expected)


def test_finds_items_in_unspaced_scripts_unless_too_short(spark):
    # These questions and the surrounding sentences are synthetic.
    chinese = "小镇的钟楼每天敲响七次，那么三个星期一共敲响多少次？"
    japanese = "青いロボットは毎朝りんごを三つ運びます。五日でいくつ運びますか。"
    thai = "แมวสีเขียวกินปลาวันละสามตัวในห้าวันจะกินกี่ตัว"
    items = [(1, chinese), (2, japanese), (3, thai), (4, "早上好")]
    rows = [
        (1, f"老师昨天问我们{chinese}大家都答不上来"),
        (2, f"宿題はこれです{japanese}むずかしいですね"),
        (3, f"ครูถามว่า{thai}ไม่มีใครตอบ"),
        (
            4,
            wrap_in_filler_text(chinese.replace("，", ", ").replace("一共", "总计"), 4),
        ),
        (5, "早上好，小镇的面包店今天休息。"),
        (6, chinese[::-1]),
    ]
    rows += [(n, generate_text(n, 300)) for n in range(20, 50)]
    leaks = find_leaks(documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items))
    expected = [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 1, 22 / 24)]
    assert_same_rows(leaks["doc_id", "item_id", "overlap"], expected)


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    items = [
        (1, SHARED_TEXT),
        (1, SHARED_TEXT),
        (2, SHARED_TEXT),
        (None, suffix),
        (3, None),
        (4, "lowest id"),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    flagged = flag_contaminated(
        docs, find_leaks(docs, documents(spark, items, BENCHMARK_SCHEMA))
    )
    item_by_doc = {5: 1, 6: 1, 7: None, 2**63 - 1: 1}
    expected = [(i, i in item_by_doc, item_by_doc.get(i)) for i, _ in NON_NULL_ID_ROWS]
    assert_same_rows(flagged["doc_id", "contaminated", "item_id"], expected)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])],
    ids=["docs", "items"],
)
def test_finds_no_leaks_when_either_input_is_empty(spark, rows, items):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)
    assert (
        find_leaks(documents(spark, rows), benchmark, LeakConfig(rank=4)).collect()
        == []
    )
