import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from connsift.llm import attention, lm_scoring
from connsift.llm.attention import AttentionModel, AdamTrainer, sliding_windows
from connsift.llm.batches import lengths_to_offsets
from connsift.llm.lm_scoring import fit_attention, score_tokens, with_tokens
from connsift.llm.word_counts import count_words, text_digest, unigram_scores
from connsift.sources.storage import snapshot
from tests.llm.texts import collect_sorted, generate_text, create_documents_df

VOCAB_SIZE = 90


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = AttentionModel.untrained(
        rng.integers(0, 50, VOCAB_SIZE), rng.permutation(VOCAB_SIZE), 0
    )
    return replace(model, weights=rng.normal(0, 0.3, len(model.weights)))


def log_probability(model, tokens):
    return model.log_probabilities(
        np.array([*tokens, 0]), lengths_to_offsets([len(tokens), 1])
    )[0]


@pytest.mark.parametrize("stride", [attention.STRIDE, attention.WINDOW])
def test_windows_score_each_token_once(stride):
    offsets = lengths_to_offsets(np.arange(1, 150))
    positions, score_mask = sliding_windows(offsets, stride)
    assert positions[score_mask].tolist() == list(range(offsets[-1]))


@pytest.mark.parametrize(
    "length", [1, attention.WINDOW - 1, attention.WINDOW, 3 * attention.WINDOW]
)
def test_model_is_causal_and_probabilities_sum_to_one(random_model, length):
    prefix = np.random.default_rng(1).integers(0, VOCAB_SIZE, length).tolist()
    marginal_prob = sum(
        math.exp(log_probability(random_model, [*prefix, token]))
        for token in range(VOCAB_SIZE)
    )
    assert math.log(marginal_prob) == pytest.approx(
        log_probability(random_model, prefix)
    )


def test_gradient_matches_finite_differences(random_model):
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, VOCAB_SIZE, 23)
    offsets = lengths_to_offsets([14, 9])
    gradient = random_model.gradient(
        tokens, *sliding_windows(offsets, attention.WINDOW)
    )
    for name in attention._PARAM_SHAPES:
        step = np.zeros(len(gradient))
        attention._unpack_params(step)[name][:] = rng.normal(
            0, 1e-6, attention._unpack_params(step)[name].shape
        )
        model_plus, model_minus = (
            replace(random_model, weights=random_model.weights + sign * step)
            for sign in (1, -1)
        )
        loss_delta = (
            model_minus.log_probabilities(tokens, offsets)
            - model_plus.log_probabilities(tokens, offsets)
        ).sum()
        assert loss_delta / 2 / len(tokens) == pytest.approx(gradient @ step, rel=1e-4)


def test_attention_learns_dependencies_beyond_previous_token():
    # Each text alternates one letter with a fixed token, so predicting the letter requires looking two positions back.
    letters = np.random.default_rng(3).integers(2, 10, 400)
    tokens = np.concatenate([[letter, 1] * 7 + [0] for letter in letters])
    offsets = lengths_to_offsets([15] * 400)
    trainer = AdamTrainer(
        AttentionModel.untrained(np.bincount(tokens), np.arange(10), 0), 0.02, 0
    )
    for _ in range(40):
        trainer.learn(tokens, offsets)
    assert trainer.model.log_probabilities(tokens, offsets).mean() > 0.5 * 7 * math.log(
        1 / 8
    )


def test_training_generalises_and_is_independent_of_partitioning(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "REPLICA_TOKENS", 60_000)
    rng = random.Random(4)
    phrases = [
        "the cat sat down",
        "a dog ran off",
        "some birds flew away",
        "it rained all day",
    ]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(501)]
    training_df = snapshot(
        with_tokens(create_documents_df(spark, texts[1:]), vocabulary).drop("text")
    )
    model = fit_attention(training_df, vocabulary, epochs=2)
    assert fit_attention(
        training_df.repartition(5), vocabulary, epochs=2
    ).weights == pytest.approx(model.weights)

    held_out_texts = [
        texts[0],
        " ".join(rng.sample(texts[0].split(), 400)),
        texts[0].upper().replace(" ", " \n"),
    ]
    docs_df = create_documents_df(
        spark, [*held_out_texts, None, "", "梦😀", generate_text(5, 100_000)]
    ).withColumn("score", lit("x"))
    rows = collect_sorted(score_tokens(with_tokens(docs_df, vocabulary), model))
    original_score, shuffled_score, reformatted_score, null_score, empty_score, *_ = (
        row.score for row in rows
    )
    assert shuffled_score < 1.3 * original_score and (
        reformatted_score,
        null_score,
    ) == pytest.approx((original_score, empty_score), rel=1e-5)
    assert all(-math.inf < row.score < 0 for row in rows) and rows[3].n_subwords == 1


@pytest.mark.parametrize("broadcast_words", [0, 10, 1_000_000])
def test_unigram_scores_match_brute_force(spark, broadcast_words):
    texts = [generate_text(seed, 60, "abÉA") for seed in range(30)] + [
        None,
        "",
        "copy me",
        "copy me",
        "a b\x0bc",
    ]
    token_lists = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(token for tokens in token_lists[10:] for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs_df = create_documents_df(spark, texts)
    word_counts = count_words(docs_df.filter("doc_id >= 10"))
    scores_df = unigram_scores(docs_df, word_counts, broadcast_words=broadcast_words)
    assert (word_counts.tokens, word_counts.distinct) == (counts.total(), len(counts))
    rows = collect_sorted(
        docs_df.select("doc_id", text_digest()).join(scores_df, "digest").drop("digest")
    )
    for row, tokens in zip(rows, token_lists, strict=True):
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
        )


def test_handles_empty_training_data_and_empty_input(spark, vocabulary):
    empty_df = create_documents_df(spark, [])
    docs_df = create_documents_df(spark, ["a"])
    model = fit_attention(with_tokens(empty_df, vocabulary), vocabulary)
    assert score_tokens(
        with_tokens(docs_df, vocabulary), model
    ).first().score == pytest.approx(-2 * math.log10(32_000))
    assert unigram_scores(docs_df, count_words(empty_df)).first()[1:] == (2, 0, 0.0)
    assert unigram_scores(empty_df, count_words(docs_df)).collect() == []
