"""Language identification: gradients, accuracy on texts not learned from, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from farebox.llm.language import LanguageNetwork, byte_matrix, identify_language, learn_languages

from tests.llm.build import documents

#: Syllables of three invented languages that share some.
SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "so"], "bb": ["sch", "ung", "ka", "ein", "to"], "cc": ["éau", "que", "mi", "oux", "so"]}


def text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark) -> LanguageNetwork:
    rng, langs = random.Random(1), [*SYLLABLES]
    texts = [text(rng, langs[i % 3], 60) for i in range(90)]
    found = learn_languages(documents(spark, [*texts, None, "no label"], [*langs * 30, None, None]), words_per_language=1500)
    assert found is not None and found.languages == langs
    return found


def test_texts_not_learned_from(spark, network):
    rng, langs = random.Random(2), [*SYLLABLES]
    texts = [text(rng, langs[i % 3], 1 + i) for i in range(90)]
    found = {r.doc_id: r for r in identify_language(documents(spark, texts), network).collect()}
    assert np.mean([found[i].lang_pred == langs[i % 3] for i in range(9, 90)]) > 0.97
    assert all(0 < r.score <= 1 for r in found.values())


def test_odd_texts_are_undecided_and_long_ones_read_whole(spark, network):
    rng = random.Random(3)
    texts = [None, "", " \n", "12 + 34!", "😀", "x" * 10_000, text(rng, "aa", 300) + " " + text(rng, "bb", 3000)]
    docs = documents(spark, texts).withColumnRenamed("lang", "score")
    found = identify_language(docs, network)
    assert found.columns == ["doc_id", "text", "source", "n_chars", "lang_pred", "score"]
    told = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert all(told[i] == ("und", 0.0) for i in range(5))
    assert told[5][0] != "und" and told[6][0] == "bb"
    assert identify_language(docs.limit(0), network).count() == 0


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", "c"])
    assert learn_languages(docs) is None
    assert {r.lang_pred for r in identify_language(docs, None).collect()} == {"und"}


def test_gradients_through_time():
    """Backpropagation agrees with small changes of single weights."""
    network = LanguageNetwork(["a", "b"], seed=3)
    words, held = byte_matrix([b"abca", b"cb", b"ddddddd"])
    labels = np.array([0, 1, 1])

    def loss() -> float:
        likely = network._read(words, held)[1][:, np.arange(3), labels]
        return float(-(np.log(likely) * held.T).sum())

    for layer in (network.ahead, network.back):
        for name in ("byte", "gates", "state"):
            setattr(layer, name, getattr(layer, name).astype(np.float64))
    network.out = network.out.astype(np.float64)
    ahead: list = []
    _, error = network._read(words, held, ahead, [])
    error = error.copy()
    error[:, np.arange(3), labels] -= 1
    error *= held.T[:, :, None]
    found = network.ahead.backward(words, ahead, (error @ network.out.T)[:, :, : len(network.ahead.state)])
    rng = np.random.default_rng(0)
    for weights, gradient in zip((network.ahead.byte, network.ahead.gates, network.ahead.state), found):
        for _ in range(12):
            at = (rng.choice([97, 98, 100]) if len(weights) == 256 else rng.integers(len(weights)), rng.integers(weights.shape[1]))
            before = weights[at]
            weights[at] = before + 1e-2
            more = loss()
            weights[at] = before - 1e-2
            less = loss()
            weights[at] = before
            assert gradient[at] == pytest.approx((more - less) / 2e-2, rel=0.05, abs=2e-3)
