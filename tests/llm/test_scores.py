"""Classifiers, language-model rules and transcripts on invented texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from newsframe.llm import perplexity, quality, toxicity, transcripts
from newsframe.llm.textarrays import slices

DOCS = "doc_id long, text string, lang string, score string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented prose; every fifth document repeats itself, every fourth holds an insult made up for this test."""
    rng = random.Random(5)
    syllables = [a + b for a in "bdklmnrst" for b in "aeiou"]
    vocabulary = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(900)]
    docs, labels = [], []
    for i in range(1200):
        words = rng.choices(vocabulary, k=rng.randint(60, 200))
        toxic, good = i % 4 == 0, i % 5 != 0
        if toxic:
            words[3:3] = ["zorkface", "You", "grumblewit"]
        if not good:
            words = [w for w in words[:20] for _ in range(6)] + (words[3:6] if toxic else [])
        docs.append((i, " ".join(words), "en", "x"))
        if i % 3:
            labels.append((i, int(good), int(toxic)))
    docs += [(5001, None, None, None), (5002, "", "en", "x"), (None, "zorkface", "en", "x"), (1, docs[1][1], "en", "x")]
    labels += [(1, 1, 0), (None, 1, 1), (7, None, None)]
    return spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module, truth", [(quality, lambda i: i % 5 != 0), (toxicity, lambda i: i % 4 == 0)])
def test_held_out_accuracy(corpus, module, truth):
    docs, labels = corpus
    found = module.score_all(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 1200]
    assert len(held) > 150
    assert np.mean([r.predicted == truth(r.doc_id) for r in held]) > 0.97
    assert module.score_all(docs.limit(0), labels).count() == 0
    assert module.score_all(docs, labels.limit(0)).count() == len(found)


def test_trees_move_rows_like_a_plain_walk():
    rng = np.random.default_rng(0)
    x, noise = rng.normal(size=(800, 5)), rng.normal(size=800) * 0.1
    model = quality.boost(x, (x[:, 0] * x[:, 1] + noise > 0).astype(float), trees=40)
    score = model.score(x)
    assert np.mean((score > 0.5) == (x[:, 0] * x[:, 1] > 0)) > 0.93
    total = model.start
    for feature, threshold, leaf in zip(model.features, model.thresholds, model.leaves):
        node = 0
        while node < len(feature):
            node = 2 * node + 1 + int(x[7, feature[node]] > threshold[node])
        total += leaf[node - len(feature)]
    assert abs(score[7] - 1 / (1 + np.exp(-total))) < 1e-12


def test_base_counts_match_a_plain_count():
    texts = [None, "", "a b c a b c", "x  \ty\n\nx  \ty\n x y z x y", "#a *é* <b>\n#a *é* <b>\n\n", "one two", "a a a a"] * 3
    for _, _, batch in slices(pa.array(texts)):
        counts = np.stack(perplexity.base_counts(batch), 1).tolist()
    for text, got in zip(texts, counts):
        text = text or ""
        words = text.split()
        lines, seen, repeats = text.split("\n"), [], 0
        for line in lines:
            repeats += bool(line.split()) and line in seen
            seen.append(line)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert got == [len(words), len("".join(words)), sum(text.count(c) for c in "#*$%&|<>"), repeats, len(covered)]


def test_characters_are_told_apart():
    text = "aé߿ࠀ一帀\uffee\U0001f600"
    for _, _, batch in slices(pa.array([text, None, text[::-1]])):
        codes, offsets = perplexity.symbols(batch)
    assert codes.tolist() == [ord(c) & 0xFFFF for c in text + text[::-1]] and offsets.tolist() == [0, 8, 8, 16]


def test_model_is_a_distribution_and_rules_keep_prose(corpus):
    docs, _ = corpus
    model = perplexity.fit(docs)
    level = model.levels[-1]
    for context in level.contexts[:: max(1, len(level.contexts) // 20)]:
        p = np.exp(model.log_probability((int(context) << perplexity.BITS) + np.arange(1 << perplexity.BITS)))
        assert abs(p.sum() - 1) < 0.02
    noise = "".join(random.Random(1).choices("xqzwv jp", k=2000))
    extra = docs.sparkSession.createDataFrame([(9000, noise, "en", "x"), (9001, "ab", "en", "x")], DOCS)
    judged = perplexity.apply_rules(perplexity.score(docs.unionByName(extra), model)).collect()
    kept = {r.doc_id: r.kept for r in judged}
    assert np.mean([kept[i] for i in range(1200) if i % 5]) > 0.97
    assert not any(kept[i] for i in (9000, 9001, 5001, 5002))
    assert len(judged) == docs.count() + 2
    assert perplexity.apply_rules(perplexity.score(docs.limit(0), perplexity.fit(docs.limit(0)))).count() == 0


def test_a_model_too_large_for_memory_keeps_every_ngram(corpus):
    docs = corpus[0].limit(300)
    # Runs of neighbouring characters, made up for the test, whose keys need all bits.
    wide = [(5100 + i, "".join(chr(start + k * k % 40) for k in range(60)), "zz", "x")
            for i, start in enumerate((0x4E00, 0x5E00, 0xF900, 0x1F600))]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(wide, DOCS))
    small, large = perplexity.fit(docs), perplexity.fit(docs, in_memory=400)
    assert isinstance(large, perplexity.LargeModel) and large.levels[-1][0].count() == len(small.levels[-1].keys) > 400
    noise = "".join(random.Random(1).choices("xqzwv jpé", k=500))
    extra = docs.sparkSession.createDataFrame([(9000, noise, "en", "x"), (9001, "ab", "en", "x"), (9002, None, "en", "x")], DOCS)
    plain, joined = ({r.doc_id: r.surprise for r in perplexity.score(docs.unionByName(extra), m).collect()}
                     for m in (small, large))
    assert plain.keys() == joined.keys() and joined[9001] is joined[9002] is None
    assert all(abs(x - joined[i]) < 1e-9 for i, x in plain.items() if x is not None)


def test_transcripts(spark):
    # Made-up chats; the second has lost its middle marker.
    answer = "Here is a long answer that explains the matter in full and without haste. " * 6
    texts = [f"User: Hi?\nAssistant: {answer}\nand more\n\nUser: Thanks, what else?\nAssistant: {answer}"] * 12
    texts += [f"User: What is it?\n{answer}\nUser: And this?\nAssistant: {answer}", None, " \n", "[system] Be brief.\n[user] Hello"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, turns int")
    found = {r.id: r for r in transcripts.format_transcripts(rows).collect()}
    assert [t.role for t in found[0].turns] == ["user", "assistant", "user", "assistant"]
    assert found[0].turns[1].text == f"{answer}\nand more"
    assert [t.role for t in found[12].turns] == ["user", "assistant", "user", "assistant"]
    assert found[13].turns == found[14].turns == [] and found[13].rendered == ""
    assert found[15].rendered == "<|system|>\nBe brief.\n<|end|>\n<|user|>\nHello\n<|end|>\n"
    assert transcripts.format_transcripts(rows.limit(0)).count() == 0

    # A later part of a chat: its first line comes from the part before, and its own first line has no marker.
    parts = spark.createDataFrame([(t, 0) for t in texts[:12]] + [(texts[12], 1)], "text string, before int")
    found = transcripts.format_transcripts(parts, context_col="before").where("before = 1").first()
    assert [(t.role, t.text) for t in found.turns] == [
        ("assistant", answer.strip()), ("user", "And this?"), ("assistant", answer.strip())]
