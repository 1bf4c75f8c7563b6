"""Python tasks hold a bounded part of their rows, and fits of moderate size run in one task."""

import weakref

import pandas as pd
from newsframe.operators import sequence as SQ
from newsframe.operators.profile import _misra_gries


def test_word_counters_release_earlier_words():
    made = []

    def batches():
        for k in range(50):
            assert sum(ref() is not None for ref in made) <= 5
            frame = pd.DataFrame({"label": 1, "word": ["often"] * 6 + [f"rare{k}-{i}" for i in range(4)]})
            made.append(weakref.ref(frame))
            yield frame
            del frame

    found = pd.concat(_misra_gries(9, slice_words=20)(batches()))
    counts = dict(zip(found["word"], found["count"]))
    assert len(counts) <= 9 and 300 - 500 / 10 <= counts["often"] <= 300


def test_encoder_works_on_few_documents_at_a_time():
    class Docs:
        """Stands in for a table and keeps the function that its tasks would run."""

        def select(self, *columns):
            return self

        def mapInPandas(self, run, schema):
            return run

    vocab = [*SQ.SPECIAL_TOKENS, "word", "other"]
    run = SQ.encode(Docs(), "text", vocab, 6)
    docs = pd.DataFrame({"article_id": range(1201), "text": ["word", "other word", None] * 400 + ["word"], "label": 1})
    parts = list(run(iter([docs])))
    assert max(map(len, parts)) <= 500
    whole = pd.concat(parts)
    assert whole["article_id"].tolist() == list(range(1201))
    assert [list(ids) for ids in whole["input_ids"][:3]] == [[2, 5, 3, 0, 0, 0], [2, 6, 5, 3, 0, 0], [2, 3, 0, 0, 0, 0]]
