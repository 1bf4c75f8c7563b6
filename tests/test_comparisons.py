"""Jobs that compare linear models prepare their features once and fit them together."""

import pytest
from newsframe.plans import  sparse, studies


@pytest.mark.parametrize("job, kinds", [(sparse.term_overlap, 1), (studies.model_explanation, 2)])
def test_features_are_prepared_once_for_each_kind_of_terms(spark, sf0001, monkeypatch, job, kinds):
    calls, prepare = [], sparse.sparse_features
    monkeypatch.setattr(sparse, "sparse_features", lambda *args, **options: calls.append(1) or prepare(*args, **options))
    job(spark, sf0001)
    assert len(calls) == kinds
