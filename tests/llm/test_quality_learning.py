"""Quality scores are learned from every labelled document. All texts are made up."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quarterdeck.llm import quality_rank


def test_no_labelled_document_is_left_out(spark):
    """More documents than a task compares with each other; every third is debris."""
    texts = [f"Item {i} is a plain sentence, with words." if i % 3 else f"## {i} $$ || 00 {'x ' * (i % 7)}" for i in range(45_000)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    ranking = quality_rank.learn_ranking(docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) quality"))
    assert np.allclose(ranking.mean, quality_rank._features(pa.array(texts)).mean(0), rtol=1e-9, atol=1e-12)
    found = quality_rank.score_quality(docs, ranking)
    assert found.where(f"(score >= {quality_rank.THRESHOLD}) = (doc_id % 3 > 0)").count() >= 0.999 * len(texts)
