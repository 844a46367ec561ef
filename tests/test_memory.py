"""Check that driver and worker memory use in training and scoring does not grow with the corpus."""

import numpy as np
import pyarrow as pa
from gripelens.operators import weights
from gripelens.operators.tfidf import Vocabulary


def test_vocabulary_above_broadcast_limit_is_not_broadcast(spark):
    terms_df = spark.createDataFrame(
        [("mal", 1.0), ("tarde", 2.0)], "term string, idf double"
    )
    texts_df = spark.range(3).selectExpr(
        "id AS example_id", "'muy tarde' AS normal_text"
    )
    vectors_df = Vocabulary(terms_df, max_broadcast_bytes=0).vectors(texts_df)
    assert [row.vector for row in vectors_df.collect()] == [{1: 1.0}] * 3
    assert "Broadcast" not in vectors_df._jdf.queryExecution().executedPlan().toString()
