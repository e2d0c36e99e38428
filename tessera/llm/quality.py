"""Document quality from graded ratings.

Ratings are ordered grades. An ordinal cumulative-link regression on hashed text learns one
weight per n-gram slot and ordered thresholds; each document then gets its expected grade and
the probability that its grade reaches a wanted one, by which documents are selected.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.grams import BITS, feature_vectors, linear_scores
from tessera.llm.ordinal import OrdinalModel, fit_ordinal

# Rated documents the model is fitted on, at most; their n-gram counts are gathered in one place.
FIT_ROWS = 2000


def fit_grades(documents: DataFrame, ratings: DataFrame, grade: str, key: str = "doc_id", text: str = "text",
               rows: int = FIT_ROWS) -> OrdinalModel:
    """Fits grades to texts on at most ``rows`` rated documents, drawn by a hash of their id.

    Ratings without a key or a grade are left out. A null text counts as an empty one."""
    rated = (ratings.select(F.col(key).alias("_key"), F.col(grade).cast("int").alias("_grade")).dropna()
             .orderBy(F.xxhash64("_key"), "_key", "_grade").limit(rows))
    chosen = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(rated), "_key")

    def features(batches):
        for batch in batches:
            slots, values = zip(*feature_vectors(batch.column("_text"))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_grade"), pa.array(slots, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["grade", "slots", "values"])

    found = chosen.select("_grade", "_text").mapInArrow(features, "grade int, slots array<int>, values array<float>").toArrow()
    slots, values = (found.column(c).combine_chunks() for c in ("slots", "values"))
    return fit_ordinal([x.values.to_numpy() for x in slots], [x.values.to_numpy() for x in values],
                       found.column("grade").to_pylist(), 1 << BITS)


def text_score(model: OrdinalModel, text: Column) -> Column:
    """The model's linear score of a text column, from its whole text."""
    weights = model.weights

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(linear_scores(texts, weights))

    return score(text)


def grade_documents(documents: DataFrame, model: OrdinalModel, least: int, cutoff: float = 0.5,
                    text: str = "text") -> DataFrame:
    """Adds ``expected_grade``, ``tail_probability`` of a grade of at least ``least``, and ``selected``.

    A column that already has one of these names is replaced. An empty or null text is judged
    by the thresholds alone. A model that saw no rating rejects nothing: its numbers are null."""
    if not model.grades:
        return documents.withColumns({"expected_grade": F.lit(None).cast("double"),
                                      "tail_probability": F.lit(None).cast("double"), "selected": F.lit(True)})
    score = F.col("_score")
    reach = [1 / (1 + F.exp(F.lit(t) - score)) for t in model.thresholds]
    expected = F.lit(float(model.grades[0]))
    for low, high, p in zip(model.grades, model.grades[1:], reach):
        expected = expected + (high - low) * p
    tail = next((p for g, p in zip(model.grades, [F.lit(1.0), *reach]) if g >= least), F.lit(0.0))
    return (documents.withColumn("_score", text_score(model, F.col(text)))
            .withColumns({"expected_grade": expected, "tail_probability": tail, "selected": tail >= cutoff})
            .drop("_score"))
