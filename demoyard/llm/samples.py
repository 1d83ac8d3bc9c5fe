"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    lit,
    make_valid_utf8,
    octet_length,
)

from demoyard.errors import InvalidSpec
from demoyard.llm.groups import uniform
from demoyard.sources.scratch import materialize

MAX_CLASSES = 1000


@dataclass(frozen=True)
class Sample:
    """Untruncated texts in a deterministic pseudorandom order.

    `labels` are indexes into `classes`; `weights` give the number of labelled rows each represents.
    """

    texts: pa.Array
    labels: np.ndarray
    classes: list
    weights: np.ndarray


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a class-balanced sample of at most `max_rows` texts and `max_bytes` total bytes.

    `docs` has doc_id and text; `labels` has doc_id and label. Sampling depends only on the ids,
    not on partitioning. Null ids, labels and texts are ignored, as are labels with no matching
    document. Duplicate ids are deduplicated, keeping the minimum text.
    """
    labels = labels.select("doc_id", "label").dropna()
    class_counts = dict(labels.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > MAX_CLASSES:
        raise InvalidSpec(f"the labels have more than {MAX_CLASSES} classes")
    if not class_counts:
        return Sample(pa.array([], pa.string()), np.zeros(0, np.int64), [], np.zeros(0))

    # Sorting by `turn` interleaves the classes: each has about one row per unit until exhausted.
    class_size = create_map(
        *[lit(value) for pair in class_counts.items() for value in pair]
    )
    sampled_labels = (
        labels.withColumn("turn", uniform("doc_id", "label") * class_size[col("label")])
        .where(col("turn") < max_rows)
        .orderBy("turn")
        .limit(max_rows)
    )
    sampled_docs = materialize(
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("turn", "label")
        .agg(make_valid_utf8(F.min("text")).alias("text"))
    )
    table = _limit_to_byte_budget(sampled_docs, max_bytes).toArrow().sort_by("turn")
    classes, codes, sample_counts = np.unique(
        table["label"].to_pylist(), return_inverse=True, return_counts=True
    )
    weights = (
        np.array([class_counts[label] for label in classes.tolist()]) / sample_counts
    )
    texts = table["text"].combine_chunks().cast(pa.string())
    return Sample(texts, codes, classes.tolist(), weights[codes])


def _limit_to_byte_budget(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Select rows in `turn` order, skipping any that exceed the remaining byte budget."""
    selected = []
    for sort_key, size in sorted(docs.select("turn", octet_length("text")).collect()):
        if size <= max_bytes:
            selected.append(sort_key)
            max_bytes -= size
    keys = docs.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected, pa.float64())})
    )
    return docs.join(broadcast(keys), "turn", "left_semi")
