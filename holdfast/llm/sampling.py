"""Size-limited samples of labelled texts for classifiers that are trained in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from holdfast.operators.frames import cumulative_window, union_all


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes to sample for each of the two classes.

    Texts longer than ``longest_text`` bytes are excluded so that a few large documents cannot dominate the sample.
    """

    documents: int = 3000
    text_bytes: int = 12_000_000
    longest_text: int = 250_000


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Collect full texts and a mask of ``label == 1``, sampled and ordered by a hash of ``doc_id``.

    Rows with a null id or a label other than 0 or 1 are ignored. Duplicate ids are resolved by taking the maximum
    label and the maximum text.
    """
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    labels = labels.select("doc_id", col("label").cast("int")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = union_all(
        labels.filter(col("label") == label).orderBy(*sort_keys).limit(limits.documents)
        for label in (0, 1)
    )

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.filter(octet_length("text") <= limits.longest_text)
    texts = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    cumulative_bytes = F.sum(octet_length("text")).over(
        cumulative_window(Window.partitionBy("label").orderBy(*sort_keys))
    )
    sample = texts.select(
        "*", sort_keys[0].alias("draw"), cumulative_bytes.alias("spent")
    ).filter(col("spent") <= limits.text_bytes)
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_numpy() == 1
