"""Collect a size-bounded sample of labelled texts for model training."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakequay.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    doc_key_columns,
    text,
    deterministic_uniform,
    valid_text,
)
from lakequay.session import checkpoint

# Texts larger than this fraction of a label's byte budget are excluded from the sample.
_MAX_TEXT_SHARE = 0.25
_OVERSAMPLING = 2


def text_sizes(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, the document key and the text's byte ``size``. Callers add ``label``."""
    return docs.select(
        *columns, *doc_key_columns(), F.octet_length(text()).alias("size")
    )


def sample_examples(
    docs: DataFrame,
    labelled_sizes: DataFrame,
    max_labels: int,
    max_texts: int,
    max_bytes: int,
) -> pa.Table:
    """Collect a stratified sample of (label, text) for the ``max_labels`` most frequent labels.

    ``labelled_sizes`` is the output of :func:`text_sizes` with a ``label`` column. Each label gets
    at most ``max_texts`` untruncated texts totalling at most ``max_bytes``. Texts are selected and
    ordered by hash, so the sample is independent of partitioning. Only the selected texts are
    shuffled and collected. Texts are deduplicated first so duplicates cannot dominate the sample.
    """
    eligible = labelled_sizes.where(
        F.col("label").isNotNull()
        & F.col("size").between(1, max_bytes * _MAX_TEXT_SHARE)
    )
    eligible = checkpoint(
        eligible.groupBy("version", "size", "label").agg(F.min("doc").alias("doc"))
    )
    sample_rate = F.least(max_texts / F.count("*"), max_bytes / F.sum("size"))
    rates = eligible.groupBy("label").agg(
        F.count("*").alias("count"), sample_rate.alias("fitting")
    )
    rates = rates.orderBy(F.desc("count"), "label").limit(max_labels)

    # Downsample to a small set of IDs and sizes, then apply the exact limits on the driver.
    with_draws = eligible.withColumn("draw", deterministic_uniform(0, *DOC_KEY)).join(
        F.broadcast(rates), "label"
    )
    downsampled = with_draws.where(F.col("draw") < _OVERSAMPLING * F.col("fitting"))
    ordered = downsampled.orderBy(F.col("draw") / F.col("fitting"), *DOC_KEY, "label")
    candidates = ordered.limit(_OVERSAMPLING * max_labels * max_texts).toArrow()
    sizes_by_label = candidates.to_pandas().groupby("label")["size"]
    within_budget = (sizes_by_label.cumcount() < max_texts) & (
        sizes_by_label.cumsum() <= max_bytes
    )
    sampled_keys = candidates.filter(pa.array(within_budget, pa.bool_())).select(
        [*DOC_KEY, "label", "draw"]
    )
    sampled_keys = docs.sparkSession.createDataFrame(sampled_keys)

    texts = select_keyed_texts(docs).join(F.broadcast(sampled_keys), DOC_KEY)
    examples = (
        texts.select("draw", "label", valid_text().alias("text")).distinct().toArrow()
    )
    return examples.sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    ).drop_columns("draw")
