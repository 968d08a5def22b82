"""Extract the main text of web pages using a graphical model over their DOM trees.

Each element and text block has a binary label: content or boilerplate. Sum-product message passing
computes each block's exact marginal, combining evidence from containers and their children.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from cohortml.llm import arrays
from cohortml.llm.documents import sample_by_hash
from cohortml.llm.page_features import extract_page_features
from cohortml.llm.tree_model import TreeModel, fit_tree_model

# Keep batches small: parsed pages are Python objects, and much larger than their HTML source.
_BATCH_BYTES = 1 << 20


def fit_extractor(labelled_df: DataFrame, max_pages: int = 1_000) -> TreeModel:
    """Train on a sample of at most ``max_pages`` rows of ``html`` and its main ``text``.

    A block is labelled as content if it matches a line of ``text``, and an element if it contains
    such a block. Rows with a null in either column are skipped; at least one row must remain.
    """
    valid_df = labelled_df.select("html", "text").dropna()
    sample = sample_by_hash(valid_df, struct("html", "text"), max_pages).collect()
    if not sample:
        raise ValueError("There is no labelled page to train on")
    pages = extract_page_features([row.html for row in sample])
    content_lines = [set(row.text.split("\n")) - {""} for row in sample]
    page_indices = arrays.lengths_to_parent_indices(np.diff(pages.offsets))
    is_content = [
        text in content_lines[page_idx]
        for text, page_idx in zip(pages.texts, page_indices)
    ]
    labels = np.minimum(pages.forest.subtree_sums(is_content), 1)
    return fit_tree_model(pages.forest, pages.features, pages.shares, labels)


def extract_text(
    pages: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the main text of each row's full ``html``, replacing any existing one.

    The text consists of the blocks with a content probability of at least ``min_probability``, in
    page order, one per line. Within a block, character references are decoded and whitespace is
    collapsed; ``<br>`` ends a block. Null or empty pages, and pages without content, produce an
    empty string. Rows are processed independently, so null and duplicate ids have no effect.
    """

    @arrow_udf("string")
    def extract_text_udf(sources: pa.Array) -> pa.Array:
        batch_slices = arrays.bounded_slices(arrays.byte_lengths(sources), _BATCH_BYTES)
        text_batches = (
            _extract_main_texts(sources[rows], model, min_probability)
            for rows in batch_slices
        )
        return pa.concat_arrays(
            [pa.array(texts, pa.string()) for texts in text_batches]
        )

    return pages.withColumn("text", extract_text_udf(col("html").cast("string")))


def _extract_main_texts(
    sources: pa.Array, model: TreeModel, min_probability: float
) -> Iterator[str]:
    pages = extract_page_features(sources.to_pylist())
    content_mask = (
        model.marginals(pages.forest, pages.features, pages.shares) >= min_probability
    )
    blocks = [
        text if is_content else ""
        for text, is_content in zip(pages.texts, content_mask.tolist())
    ]
    for start, end in zip(pages.offsets, pages.offsets[1:]):
        yield "\n".join(filter(None, blocks[start:end]))
