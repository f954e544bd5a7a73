"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own features and those of its two neighbours. A document's score is
the length-weighted mean of its lines' probabilities of being good, i.e. its expected fraction of
good text.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.crf import LinearChainCrf
from cabstand.llm.lines import (
    Lines,
    parse_features,
    extract_training_features,
    add_neighbour_features,
)
from cabstand.llm.runtime import map_blocks, to_utf8_bytes
from cabstand.llm.sampling import collect_sample
from cabstand.operators.frames import create_literal_df
from cabstand.schemas import LONG, build_schema

MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. Scoring reads only the text and needs no shuffle."""

    model: LinearChainCrf

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_documents: int = 3_000,
        max_lines: int = 64,
    ) -> Self:
        """Fit on up to `max_documents` labelled documents, using up to `max_lines` lines from each.

        `labels_df` has `doc_id` and `quality` (1 for good, 0 for bad). Other values and null ids
        are ignored, and conflicting labels resolve to 0. Lines inherit their document's label.
        Documents are concatenated in pairs so that the model also sees good-to-bad transitions.
        """
        doc_id = F.col("doc_id").cast("long")
        quality = F.col("quality").cast("long")
        valid_labels_df = labels_df.filter(doc_id.isNotNull() & quality.isin(0, 1))
        label_rows = collect_sample(
            valid_labels_df, max_documents, doc_id, doc_id=doc_id, quality=quality
        )
        sampled_labels_df = create_literal_df(
            docs_df.sparkSession, label_rows, build_schema(doc_id=LONG, quality=LONG)
        )
        labelled_df = docs_df.select("doc_id", "text").join(
            F.broadcast(sampled_labels_df), "doc_id"
        )
        line_features = extract_training_features("text", max_lines)
        sample = collect_sample(
            labelled_df, max_documents, doc_id, quality=quality, lines=line_features
        )

        features, offsets = parse_features([row.lines for row in sample])
        line_labels = np.repeat([row.quality for row in sample], np.diff(offsets))
        chain_offsets = np.append(offsets[:-1:2], offsets[-1])
        return cls(
            LinearChainCrf.fit(
                add_neighbour_features(features, chain_offsets),
                line_labels,
                chain_offsets,
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return a quality score between 0 and 1.

        Null text and text with no words score 0. If the model was fitted without any labels, all
        other text scores 0.5.
        """

        def quality_score(texts: pa.Array) -> pa.Array:
            lines = Lines(texts)
            features = add_neighbour_features(lines.features(), lines.first)
            return pa.array(
                lines.weighted_mean(self.model.marginals(features, lines.first))
            )

        return map_blocks(quality_score, "double", to_utf8_bytes(text))

    def keep_good(self, docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows whose `text` scores at least `min_score`.

        Duplicate rows are either all kept or all dropped.
        """
        return docs_df.filter(self.score("text") >= min_score)
