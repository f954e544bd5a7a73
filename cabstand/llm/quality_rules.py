"""Quality rules that need no labels: two fixed thresholds, then a minimum share of content.

Heuristics label the lines that are clearly prose or clearly boilerplate. A conditional random field
is trained on these seed labels, with all other lines left unlabelled. Viterbi decoding then labels
every line of every document, using the neighbouring lines as context.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import struct_array
from cabstand.llm.crf import UNLABELLED, LinearChainCrf
from cabstand.llm.lines import (
    FEATURES,
    Lines,
    line_size,
    parse_features,
    extract_training_features,
    add_neighbour_features,
)
from cabstand.llm.runtime import map_blocks, to_utf8_bytes
from cabstand.llm.sampling import collect_sample

BOILERPLATE, CONTENT = 0, 1
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
# A line with at least this many words counts as a sentence regardless of how it ends.
SENTENCE_WORDS = 20
# A line above any of these thresholds is clearly boilerplate; clean prose is below half of each.
BOILERPLATE_SHARES = {
    "symbols": 0.08,
    "exclamations": 0.1,
    "capitals": 0.4,
    "digits": 0.4,
    "punctuation": 0.3,
    "letterless_words": 0.4,
    "stuttered_words": 0.4,
}
_VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double"
)


def seed_labels(features: np.ndarray) -> np.ndarray:
    """Label clean sentences `CONTENT`, noise and menus `BOILERPLATE`, and the rest `UNLABELLED`."""
    columns = dict(zip(FEATURES, features.T))
    max_ratio = np.max(
        [columns[name] / limit for name, limit in BOILERPLATE_SHARES.items()], axis=0
    )
    is_sentence = (columns["ends_sentence"] > 0) | (
        columns["size"] >= line_size(SENTENCE_WORDS)
    )
    is_repeated = columns["repeated_line"] > 0
    is_navigation = ~is_sentence & (is_repeated | (columns["capitalised_words"] >= 0.5))
    is_prose = is_sentence & ~is_repeated & (max_ratio < 0.5)
    return np.select(
        [(max_ratio > 1) | is_navigation, is_prose], [BOILERPLATE, CONTENT], UNLABELLED
    )


@dataclass(frozen=True)
class QualityRules:
    """Quality rules with a fitted line model. Evaluation reads only the text and needs no shuffle."""

    model: LinearChainCrf
    min_content_share: float = MIN_CONTENT_SHARE

    @classmethod
    def fit(
        cls, docs_df: DataFrame, max_documents: int = 2_000, max_lines: int = 64
    ) -> Self:
        """Fit on up to `max_documents` documents, using up to `max_lines` lines from each."""
        row_key = F.struct("doc_id", "text")
        line_features = extract_training_features("text", max_lines)
        sample = collect_sample(
            docs_df.select("doc_id", "text"),
            max_documents,
            row_key,
            lines=line_features,
        )
        features, offsets = parse_features([row.lines for row in sample])
        labels = seed_labels(features)
        return cls(
            LinearChainCrf.fit(
                add_neighbour_features(features, offsets), labels, offsets
            )
        )

    def judge(self, text: Column | str) -> Column:
        """Return a struct of text metrics and the verdict. Null is treated as empty and fails.

        `n_dup_lines` counts lines that contain a word and duplicate an earlier line.
        `n_repeat_words` counts words in 5-grams that occur more than once. A text is `base_failed`
        if it has fewer than 10 words or more than 20% repeated words. Otherwise it is `kept` if its
        `content_share`, measured in characters, is at least `min_content_share`.
        """

        def quality_verdict(texts: pa.Array) -> pa.Array:
            lines = Lines(texts)
            labels = self.model.viterbi(
                add_neighbour_features(lines.features(), lines.first), lines.first
            )
            content_share = lines.weighted_mean(labels == CONTENT)
            n_words = lines.totals("words")
            n_repeat_words = lines.totals("repeated_words")
            base_failed = (n_words < MIN_WORDS) | (
                100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
            )
            return struct_array(
                n_words=n_words,
                word_chars=lines.totals("characters"),
                n_symbols=lines.totals("symbols"),
                n_dup_lines=lines.totals("repeated_line"),
                n_repeat_words=n_repeat_words,
                base_failed=base_failed,
                kept=~base_failed & (content_share >= self.min_content_share),
                content_share=content_share,
            )

        return map_blocks(quality_verdict, _VERDICT_SCHEMA, to_utf8_bytes(text))

    def keep_content(self, docs_df: DataFrame) -> DataFrame:
        """Filter to rows whose `text` passes the rules.

        Duplicate rows are either all kept or all dropped.
        """
        return docs_df.filter(self.judge("text")["kept"])
