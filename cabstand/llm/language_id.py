"""Language identification using a bidirectional GRU over lower-cased bytes.

The network predicts language probabilities for every byte, and these are mean-pooled per text.
Texts are split into consecutive windows, so hundreds of windows are processed in one vectorised
operation and working memory per step does not grow with text length.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    flatten,
    lengths_to_segment_ids,
    concat_ranges,
    struct_array,
)
from cabstand.llm.gru import ByteGru, extract_padded_windows
from cabstand.llm.runtime import map_blocks, to_utf8_bytes
from cabstand.llm.sampling import collect_sample

UNDETERMINED = "und"
WINDOW_BYTES = 256
_WINDOW_BATCH_SIZE = 384
_TRAINING_BYTES, _TRAINING_WINDOWS = 40, 96
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. Prediction reads only the text and needs no shuffle."""

    languages: list[str]
    network: ByteGru

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 6_000,
        max_characters: int = 1_000,
        hidden_size: int = 12,
        steps: int = 250,
    ) -> Self:
        """Train on `text` and `lang` from a language-balanced sample of up to `max_documents` rows.

        Each row contributes an excerpt of at most `max_characters`, starting at an offset derived
        from the text's hash. Rows with a null language or no letters in the excerpt are skipped.
        """
        labelled_df = docs.filter(F.isnotnull("lang")).select("lang", "text")
        max_start = F.greatest(F.length("text") - max_characters, F.lit(0)) + 1
        excerpt = F.substring(
            "text", F.pmod(F.hash("text"), max_start) + 1, F.lit(max_characters)
        )
        columns = {"lang": F.col("lang"), "excerpt": to_utf8_bytes(F.lower(excerpt))}
        raw_sample = collect_sample(
            labelled_df, max_documents, F.col("text"), "lang", **columns
        )
        sample = [row for row in raw_sample if _has_letter(row.excerpt)]

        languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
        data, offsets = flatten(pa.array([row.excerpt for row in sample], pa.binary()))
        sizes = np.diff(offsets)
        rng = np.random.default_rng(0)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            indices = rng.integers(len(sample), size=_TRAINING_WINDOWS)
            lengths = np.minimum(sizes[indices], _TRAINING_BYTES)
            starts = offsets[indices] + rng.integers(sizes[indices] - lengths + 1)
            return extract_padded_windows(data, starts, lengths), labels[indices]

        network = ByteGru.initial(hidden_size, len(languages), rng)
        network.train(sample_batch, steps if sample else 0)
        return cls(languages.tolist(), network)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities for each lower-cased text, averaged over all its bytes."""
        data, offsets = flatten(texts)
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_ids = lengths_to_segment_ids(window_counts)
        starts = offsets[text_ids] + concat_ranges(0, window_counts) * WINDOW_BYTES
        lengths = np.minimum(offsets[text_ids + 1] - starts, WINDOW_BYTES)
        by_length = np.argsort(-lengths, kind="stable")
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(by_length), _WINDOW_BATCH_SIZE):
            indices = by_length[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            byte_probs = self.network.probabilities(
                extract_padded_windows(data, starts[indices], lengths[indices])
            )
            np.add.at(sums, text_ids[indices], byte_probs.sum(axis=0).T)
        return sums / np.maximum(np.diff(offsets), 1)[:, None]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language (`lang_pred`) and its probability (`score`).

        The result is `und` with score 0 if the text is null or has no letters, or if there was no
        training data. Ties resolve to the language that sorts first.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )

        def predict_language(texts: pa.Array) -> pa.Array:
            probs = self.probabilities(texts)
            has_letter = np.array([_has_letter(text) for text in texts.to_pylist()])
            predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
            return struct_array(
                lang_pred=np.where(has_letter, predictions, UNDETERMINED),
                score=np.minimum(probs.max(axis=1), 1) * has_letter,
            )

        return map_blocks(
            predict_language,
            "lang_pred string, score double",
            to_utf8_bytes(F.lower(text)),
        )


def _has_letter(text: bytes) -> bool:
    return _LETTER.search(text.decode(errors="replace")) is not None
