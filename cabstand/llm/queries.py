"""Queries that run each corpus operator on a dataset's `documents` table with production settings.

Large outputs, such as token ids and texts, are reported as digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.bpe import BytePairCodec
from cabstand.llm.katz import KatzModel
from cabstand.llm.language_id import LanguageIdentifier
from cabstand.llm.near_duplicates import NearDuplicates
from cabstand.llm.packing import pack_documents
from cabstand.llm.quality_classifier import MIN_SCORE, QualityClassifier
from cabstand.llm.quality_rules import QualityRules
from cabstand.llm.repeated_spans import remove_repeated_spans
from cabstand.llm.token_store import TokenStore
from cabstand.llm.tokenizing import ID_TYPE, DocumentEncoder, tokenizer_path
from cabstand.sources.dataset import read_table
from cabstand.sources.filesystem import create_scratch_folder

EOS_TOKEN_ID = 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text` and any metadata columns."""
    return read_table(spark, data_dir, "documents")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`.

    A null id belongs to no fold.
    """
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit a classifier on the dataset's documents and `labels`, holding out one of five folds."""
    labels_df = read_table(spark, data_dir, "labels")
    return QualityClassifier.fit(
        read_documents(spark, data_dir), labels_df.filter(~in_fold(0, 5))
    )


def load_packing_encoder() -> DocumentEncoder:
    """Load the tokenizer used for packed training sequences."""
    return DocumentEncoder(tokenizer_path("byte_bpe_50k.json"), EOS_TOKEN_ID)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class (five-word shingles, similarity >= 0.8)."""
    return NearDuplicates().classes(read_documents(spark, data_dir))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 200+ bytes; return per-document counts and a digest of the rest."""
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "document.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model fitted on six of seven folds."""
    model, scores_df = KatzModel.fit_and_score(
        read_documents(spark, data_dir), ~in_fold(2, 7)
    )
    held_out = (~F.col("trained")).alias("held_out")
    train_tokens = F.lit(model.unigram.total).cast("long").alias("train_tokens")
    return scores_df.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network fitted on three of four folds."""
    docs_df = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predicted = (
        LanguageIdentifier.fit(docs_df.filter(~held_out))
        .predict("text")
        .alias("predicted")
    )
    return docs_df.select("doc_id", held_out, predicted).select(
        "doc_id", "held_out", "predicted.*"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, with `predicted` set to 1 if it meets `MIN_SCORE`."""
    docs_df = read_documents(spark, data_dir)
    score = train_quality_classifier(spark, data_dir).score("text").alias("score")
    scored_df = docs_df.select("doc_id", in_fold(0, 5), score)
    return scored_df.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and line counts, content share and quality rule verdict."""
    docs_df = read_documents(spark, data_dir)
    verdict = QualityRules.fit(docs_df).judge("text").alias("verdict")
    return docs_df.select("doc_id", verdict).select("doc_id", "verdict.*")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return codec.round_trip(read_documents(spark, data_dir)).select(
        "doc_id",
        F.expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, read each document back by index, and return its offset and checksum."""
    store_dir = create_scratch_folder(spark, "tokens")
    encoder = DocumentEncoder(tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID)
    TokenStore.write(read_documents(spark, data_dir), store_dir, encoder)
    tokens_df = TokenStore.open(store_dir).read(spark)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a 2,048-token sequence and its checksum."""
    pieces_df = pack_documents(read_documents(spark, data_dir), load_packing_encoder())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
