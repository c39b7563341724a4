"""Report queries that apply the corpus operators to a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from pitchledger.llm.contamination import find_contamination
from pitchledger.llm.language_model import KneserNey
from pitchledger.llm.languages import LanguageIdentifier
from pitchledger.llm.mixing import assign_round_robin_weights, plan_mixture
from pitchledger.llm.near_duplicates import find_duplicate_groups
from pitchledger.llm.neighbours import VectorIndex
from pitchledger.llm.personal_data import PII_KINDS, with_personal_data
from pitchledger.llm.quality import QualityClassifier
from pitchledger.llm.toxicity import ToxicityModel
from pitchledger.sources.files import read_parquet
from pitchledger.sources.tables import table_path

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return read_parquet(spark, table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the labels table."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_duplicate_groups(read_corpus_table(spark, sf_dir, "documents")).drop(
        "n_rows"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and with which items."""
    tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's PII spans. Per-kind counts and the digest exclude obfuscated spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return with_personal_data(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on 80% of the labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = QualityClassifier.fit(
        docs, read_labels(spark, sf_dir, "quality").where(~held_out)
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.where(col("vec_id") % 100 == 0))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture the same size as the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_mixture(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 80% of the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = KneserNey.fit(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected toxicity severity and whether it should be rejected."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(docs, read_labels(spark, sf_dir, "toxic"))
    return model.grade(docs).select("doc_id", "severity", "grade", "p_toxic", "toxic")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
