"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask, resample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from pitchledger.llm.contamination import drop_contaminated
from pitchledger.llm.mixing import assign_round_robin_weights, mix_sources
from pitchledger.llm.near_duplicates import drop_near_duplicates
from pitchledger.llm.personal_data import detect_personal_data
from pitchledger.llm.queries import SOURCE_WEIGHTS, read_corpus_table, read_labels
from pitchledger.llm.toxicity import ToxicityModel
from pitchledger.sources.files import write_parquet
from pitchledger.sources.storage import new_workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it flags.

    All documents are kept if there are no toxic training examples.
    """
    model = ToxicityModel.fit(docs, read_labels(spark, sf_dir, "toxic"))
    return docs.where(~model.rejects())


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id.

    Documents with no words are kept; rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for the modified rows."""
    masked = detect_personal_data()["masked"]
    return docs.withColumns(
        {
            "text": coalesce(masked, "text"),
            "n_chars": coalesce(length(masked), "n_chars"),
        }
    )


def weigh_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, adding a ``copy`` column."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", weigh_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Extra columns pass through unchanged, and an empty table produces an empty mix.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs
