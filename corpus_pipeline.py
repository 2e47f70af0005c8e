"""Pipeline from raw documents to a tokenized training mix. Part of the optional subpackage ``termwise.llm``.

Every stage takes the Spark session, the previous stage's output, and the data directory.
All but the last preserve the input schema. Empty input produces empty output.
Stages that pass text to Python workers leave the session configured for small Arrow batches, because
their results are evaluated lazily. :func:`run` restores the setting. Each stage first releases freed
native memory, so that it does not accumulate over a long session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm import bpe
from termwise.llm.corpus import (
    BATCH_BYTES_SETTING,
    read_corpus_table,
    use_small_batches,
)
from termwise.llm.credentials import redact_secrets
from termwise.llm.jaccard import JaccardJoin
from termwise.llm.queries import TRAINING_MIX, VOCABULARY_FILE, learn_corpus_lexicon
from termwise.llm.toxicity import drop_toxic
from termwise.session import release_native_memory
from termwise.sources.storage import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels in ``sf_dir``.

    Null, empty and duplicate non-toxic texts are kept.
    """
    release_native_memory(spark)
    use_small_batches(spark)
    return drop_toxic(docs, learn_corpus_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    release_native_memory(spark)
    use_small_batches(spark)
    return JaccardJoin().deduplicate(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their associated values. All rows are kept, and texts without secrets are unchanged."""
    release_native_memory(spark)
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents to meet each source's target. Texts with no words are dropped."""
    release_native_memory(spark)
    return TRAINING_MIX.draw(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the SHA-256 of the decoded text for every row.

    Null text produces no tokens.
    """
    release_native_memory(spark)
    use_small_batches(spark)
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    decoded = bpe.decode(F.col("ids"), vocabulary)
    return bpe.encode(docs, vocabulary).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "decoded_sha256": F.sha2(decoded, 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_credentials),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)
    try:
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, original_batch_bytes)
    return docs
