"""Queries that apply each corpus operator to a full table in a data directory, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm import bpe, credentials, urls
from termwise.llm.chunking import remove_repeated_passages
from termwise.llm.corpus import select_id_and_text, in_fold, read_corpus_table
from termwise.llm.jaccard import JaccardJoin
from termwise.llm.language import train_language_model
from termwise.llm.lexicon import Lexicon
from termwise.llm.mixing import Mixture
from termwise.llm.neighbours import NeighbourSearch
from termwise.llm.toxicity import learn_lexicon, toxicity_score

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

TRAINING_MIX = Mixture(weights=(3, 1, 2), volume=1.5, max_epochs=2)

LISTED_URL_RULES = {
    "com/": urls.ALLOW,
    "example.com/en/": urls.BLOCK,
    "www.example.com/en/": urls.ALLOW,
    "net/es/": urls.BLOCK,
    "net/fr/": urls.BLOCK,
}

# (fold, number of folds) of the documents held out from each model's training set for evaluation.
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_HOLDOUT = (2, 4)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourSearch(k=20).search(
        embeddings, embeddings.filter("vec_id % 20 = 0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with its source's size and target."""
    return TRAINING_MIX.allocate(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per strong rule, a digest of those spans, and all detected spans."""
    strong_kinds = [rule.name for rule in credentials.CREDENTIAL_RULES if rule.strong]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = select_id_and_text(read_corpus_table(spark, data_dir, "documents"))
    score = toxicity_score("text", learn_corpus_lexicon(spark, data_dir))
    scored_df = docs.select(
        "doc_id",
        in_fold("doc_id", *TOXICITY_HOLDOUT).alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn("predicted", F.expr("int(score >= 0.5)"))


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labels in a data directory, excluding the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HOLDOUT)
    )
    return learn_lexicon(read_corpus_table(spark, data_dir, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its near-duplicate group at Jaccard similarity >= 0.8."""
    return JaccardJoin().groups(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occur in a document with a lower id, and report what was removed."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(VOCABULARY_FILE)
    return bpe.encode(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence and family, and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_HOLDOUT)
    prediction = train_language_model(docs.filter(~held_out)).identify("text")
    predictions_df = select_id_and_text(docs).select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.family"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the listed URL rules, falling back to rules mined from their verdicts."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return urls.classify_urls(
        pages,
        LISTED_URL_RULES,
        urls.mine_rules(urls.apply_listed_rules(pages, LISTED_URL_RULES)),
    )
