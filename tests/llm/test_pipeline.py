import hashlib
import shutil
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from termwise.llm.corpus import read_corpus_table
from termwise.sources.storage import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, get_sample_folder, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def run_stages(spark, docs, folder):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, folder), name)
    return results


def test_every_stage_applies_to_edge_case_rows(spark):
    # The insults and the token are synthetic test data.
    toxic = "you stupid idiot, you pathetic loser"
    secret = "token=abcdefghijklmnop ends"
    texts = [
        None,
        "",
        generate_text(1, 50_000),
        generate_text(1, 49_000),
        toxic,
        secret,
    ]
    rows = [{"doc_id": i, "text": text} for i, text in enumerate(texts)] + [
        {"text": "twice", "source": "b"}
    ] * 2
    docs = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    *stage_dfs, tokens_df = run_stages(
        spark, docs, get_sample_folder("sf0.01")
    ).values()

    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    ids = [[doc_id for (doc_id,) in collect_tuples(df, "doc_id")] for df in stage_dfs]
    assert ids[:3] == [
        [None, None, 0, 1, 2, 3, 5],
        [None, 0, 1, 2, 5],
        [None, 0, 1, 2, 5],
    ]
    assert collect_tuples(stage_dfs[2].filter("doc_id = 5"), "text", "n_chars") == [
        ("[REDACTED] ends", 15)
    ]
    mixed_texts = [text for (text,) in collect_tuples(stage_dfs[3], "text")]
    assert sum(len(text.split()) for text in mixed_texts) == pytest.approx(
        1.5 * 50_003, abs=1
    )
    assert collect_tuples(tokens_df, "decoded_sha256") == sorted(
        (hashlib.sha256(text.encode()).hexdigest(),) for text in mixed_texts
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    folder = get_sample_folder("sf0.001")
    read_corpus_table(spark, folder, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shutil.copy(f"{folder}/labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_stages_limit_arrow_batch_size(spark, configure):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    configure("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    docs = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('word ', 4000) AS text"
    )
    corpus_pipeline.tokenize(spark, docs.limit(1), "")
    batch_sizes = [
        size for (size,) in docs.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 3_000_000


def test_freed_native_memory_is_released_to_os(spark):
    def get_rss_mb():
        status = Path(
            f"/proc/{spark.sparkContext._gateway.proc.pid}/status"
        ).read_text()
        return int(status.partition("RssAnon:")[2].split()[0]) >> 10

    # Each compressor allocates about 70 KB off-heap. Leaving some open stops the allocator from trimming automatically.
    deflater_cls = spark._jvm.java.util.zip.Deflater
    compressors = [deflater_cls() for _ in range(1500)]
    for i, compressor in enumerate(compressors, 1):
        if i % 20:
            compressor.end()
    rss_before = get_rss_mb()
    corpus_pipeline.release_native_memory(spark)
    assert rss_before - get_rss_mb() > 40
