"""The corpus pipeline on small made-up tables, and every operator on tables without rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditreg.llm import (bpe, decontamination, embeddings, licenses, line_dedup, personal_data, quality, simhash,
                           toxicity, url_filter)

WORDS = [a + b for a in "river stone cloud field tower".split() for b in "a b c d e f g h".split()]
# Names that the operators use for columns of their own.
CLASHING = ["n_lines", "text_score", "component_id", "n_hit", "_id", "key"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
FOOTER = "Subscribe to our made-up newsletter"


def write_tables(spark, folder, texts, passage="", ids=None):
    rows = [(i, t, "en", None if i == 3 else "web", len(t or ""), *(f"{c} {i}" for c in CLASHING))
            for i, t in zip(ids or range(len(texts)), texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, len(texts), 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_extra_columns_stay(spark, work_dir):
    r = random.Random(11)
    own = [" ".join(r.choices(WORDS, k=60)) for _ in range(30)]
    passage = " ".join(r.choices(WORDS, k=20))
    texts = [f"{t}\n{FOOTER}" for t in own] + [own[4], f"{own[5][:80]} {passage}", None, ""]
    tables = write_tables(spark, os.path.join(work_dir, "tables"), texts, passage)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {x.doc_id: x for x in docs.collect()}
    assert all(x[c] == f"{c} {i}" for rows in kept.values() for i, x in rows.items() for c in CLASHING)
    everything = set(range(len(texts)))
    assert set(kept["quality classifier"]) == set(kept["line dedup"]) == everything
    assert [kept["line dedup"][i].text for i in range(30)] == own
    assert all(x.n_chars == len(x.text) for x in kept["line dedup"].values() if x.text is not None)
    # The copy of document 4 goes, as does the empty text beside the null one.
    assert set(kept["near-duplicates"]) == everything - {30, 33}
    assert set(kept["decontamination"]) == everything - {30, 31, 33}
    tokens = {x.doc_id: x for x in corpus_pipeline.run(spark, tables).collect()}
    assert set(tokens) == set(kept["decontamination"])
    assert tokens[32].token_ids == [] and tokens[0].key == "key 0" and len(tokens[0].token_ids) > 60


@pytest.mark.parametrize("texts, ids", [([], []), ([None, "", "a b"], [None, None, 1])])
def test_pipeline_without_rows_labels_or_ids(spark, work_dir, texts, ids):
    tables = write_tables(spark, os.path.join(work_dir, "tables"), [])
    rows = [(i, t) + (None,) * (3 + len(CLASHING)) for i, t in zip(ids, texts)]
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{tables}/documents.parquet")
    tokens = corpus_pipeline.run(spark, tables)
    assert tokens.count() == len(texts) and "token_ids" in tokens.columns


def test_operators_on_tables_without_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string")
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    results = [
        simhash.near_duplicates(docs),
        line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs)),
        embeddings.near_duplicate_vectors(vectors, 0.9),
        quality.score(docs, quality.fit(docs, labels)),
        personal_data.find_personal_data(docs),
        url_filter.filter_urls(pages, [], F.col("host") == "a"),
        toxicity.score(docs, toxicity.fit(docs, labels)),
        decontamination.find_benchmark_passages(docs, items, 13),
        licenses.scan_licenses(docs),
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
    ]
    assert [r.count() for r in results] == [0] * 10


def test_no_benchmark_leaves_documents_clean(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, items, 13)
    assert found.where(~decontamination.is_contaminated()).count() == 2
