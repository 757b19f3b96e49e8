"""The operators applied to whole tables in a folder, with production settings.

Every job takes a session and the folder of Parquet tables, and returns a small row per
document, vector or page: ids, counts, scores and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditreg.llm import (bpe, decontamination, embeddings, licenses, line_dedup, mixing, personal_data, phrases,
                           quality, simhash, toxicity, url_filter, whitening)
from creditreg.llm.running import running_totals

URL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]
# Categories of sites that are of no use as training text, as whole words of a host between dots and hyphens.
BLOCKED_HOST_WORDS = "ads|adult|bets|casino|pills|porn|spam"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document (3-word shingles, 2 bits)."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it loses when lines found in 10 or more documents go everywhere."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, min_docs=10, keep_first=False))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more, whatever their labels."""
    return embeddings.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"), cosine=0.9)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from both views and combined, and whether it is accepted."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    scored = quality.score(docs, quality.fit(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", "text_score", "page_score", "quality_score",
                         (F.col("quality_score") >= 0.5).alias("accepted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of personal data in every document; account numbers come on top of the four base kinds.

    ``scores`` tells for each of ``spans`` how likely it is, from its kind and the words before it.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs).select("doc_id", "personal_data")
    base = ["email", "ip", "card", "phone"]
    spans = F.col("personal_data")
    return found.select(
        "doc_id",
        *(F.size(personal_data.of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(personal_data.span_list(personal_data.of_kinds(spans, base)), 256).alias("base_sha256"),
        personal_data.span_list(spans).alias("spans"), F.transform(spans, lambda s: s.score).alias("scores"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked: by rules first, then by a list of unwanted hosts."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    unwanted = F.col("host").rlike(rf"(?:^|[.-])(?:{BLOCKED_HOST_WORDS})(?:[.-]|$)")
    return url_filter.filter_urls(pages, URL_RULES, unwanted).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids is held out: their labels are never learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), F.size("toxic_sentences").alias("n_toxic_sentences"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it repeats benchmark items in windows of 13 words, and which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, _table(spark, tables_dir, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document, with how much of each notice's wording was found and where."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's BPE token ids, and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; by default the folder named by ``TOKENIZER_DIR``.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.token_digests(bpe.decode(bpe.encode(docs, vocabulary).drop("token_offsets"), vocabulary))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of every document; the sources weigh 5, 2 and 1 in turn by name."""
    sizes = mixing.document_sizes(_table(spark, tables_dir, "documents"))
    ranked = running_totals(sizes.select("source").distinct(), [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    weights = ranked.select("source", F.element_at(F.lit([5, 2, 1]), (F.col("place") % 3 + 1).cast("int")).alias("weight"))
    return mixing.mix_sources(sizes, weights, max_repeats=3).select("doc_id", "size", "source_size", "target", "taken")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest components of all distinct ones, a row per vector and component."""
    rows = whitening.whole_vectors(_table(spark, tables_dir, "embeddings"))
    model = whitening.fit(rows, components=16)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.lit([float(e) for e in model.explained]) if len(model.explained) else F.array().cast("array<double>")
    return (whitening.whiten(rows, model)
            .select("vec_id", "distance", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.centre.n).cast("long").alias("n"),
                    F.col("distance").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of 2 to 5 words of every language, among those that occur 100 times or more."""
    return phrases.collocations(_table(spark, tables_dir, "documents"), min_count=100, longest=5, top=2000)
