"""Each operator against a plain Python version, on small made-up rows with nulls, repeats and odd texts."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from creditreg.llm import (bpe, decontamination, embeddings, jobs, licenses, line_dedup, personal_data, quality, simhash,
                           toxicity, url_filter)
from creditreg.llm.words import words

# Made up for these tests; the extra columns clash with names that operators use themselves.
EXTRA = "n_words int, licenses string, key string, n_lines string"
WORDS = "the of and a to river stone cloud été Ärger 42 x".split()


def documents(spark, texts, ids=None):
    rows = [(i, t, 7, "x", "y", "z") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {EXTRA}").repartition(3)


def made_up_texts(seed, n=60):
    r = random.Random(seed)
    texts = [" ".join(r.choices(WORDS, k=r.randrange(1, 40))) for _ in range(n)]
    copies = [t.replace("stone", "Stone", 1) + r.choice(["", " end", "\n"]) for t in texts[:20]]
    return [*texts, *copies, *texts[:5], None, "", " \n\t", "word", "long " * 30_000]


def roots(n, links):
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


@pytest.mark.parametrize("bucket_rows", [0, 48])
def test_simhash_groups_equal_all_pairs(spark, bucket_rows):
    r = random.Random(5)
    seeds = [r.getrandbits(64) for _ in range(8)]
    values = {s ^ sum(1 << b for b in r.sample(range(64), r.randrange(4))) for s in seeds for _ in range(25)}
    fps = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in fps], "fp long")
    found = simhash.similar_fingerprints(frame, 2, bucket_rows=bucket_rows).collect()
    place = {v: i for i, v in enumerate(fps)}
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(bits(p.a, p.b) <= 2 for p in found)
    close = [(i, j) for i in range(len(fps)) for j in range(i) if bits(fps[i], fps[j]) <= 2]
    assert roots(len(fps), [(place[p.a], place[p.b]) for p in found]) == roots(len(fps), close)


def test_near_duplicate_documents(spark):
    texts = made_up_texts(1)
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t, 3) for t in texts]
    assert [got[i].fp & (1 << 64) - 1 for i in range(len(texts))] == prints
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert [got[i].component_id for i in range(len(texts))] == roots(len(texts), close)
    assert simhash.near_duplicates(documents(spark, [None]).limit(0)).count() == 0


def test_repeated_lines(spark):
    lines = ["Same line", " same LINE\t", "É", "é", "", "  ", "own"]
    r = random.Random(2)
    texts = ["\n".join(r.choices(lines, k=r.randrange(1, 90))) for _ in range(12)] + [None, "", "own\nown"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, 12, keep_first=False)).collect()}
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\f\r"))
    keys = [{key(x) for x in (t or "").split("\n")} for t in texts]
    for i, t in enumerate(texts):
        kept = [x for x in (t or "").split("\n") if not key(x) or sum(key(x) in k for k in keys) < 12]
        assert (got[i].text or "") == "\n".join(kept)
        assert got[i].n_dropped == (t or "").count("\n") + 1 - len(kept)
    first = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs, 2)).select(F.explode(F.split("text", "\n")).alias("x"))
    assert sorted(map(key, (r.x for r in first.collect() if key(r.x)))) == ["own", "same line", "É", "é"]


def test_near_duplicate_vectors(spark):
    r = np.random.default_rng(3)
    centres = r.standard_normal((30, 16))
    vectors = [(c + 0.15 * r.standard_normal(16)).tolist() for c in centres for _ in range(8)]
    vectors += vectors[:5] + [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {x.vec_id: x for x in embeddings.near_duplicate_vectors(frame, 0.9, tile_rows=20).collect()}
    units = np.array(vectors[:245])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    wanted = (units @ units.T >= 0.9).sum(1) - 1
    links = np.array([got[i].n_links for i in range(245)])
    assert (links <= wanted).all() and links.sum() >= 0.95 * wanted.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(245, len(vectors)))
    assert got[240].component_id == got[0].component_id


def test_vectors_of_very_large_and_small_numbers_link(spark):
    vectors = [[1.0, 2.0], [1e200, 2e200], [1e-200, 2e-200], [5e-324, 1e-323], [2e200, -1e200], [1e308, float("inf")]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = embeddings.near_duplicate_vectors(frame, 0.9).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in got] == [(3, 0)] * 4 + [(0, 4), (0, 5)]


def test_quality_learns_and_separates(spark):
    r = random.Random(4)
    good = [" ".join(r.choices(WORDS, k=60)) for _ in range(150)]
    bad = [" ".join(w + "$$$" for w in r.choices(WORDS, k=60)) for _ in range(50)]
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)] + [(1, None)], "doc_id long, quality int")
    scores = {x.doc_id: x.quality_score for x in quality.score(docs, quality.fit(docs, labels)).collect()}
    held = range(1, 200, 2)
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())


def test_personal_data(spark):
    text = "Mail a@b.co, é 1.2.3.256 1.2.3.4 card 4111 1111 1111 1111 +1 (555) 123-4567 IBAN GB82 WEST 1234 5698 7654 32"
    docs = documents(spark, [text, None, "", "a@b" + ".c" * 20_000, "4111111111111112 GB83 WEST 1234 5698 7654 32"])
    got = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.value) for s in got[0]] == [
        ("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567"),
        ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert all(text[s.start:s.end] == s.value for s in got[0])
    assert got[0][0].score > personal_data.KINDS[0].score and got[0][1].score == personal_data.KINDS[1].score
    assert got[1] == got[2] == got[4] == [] and got[3][0].end == 40_003


def test_account_numbers_end_where_their_country_says(spark):
    # Example numbers from public documentation, in sentences made up for this test.
    de, gb, fr = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "FR14 2004 1010 0505 0001 3M02 606"
    texts = [f"IBAN {de} BIC COBADEFFXXX", f"{gb} 2024-05-01", f"é {de} {gb} {fr} 100 EUR", f"Room AT12 {gb} X", f"{de}1 {de[:-1]}"]
    got = {r.doc_id: r.personal_data for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    found = [[s for s in got[i] if s.kind == "iban"] for i in range(5)]
    assert [[s.value for s in spans] for spans in found] == [[de], [gb], [de, gb, fr], [gb], []]
    assert all(text[s.start:s.end] == s.value for text, spans in zip(texts, found) for s in spans)


def test_url_filter_and_cascade(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = url_filter.build_cascade(keys, F.col("key").cast("int") % 3 == 0)
    assert len(cascade.levels) > 1
    assert keys.where(cascade.has(F.col("key")) != (F.col("key").cast("int") % 3 == 0)).count() == 0
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    urls = ["http://x.A.net/en/1?q", "http://a.net/de/", "ftp://spam.org", "a.net/", None, "http://xa.net/en/", "://b.net?/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("_keys", F.lit(1))
    got = [tuple(r)[3:] for r in url_filter.filter_urls(pages, rules, F.col("host") == "spam.org").orderBy("page_id").collect()]
    assert got == [("x.a.net", "/en/1", "a.net/en/", "allow"), ("a.net", "/de/", "net/", "block"),
                   ("spam.org", "", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
                   ("xa.net", "/en/", "net/", "block"), ("b.net", "", None, "allow")]


def test_longer_host_lists_are_judged_in_shards(spark):
    pages = spark.range(4000).select(F.concat(F.lit("http://h"), F.col("id") % 2000, F.lit(".org/")).alias("url"))
    listed = F.crc32("host") % 4 == 0
    got = url_filter.filter_urls(pages, [], listed, max_listed=200)
    assert got.count() == 4000 and got.where((F.col("verdict") == "block") != listed).count() == 0


def test_a_long_list_is_one_literal(spark):
    keys = spark.range(600_000).select(F.col("id").cast("string").alias("key"))
    listed = F.col("key").cast("int") % 2 == 0
    cascade = url_filter.build_cascade(keys, listed)
    assert keys.where(cascade.has(F.col("key")) != listed).count() == 0
    assert sum(level.size for level in cascade.levels) < 600_000


def test_toxicity_learns_from_documents_and_locates_sentences(spark):
    r = random.Random(6)
    clean = lambda: ". ".join(" ".join(r.choices(WORDS, k=8)) for _ in range(5))
    texts = [clean() + (". The grumblish stone. " if i % 3 == 0 else ". ") + clean() for i in range(300)]
    docs = documents(spark, texts + [None, "", "..."])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {x.doc_id: x for x in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i].toxicity >= 0.7) == (i % 3 == 0) for i in range(200, 300))
    assert got[201].toxic_sentences == [5] and got[300].toxicity == got[301].toxicity == got[302].toxicity == 0


def test_toxicity_learns_from_long_documents(spark):
    long = "The river of stone. " * 1100
    docs = documents(spark, [long + ("The grumblish cloud." if i % 2 else "") for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    for total_chars in (16_000_000, 600_000):
        model = toxicity.fit(docs, labels, total_chars=total_chars)
        assert [toxicity.noisy_or(model.sentence_scores(t)) >= 0.7 for t in (long, long + "A grumblish river.")] == [False, True]


def test_toxicity_reads_whole_words_in_any_script():
    r = random.Random(11)
    # Made-up text: "bad" runs of characters without a meaning, inside clauses and at the ends of long words.
    for letters, bad, other in (("天地人山水火木金土日月", "龘靐齉齾", "龘齉靐齾"), ("абвгдежзик", "щъэю", "щаэб"),
                                ("", "stonecutters", "stonecuttings")):
        def clause(word):
            around = ["".join(r.choices(letters, k=12)) for _ in range(2)] if letters else ["the ", " of"]
            return around[0] + word + around[1]
        texts = [". ".join(clause(bad if i % 2 and k == 1 else other) for k in range(3)) for i in range(300)]
        model = toxicity.train(texts[:200], [i % 2 for i in range(200)])
        assert all((toxicity.noisy_or(model.sentence_scores(texts[i])) >= 0.7) == bool(i % 2) for i in range(200, 300))


@pytest.mark.parametrize("part_bytes", [8 << 20, 60])
def test_benchmark_passages_equal_all_windows(spark, part_bytes):
    r = random.Random(7)
    items = [" ".join(r.choices(WORDS, k=n)) for n in (3, 13, 20, 40)] + ["Stone river", None, "", "..."]
    texts = made_up_texts(8, 30) + [f"{r.choice(WORDS)} {items[k]} {items[3][:60]}" for k in range(5) for _ in range(4)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {x.doc_id: x for x in decontamination.find_benchmark_passages(documents(spark, texts), bench, 13, part_bytes).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for i, text in enumerate(texts[:-24] + texts[-20:]):
        i = i if i < len(texts) - 24 else i + 4
        doc, hit, found = split(texts[i]), set(), set()
        for k, item in enumerate(map(split, items)):
            n = min(13, len(item))
            windows = {tuple(item[a:a + n]) for a in range(len(item) - n + 1)} if n else set()
            for p in range(len(doc) - n + 1):
                if tuple(doc[p:p + n]) in windows:
                    hit.update(range(p, p + n))
                    found.add(str(k))
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(doc), len(hit), sorted(found))
        assert all(split(items[int(m.item_id)])[m.item_word:m.item_word + m.n_words] == doc[m.doc_word:m.doc_word + m.n_words]
                   for m in got[i].matches)


def test_licenses(spark):
    header = licenses.TEMPLATES["Apache-2.0 header"]
    texts = ["Released under the MIT License. " * 3, "intro " + header.replace("file", "work") + " end",
             "the license of the version", None, "", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [x.name for x in got[0]] == ["MIT notice"] * 3
    assert [(x.name, x.first_word) for x in got[1]] == [("Apache-2.0 header", 1)] and 0.9 < got[1][0].coverage < 1
    assert got[2] == got[3] == got[4] == [] and [x.name for x in got[5]] == ["CC-BY-NC-4.0 notice"]


def test_notices_of_other_licenses_are_not_mistaken(spark):
    notices = ["Released under the {} License.", "This work is licensed under the GNU {}General Public License, version {}.",
               "Licensed under CC {} 4.0."]
    other = [notices[0].format("Zlib"), notices[1].format("", 1), notices[1].format("Other ", 3), notices[2].format("BY-XX")]
    texts = [*other, " ".join(other), f"{other[0]} Released under the MIT License. {other[3]} Licensed under CC BY 4.0."]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert all(got[i] == [] for i in range(5))
    assert [(x.name, x.first_word, x.end_word) for x in got[5]] == [("MIT notice", 5, 10), ("CC-BY-4.0 notice", 17, 23)]


def test_whole_license_texts_are_told_apart():
    split = {name: words(text) for name, text in licenses.TEMPLATES.items()}
    phrases = {name: [words(p) for p in each] for name, each in licenses.IDENTITY.items()}
    for name, text in licenses.TEMPLATES.items():
        found = licenses.find_licenses(f"Notes on this work. {text} Closing words.", split, 0.8, phrases)
        assert [(m[0], m[1]) for m in found] == [(name, 1.0)]
    assert {"Apache-2.0", "GPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-4.0"} <= set(split)


def test_bpe_equals_the_library_and_decodes(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = bpe.read_vocabulary(path)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.open().ranks, special_tokens={})
    r = random.Random(9)
    parts = ["'", "s", "re", "ll", "d", " ", "  ", "\n", " ", "1", "²", "é", "中", "!", "😀", "　", "\x00"]
    texts = ["".join(r.choices(parts, k=r.randrange(12))) for _ in range(2000)] + [None, "", "a" * 5000, "<|endoftext|>"]
    docs = documents(spark, texts)
    vocabulary = bpe.read_vocabulary(path)
    got = {x.doc_id: x for x in bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()}
    for i, text in enumerate(texts):
        assert got[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    digests = bpe.token_digests(bpe.decode(bpe.encode(docs, vocabulary), vocabulary)).where("doc_id = 2003").first()
    assert digests.decoded_sha256 == hashlib.sha256(b"<|endoftext|>").hexdigest()


def test_benchmark_items_without_an_id(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    bench = spark.createDataFrame([(None, passage), (7, passage), (None, None)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents(spark, [passage, "other"]), bench).orderBy("doc_id").collect()
    assert [(r.n_hit, r.item_ids) for r in found] == [(20, ["7"]), (0, [])]


def test_thousands_of_matches_in_one_text(spark, work_dir):
    # Made-up address and account number.
    mail, account = "someone@example.org", "DE89 3704 0044 0532 0130 00"
    text = f"é {mail}, {account}; " * 3000
    documents(spark, [text]).write.parquet(f"{work_dir}/documents.parquet")
    row = jobs.personal_data_spans(spark, work_dir).first()
    want = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(f"({mail})|{account}", text)
            for kind in ["email" if m[1] else "iban"]]
    assert row.n_email == 3000 and [s for s in row.spans.split(",") if s[0] in "ei"] == want
    assert len(row.scores) == row.spans.count(",") + 1 and all(0 < s < 1 for s in row.scores)
