"""Mixing sources against plain apportionment and word lists, on small made-up documents."""

import random
from collections import Counter, defaultdict

import pytest

from creditreg.llm import jobs, mixing

ROW = "doc_id long, text string, source string, bucket string, size string"  # the last two clash with the operator's names


def highest_quotients(targets, blocks):
    won = Counter()
    for _ in range(blocks):
        won[max(targets, key=lambda s: (targets[s] / (2 * won[s] + 1), s))] += 1
    return won


@pytest.mark.parametrize("blocks", [0, 1, 7, 100, 2311])
def test_shares_equal_one_by_one_apportionment(spark, blocks):
    r = random.Random(blocks)
    targets = {f"s{i:02}": r.choice([0.3, 1, 2, 5, 900]) * r.random() for i in range(30)} | {"none": 0.0}
    rows = spark.createDataFrame(list(targets.items()), "source string, target double")
    got = {x.source: x.blocks for x in mixing.apportion(rows, blocks).collect()}
    want = highest_quotients({s: t for s, t in targets.items() if t}, blocks)
    assert got == {s: want[s] for s in targets}


def test_targets_stop_at_the_limit_and_the_excess_is_shared(spark):
    rows = spark.createDataFrame([("a", 5, 10), ("b", 2, 1000), ("c", 1, 100), (None, 1, 2000), ("d", 0, 90)],
                                 "source string, weight int, source_size long")
    got = {x.source: x.target for x in mixing.source_targets(rows, 3).collect()}
    # a gives 30 and c 300; the others share what is left of 3200 words as 2 to 1.
    assert got == pytest.approx({"a": 30, "c": 300, "b": 2870 * 2 / 3, None: 2870 / 3, "d": 0})


def documents(spark):
    r = random.Random(3)
    texts = [" ".join(f"w{i}" for i in range(r.randrange(90))) for _ in range(300)] + [None, "", " \n", "long " * 40_000]
    rows = [(i, t, r.choice(["a", "a", "a", "b", None]), "x", "y") for i, t in enumerate(texts)]
    return rows + rows[:3], spark.createDataFrame(rows + rows[:3], ROW).repartition(4)


def test_blocks_are_equal_and_make_up_what_is_taken(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 40)
    rows, docs = documents(spark)
    weights = spark.createDataFrame([("a", 1), ("b", 9), (None, 2)], "source string, weight int")
    mixed = mixing.mix_sources(mixing.document_sizes(docs, seed=4), weights, block_words=50)
    taken = mixed.collect()
    assert Counter(x.doc_id for x in taken) == Counter(r[0] for r in rows)
    assert {x.doc_id: x["size"] for x in taken} == {r[0]: len((r[1] or "").split()) for r in rows}
    by_source = defaultdict(list)
    for x in taken:
        assert 0 <= x.taken <= 3 * x["size"]
        by_source[x.source].append(x)
    for of_source in by_source.values():
        first = of_source[0]
        assert first.source_size == sum(x["size"] for x in of_source)
        assert sum(x.taken for x in of_source) == min(first.blocks * 50, 3 * first.source_size)
        assert abs(sum(x.taken for x in of_source) - first.target) <= 50
    pieces = mixing.block_pieces(mixed, shards=8, block_words=50).collect()
    words, shares, given = Counter(), defaultdict(set), Counter()
    for p in pieces:
        words[p.source, p.block] += p.n_words
        shares[p.source, p["shard"]].add(p.block)
        given[p.doc_id] += p.n_words
        assert p.first_word >= 0 and p.n_words > 0
    total = Counter()
    for x in taken:
        total[x.doc_id] += x.taken
    assert given == +total
    last = {s: rows[0].blocks - 1 for s, rows in by_source.items()}
    assert all(n == 50 for (s, b), n in words.items() if b < last[s])
    for s in by_source:
        sizes = [len(shares[s, k]) for k in range(8)]
        assert max(sizes) - min(sizes) <= 1
    again = mixing.mix_sources(mixing.document_sizes(docs.repartition(7), seed=4), weights, block_words=50)
    assert Counter(again.collect()) == Counter(taken)


def test_mixed_documents_of_a_folder(spark, work_dir):
    rows, docs = documents(spark)
    docs.write.parquet(f"{work_dir}/documents.parquet")
    got = jobs.mixed_documents(spark, work_dir)
    assert dict(got.dtypes) == dict(doc_id="bigint", size="bigint", source_size="bigint", target="double", taken="bigint")
    assert got.count() == len(rows)
    docs.limit(0).write.parquet(f"{work_dir}/none/documents.parquet")
    assert jobs.mixed_documents(spark, f"{work_dir}/none").count() == 0
