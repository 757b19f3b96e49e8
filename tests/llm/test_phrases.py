"""Phrase mining against a direct count of every phrase, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from creditreg.llm import phrases

WORDS = "new york city red wine été x the of".split()
ROW = "lang string, text string, phrase string, f int"  # the last two clash with names the operator uses


def expected(docs, min_count, longest, top):
    total, found, out = Counter(), {}, []
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            found.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= f[p[i:i + k]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_docs(seed):
    r = random.Random(seed)
    docs = [(r.choice(["en", "fr", None]), "".join(r.choice(WORDS) + r.choice([" ", "  ", "\t", ", ", "\n"])
                                                   for _ in range(r.randrange(60)))) for _ in range(80)]
    # Repeated rows, one very long text, a word with a control character, and texts without words.
    return docs + [("en", "New York City of \x01wine")] * 30 + [("en", "red wine " * 20_000), ("fr", " .\t"), ("fr", ""), (None, None)]


@pytest.mark.parametrize("min_count, longest, top", [(3, 5, 2000), (5, 3, 7)])
def test_phrases_equal_a_direct_count(spark, min_count, longest, top):
    docs = made_up_docs(min_count)
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], ROW).repartition(5)
    got = phrases.collocations(frame, min_count, longest, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(docs, min_count, longest, top)


def test_counts_go_on_across_batches_and_blocks(spark):
    docs = spark.createDataFrame([("en", "a b c. " * 3000, "", 0)] * 3, ROW)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        pairs = phrases.common_pairs(docs, phrases.word_counts(docs).where("phrase <> ''"), 4000)
        runs = phrases.phrase_runs(docs, pairs, 5)
        found = {r.phrase: r.f for r in phrases.count_beginnings(runs, 4000, 5).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {"a b": 9000, "a b c": 9000, "b c": 9000}


def test_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], ROW)).count() == 0
