import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from supplyscope.llm import decontamination, line_quality, repetition, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def repeats(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum((text or "").count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_repetition_rules(docs, rows):
    got = repetition.apply_rules(docs).collect()
    want = [(i, *repeats(t)) for i, t in rows]
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.kept and r.base_failed)


def test_longest_repeats_against_all_pairs():
    rng = random.Random(2)
    texts = [[rng.randrange(3) for _ in range(rng.randint(0, 40))] for _ in range(60)]
    bounds = np.cumsum([0] + [len(t) for t in texts])
    got = repetition.longest_repeats(np.array([w for t in texts for w in t], np.uint64), bounds)
    want = []
    for t in texts:
        for i in range(len(t)):
            common = [len(list(itertools.takewhile(lambda p: p[0] == p[1], zip(t[i:], t[j:])))) for j in range(len(t)) if j != i]
            want.append(max(common, default=0))
    assert got.tolist() == want


def test_pasted_sections_fail_at_any_length():
    def text(n_words, section, phrase=0):
        """Made-up text of ``n_words`` words, all different but for a section pasted twice and a phrase used three times."""
        words = [f"w{i}" for i in range(n_words)]
        words[n_words - section :] = words[:section]
        for at in (n_words // 3, n_words // 2):
            words[at : at + phrase] = words[section : section + phrase]
        return " ".join(words)

    pasted = [text(10_000, 1_900), text(10_000, 600), text(20_000, 201), text(1_000, 60), text(200, 16)]
    ordinary = [text(10_000, 0), text(20_000, 150), text(1_000, 0, 13), text(150, 13)]
    found = repetition.measure(pa.array(pasted + ordinary))
    assert not found["base_failed"].any()
    assert found["kept"].tolist() == [False] * len(pasted) + [True] * len(ordinary)


def test_marginals_against_all_labellings():
    good, together, bounds = np.random.default_rng(0).normal(size=9), 0.7, np.array([0, 1, 5, 9])
    chance, like = line_quality.marginals(good, together, bounds)
    for a, b in zip(bounds[:-1], bounds[1:]):
        total, ones, same = 0.0, np.zeros(b - a), np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            equal = np.append(0, np.diff(labels) == 0)
            weight = np.exp(good[a:b] @ labels + together * equal.sum())
            total, ones, same = total + weight, ones + weight * np.array(labels), same + weight * equal
        assert np.allclose(ones / total, chance[a:b])
        assert np.allclose((same / total)[1:], like[a + 1 : b])


def made_up_labels(spark, n=400):
    """Invented prose; every fourth text has an insult, every fifth is noise."""
    rng, rows = random.Random(3), []
    for i in range(n):
        words = ["".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 90))]
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            words[rng.randrange(len(words))] = "blockhead"
        if not good:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words[:15]) + "\n" + " ".join(words[15:]) + ".", toxic, good))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    odd = [(None, 1, 0), (0, None, None), (3, 0, 1), (3, 0, 1)]  # no id, no label, a repeated row
    labels = table.select("doc_id", "toxic", "quality").union(spark.createDataFrame(odd, "doc_id long, toxic int, quality int"))
    return table, labels


def test_classifiers_on_held_out_texts(spark, docs, rows, no_docs):
    table, labels = made_up_labels(spark)
    for module, label in ((toxicity, "toxic"), (line_quality, "quality")):
        model = module.train(table.select("doc_id", "text"), labels, F.col("doc_id") % 3 != 0)
        scored = module.score(table.select("doc_id", "text"), model).select("doc_id", "score").join(table, "doc_id")
        tried = scored.where("doc_id % 3 = 0").collect()
        assert np.mean([(r.score >= 0.5) == r[label] for r in tried]) >= 0.95
        scores = [r.score for r in module.score(docs, model).collect()]
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores)
        untrained = module.train(no_docs, labels, F.lit(True))
        assert len(untrained.score(pa.array(["a", None, ""]))) == 3


def test_benchmark_passages(spark, docs, rows):
    source = rows[-4][1]
    items = [(1, source), (2, " ".join(source.split(" ")[5:18]).upper()), (3, "two, WORDS"), (4, "one"), (5, None), (6, "!"), (None, "absent words"), (1, source)]
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, word string")
    want = []
    for doc_id, text in rows:
        words, hit, found = PLAIN.findall((text or "").translate(LOWER)), set(), set()
        for item, passage in items:
            own = PLAIN.findall((passage or "").translate(LOWER))
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j : j + size] == own[i : i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        want.append((doc_id, len(words), sorted(hit), sorted(found)))
    got = decontamination.find_benchmark_passages(docs, benchmark).select("doc_id", "n_words", "hit_words", "item_ids")
    assert sum(bool(w[2]) for w in want) > 5
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert not decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("contaminated").count()


def test_only_telling_features_are_gathered(spark):
    # made-up texts: every one has words of its own, and toxic ones share a word
    texts = [(" ".join(f"w{i * 7919 + k * 104729:09d}" for k in range(20)) + (" dreadfully" if i % 4 == 0 else " pleasantly"), int(i % 4 == 0)) for i in range(200)]
    got = {r.feature: (r.neg, r.pos) for r in toxicity.telling_features(spark.createDataFrame(texts, "text string, label int").repartition(3), 50, 200).collect()}
    text, feature = toxicity.features(pa.array([t for t, _ in texts]))
    toxic = np.array([label for _, label in texts])[text]
    neg, pos = (np.bincount(feature[toxic == k], minlength=1 << toxicity.TABLE_BITS) for k in (0, 1))
    clear = np.abs(pos / 50 - neg / 150) > toxicity.MIN_DIFFERENCE * np.sqrt((pos + neg + 1) / 200 * (1 / 50 + 1 / 150))
    assert got == {int(f): (neg[f], pos[f]) for f in np.flatnonzero(clear)}
    assert 0 < len(got) < 100 < len(np.unique(feature))
