from collections import defaultdict
from hashlib import sha256
from math import floor, inf, isfinite, nan
from random import Random

import pytest

from supplyscope.llm import merkle, vector_codes
from supplyscope.llm.rows import share_package


def compress_plainly(rows, parts, entries, rounds):
    """Codes, errors and codebooks by the definition, one vector at a time."""
    kept = {i: [floor(4096 * x) for x in v] for i, v, _ in rows if v and all(x is not None and isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*members[k])) if k in members else e for k, e in enumerate(book)]
    best = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: (bytes(k for _, k in b), sum(d for d, _ in b)) for i, b in best.items()}, books


def test_vector_codes_equal_the_definition(spark):
    rng = Random(3)
    base = [[rng.uniform(-0.5, 0.5) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + rng.choice([0, 0, 0.01, -0.2]) for x in rng.choice(base)], rng.choice([None, 1, 2])) for i in range(200)]
    rows += [(300, None, 1), (301, [None] + [0.1] * 7, 1), (302, [nan] * 8, 1), (303, [inf] + [0.0] * 7, 1), (304, [], 1), (-5, base[0], None)]
    share_package(spark)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    books = vector_codes.fit(vectors, parts=4, entries=6, rounds=3)
    want, want_books = compress_plainly(rows, 4, 6, 3)
    assert [[tuple(e) for e in b] for b in books.entries.tolist()] == want_books
    got = vector_codes.with_label_error(vector_codes.compress(vectors, books)).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in got} == want and len(got) == len(want)
    sums = defaultdict(int)
    for r in got:
        sums[r.label] += r.error
    assert all(r.label_error == sums[r.label] for r in got) and len(sums) == 3


def test_vector_codes_of_repeated_and_missing_rows(spark):
    rows = [(1, [0.5] * 4, None)] * 3 + [(2, [0.25] * 4, 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    codes = vector_codes.compress(vectors, vector_codes.fit(vectors, parts=2)).collect()
    assert len(codes) == 4 and all(r.error == 0 for r in codes) and len({bytes(r.code) for r in codes}) == 2
    none = vectors.where("vec_id > 5")
    assert vector_codes.fit(none) is None and vector_codes.compress(none, None).count() == 0
    with pytest.raises(Exception, match="too large"):
        vector_codes.fit(spark.createDataFrame([(1, [1e30] * 8, 1)], vectors.schema))


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def climb(nodes, paths):
    """The root over (digest, members) nodes; every member notes the siblings on its way."""
    while len(nodes) > 1:
        pairs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for k, (_, members) in enumerate(pair):
                for m in members:
                    paths[m] += [d for d, _ in pair[:k] + pair[k + 1 :]]
        nodes = [(digest(*(d for d, _ in p)), [m for _, ms in p for m in ms]) for p in pairs]
    return nodes[0]


def test_manifest_proves_every_row(spark):
    rng = Random(4)
    rows = [(i, rng.choice(["de", "en", "en", "é", None]), rng.choice([None, "", "tèxt", "a:b"])) for i in rng.sample(range(900), 90)]
    rows += [(1000, "single", "x"), (None, "en", None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, leaf string").repartition(7)
    got = merkle.manifest(table, ["doc_id", "text"], "lang", "doc_id")
    got = got.select("*", merkle.fold(got.leaf, got.path).alias("folded"), merkle.siblings_digest(got.path).alias("proof")).collect()

    def leaf(r):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[2])))

    paths, tops = defaultdict(list), []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        mine = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0))
        tops.append(climb([(leaf(r), [r[0]]) for r in mine], paths))
    subroot = {m: d for d, members in tops for m in members}
    root, _ = climb(tops, paths)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.folded, r.proof) == (subroot[r.doc_id], root, root, digest(*paths[r.doc_id]))


def test_manifest_of_repeated_rows_and_small_tables(spark):
    table = spark.createDataFrame([(1, "en", "a")] * 5 + [(2, None, None)], "doc_id long, lang string, text string")
    again = merkle.manifest(table, table.columns, "lang", "doc_id")
    assert again.where(merkle.fold(again.leaf, again.path) == again.root).count() == 6
    one = merkle.manifest(table.where("doc_id = 2"), table.columns, "lang", "doc_id").collect()
    assert len(one) == 1 and one[0].leaf == one[0].subroot == one[0].root and one[0].path == []
    assert merkle.manifest(table.limit(0), table.columns, "lang", "doc_id").count() == 0


def test_manifest_of_high_trees_sends_no_paths_with_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "RUN_LEVELS", 2)
    table = spark.range(1, 151).selectExpr("id AS doc_id", "IF(id % 9 = 0, 'de', 'en') AS lang")
    got = merkle.manifest(table, ["doc_id"], "lang", "doc_id")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # rows meet the paths of their runs once, at whatever height
    paths, tops = defaultdict(list), []
    for lang in ("de", "en"):
        mine = [i for i in range(1, 151) if (i % 9 == 0) == (lang == "de")]
        tops.append(climb([(digest(f"{len(str(i))}:{i}"), [i]) for i in mine], paths))
    root, _ = climb(tops, paths)
    rows = got.select("*", merkle.fold(got.leaf, got.path).alias("folded"), merkle.siblings_digest(got.path).alias("proof")).collect()
    assert len(rows) == 150
    assert all((r.root, r.folded, r.proof) == (root, root, digest(*paths[r.doc_id])) for r in rows)
