"""Near-duplicates, line removal and linked vectors against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np

from text_rows import documents, folder, union_find, words
from tickframe.llm import jobs, line_runs, near_duplicates, vector_index
from tickframe.llm.components import components

WHITE = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, width):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def grouped(rows, width):
    """Expected (size, group) of each document, by comparing all sets that share a shingle."""
    sets, at, links = {i: shingle_set(t, width) for i, t in rows}, defaultdict(list), set()
    for i, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for j in at[x]:
                shared[j] += 1
            at[x].append(i)
        links |= {(i, j) for j, n in shared.items() if 100 * n >= 80 * (len(s) + len(sets[j]) - n)}
    root = union_find(links)
    return {i: (len(s), root.get(i, i)) for i, s in sets.items()}


def test_components(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(300)]
    links = chain + [(1000, 1000 + i) for i in range(1, 400)] + [(rng.randrange(5000, 9000), rng.randrange(5000, 9000)) for _ in range(1500)]
    table = spark.createDataFrame([*links, (7, 7), (None, 3), (4, None)], "a long, b long")
    got = {r.node: r.label for r in components(table).collect()}
    assert got == {k: v for k, v in union_find([x for x in links if x[0] != x[1]]).items()}
    assert components(table.limit(0)).count() == 0


def test_near_duplicates_of_made_up_rows(spark):
    base, rows = words(200, 1), [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one "), (5, "one two"), (6, "two one")]
    for i in range(300):  # near copies of one text, each with a few words of its own
        copy, rng = list(base), random.Random(i)
        for k in rng.sample(range(200), rng.randrange(0, 9)):
            copy[k] = f"x{i}.{k}"
        rows.append((100 + i, " ".join(copy)))
    rows += [(1000 + i, " ".join(words(120, i + 50))) for i in range(100)] + [(2000 + i, rows[20][1].upper()) for i in range(60)]
    want = grouped(rows, 2)
    got = near_duplicates.near_duplicates(documents(spark, [*rows, rows[3], (None, "one")]), width=2).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (*want[r.doc_id], want[r.doc_id][1] == r.doc_id), r
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_bitmaps_leave_every_link_open(spark):
    rng, sign, rows, want = np.random.default_rng(5), near_duplicates.signer(), [], []
    for i in range(400):  # made-up sets around the limit, from a few to thousands of shingles
        n = int(rng.integers(1, 3000))
        a = np.unique(rng.integers(0, 1 << 63, n, np.uint64))
        keep = rng.random(len(a)) < rng.uniform(0.8, 1)
        b = np.unique(np.concatenate([a[keep], rng.integers(0, 1 << 63, int(rng.integers(0, n // 10 + 1)), np.uint64)]))
        shared = len(np.intersect1d(a, b))
        if len(b) and 100 * shared >= 80 * (len(a) + len(b) - shared):
            want.append(i)
        if len(b):
            rows.append((i, len(a), sign(a)[1].tolist(), len(b), sign(b)[1].tolist()))
    table = spark.createDataFrame(rows, "i int, size_a long, sketch_a array<long>, size_b long, sketch_b array<long>")
    left = {r.i for r in table.where(near_duplicates._may_link(80)).collect()}
    assert len(want) > 100 and left >= set(want) and len(left) < len(rows)


def test_duplicate_groups(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(folder("sf0.01") + "/documents.parquet").collect()]
    want = grouped(rows, 2)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.duplicate_groups(spark, folder("sf0.01")).collect()}
    assert got == want
    assert len(set(v for _, v in want.values())) < len(rows)


def without_shared_lines(rows, least_chars=20, least_docs=3):
    def key(line):
        return line.strip(WHITE).translate(LOWER)

    holders = defaultdict(set)
    for i, t in rows:
        if i is not None:
            for line in (t or "").split("\n"):
                holders[key(line)].add(i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if i is None or len(key(x)) < least_chars or len(holders[key(x)]) < least_docs or i == max(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, *map(str, r)))


def test_drop_shared_lines(spark):
    shared = "This line is shared by several documents"
    rows = [(i, f"{shared.upper() if i % 2 else shared}  \nown line number {i} of this text\nshort\r\n{'ÀÉ' * 10}") for i in range(50)]
    rows += [(60, None), (61, ""), (62, shared), (62, shared), (63, "\n\n"), (None, shared), (64, "only two documents\t have this"), (65, "only two documents\t have this")]
    got = line_runs.drop_shared_lines(documents(spark, rows), batches=7)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_lines", "n_dropped"]
    assert in_order([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()]) == in_order(without_shared_lines(rows))
    assert line_runs.drop_shared_lines(documents(spark, [])).count() == 0


def test_shared_line_removal(spark):
    for name in ("sf0.01", "odd"):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(folder(name) + "/documents.parquet").collect()]
        want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in without_shared_lines(rows)]
        assert in_order(map(tuple, jobs.shared_line_removal(spark, folder(name)).collect())) == in_order(want)
        assert sum(r[2] for r in want) > 0


def linked(rows):
    """Expected (links, group) of each vector."""
    x = np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = np.argwhere(np.triu(x @ x.T >= 0.9, 1))
    ids = [i for i, _ in rows]
    root, n = union_find([(ids[a], ids[b]) for a, b in near]), defaultdict(int)
    for pair in near:
        for k in pair:
            n[ids[k]] += 1
    return {i: (n[i], root.get(i, i)) for i in ids}


def test_near_vectors_of_made_up_rows(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(600, 16))
    near = base[:40].repeat(8, 0) + rng.normal(scale=0.1, size=(320, 16))
    rows = list(enumerate(np.vstack([base, near, base[:1].repeat(50, 0), base[:1].repeat(9, 0) * 3]).tolist()))
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [1.0]), (5005, [None] * 16), (None, base[0].tolist())]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_index.near_vectors(table, block=100).collect()}
    want, found = linked(rows), sum(got[i].n_links for i, _ in rows)
    true = sum(n for n, _ in want.values())
    assert 0.97 * true <= found <= true
    assert np.mean([got[i].component_id == want[i][1] for i, _ in rows]) >= 0.97
    for i, _ in odd:
        assert got[i].n_links == 0 and got[i].component_id == i and got[i].kept
    assert vector_index.near_vectors(table.limit(0)).count() == 0


def test_few_and_uneven_links_are_all_found(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(12_000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)

    def beside(a, cosine):
        way = rng.normal(size=a.shape)
        way -= (way * a).sum(axis=1)[:, None] * a
        return cosine * a + (1 - cosine**2) ** 0.5 * way / np.linalg.norm(way, axis=1, keepdims=True)

    pairs, hot = beside(x[:150], 0.905), beside(x[200:201].repeat(1500, 0), 0.99)
    for rows in (np.vstack([x, pairs]), np.vstack([x, pairs, hot])):  # single links, without and with one large group
        want = linked(list(enumerate(rows)))
        table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
        got = {r.vec_id: (r.n_links, r.component_id) for r in vector_index.near_vectors(table).collect()}
        some = [i for i in want if want[i][0]]
        assert len(some) >= 300 and np.mean([got[i] == want[i] for i in some]) > 0.99
        assert all(got[i][0] <= want[i][0] for i in want)


def test_linked_vectors(spark):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(folder("sf0.1") + "/embeddings.parquet").collect()]
    want = linked(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in jobs.linked_vectors(spark, folder("sf0.1")).collect()}
    assert got.keys() == want.keys()
    assert np.mean([got[i] == want[i] for i in want]) > 0.99
