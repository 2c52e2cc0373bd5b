"""Clustering, spelling variants and source mixing against brute force, on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from linkrank.llm import clustering, mixing, spelling

VECTORS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, cluster STRING"
DOCUMENTS = "doc_id BIGINT, text STRING, source STRING, size STRING"


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    usable = [(n, [rng.choice([-1.5, 0.0, 0.26, 2.0]) for _ in range(3)], "x") for n in range(60)]
    usable += [usable[0], usable[0], (None, [0.1, 0.2, 0.3], None), (99, [1e5, -1e5, 0.0], None)]
    unusable = [(100, None, "x"), (101, [1.0, 2.0], "x"), (102, [1.0, None, 2.0], "x"), (103, [math.nan, 0.0, 0.0], "x"), (104, [0.0, math.inf, 0.0], "x"), (105, [], "x")]
    rows = spark.createDataFrame(usable + unusable, VECTORS)
    got = clustering.cluster_vectors(rows, components=3, centroids=5, rounds=3).collect()

    points = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in usable]
    first = sorted(points, key=lambda p: (p[0] is None, sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [p[1] for p in first[:5]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(3):
        groups = defaultdict(list)
        for _, v in points:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centroids)]
    spread = Counter()
    for _, v in points:
        distance, n = nearest(v)
        spread[n] += distance
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, nearest(v)[1], nearest(v)[0], spread[nearest(v)[1]], sum(spread.values()), digest[nearest(v)[1]]) for i, v in points]
    assert Counter(map(tuple, got)) == Counter(want)


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5], None), (2, [3.0, 3.0], None)], VECTORS)
    found = clustering.cluster_vectors(rows, components=2).collect()
    assert {r["distance"] for r in found} == {0} and len({r["cluster"] for r in found}) == 2
    assert clustering.cluster_vectors(rows, components=3).count() == 0


def expected_spellings(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            code = crc32(f"{doc_id}:{word}".encode())
            if code % 97 == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])

    close = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best
    root = {w: w for w in words}
    for _ in words:
        root = {w: form.get(r, r) for w, r in root.items()}
    return {(w, form.get(w), root[w], n, len(close[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("largest_file", [2, 50_000])
def test_spelling_variants_match_brute_force(spark, largest_file):
    rng = random.Random(2)
    # Words over few letters, so that many are one edit apart; one is very long.
    words = ["".join(rng.choices("abÉ", k=rng.randint(4, 8))) for _ in range(150)] + ["x" * 3000, "x" * 2999, "SHOUTED", "shouted"]
    rows = [(n, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=60)) + "42,", None, "z") for n in range(60)]
    rows += [(900, None, None, None), (901, "", None, None), (None, "shouted shouting", None, None), rows[0], rows[0]]
    found = spelling.group_spellings(spark.createDataFrame(rows, DOCUMENTS), largest_file=largest_file).collect()
    assert len(found) > 100
    assert {tuple(r) for r in found} == expected_spellings(rows) and len(found) == len(set(found))


def test_texts_without_words_have_no_variants(spark):
    rows = spark.createDataFrame([(1, None, None, None), (2, "12 34", None, None)], DOCUMENTS)
    assert spelling.group_spellings(rows).count() == 0


def test_targets_follow_weights_up_to_the_ceiling(spark):
    sizes = [("a", 10), ("a", 20), ("b", 300), ("c", 900), (None, 40), ("d", 0)]
    found = {r["source"]: (r["source_size"], r["target"]) for r in mixing.source_targets(spark.createDataFrame(sizes, "source STRING, size BIGINT")).collect()}
    # 1905 words: weights 5, 2, 1, 5, 2 for a, b, c, d and null; a, b, d and null stop at twice their size.
    assert found == {"a": (30, 60.0), "b": (300, 600.0), "c": (900, 1165.0), "d": (0, 0.0), None: (40, 80.0)}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(n, "w " * rng.randint(0, 40), rng.choice(["a", "b", "b", "b", "c", None]), "x") for n in range(600)]
    rows += [(600, None, "a", None), (601, "word " * 5000, "c", None), (602, "b b b\tb", "b", None), rows[0], rows[0], (None, "x y", None, None)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    mixed = mixing.mix_sources(documents).collect()
    assert Counter(map(tuple, mixed)) == Counter(map(tuple, mixing.mix_sources(documents.repartition(7)).collect()))
    assert len(mixed) == len(rows)
    assert Counter(r["size"] for r in mixed) == Counter(len(re.findall("[^ \t-\r]+", r[1] or "")) for r in rows)
    taken = defaultdict(int)
    for r in mixed:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"], r["target"]] += r["taken"]
    assert len(taken) == 4
    for (_, target), words in taken.items():
        assert abs(target - words) <= 20
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_preferred_documents_are_taken_more_often(spark):
    rows = [(n, "one two three", "big" if n % 4 else "small", None) for n in range(2000)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    liked = F.when(F.col("doc_id") % 2 == 0, 20.0).otherwise(1.0)
    mixed = mixing.mix_sources(documents, weights=(1,), volume=0.5, preference=liked).where("taken > 0")
    assert mixed.where("doc_id % 2 = 0").count() > 1.5 * mixed.where("doc_id % 2 = 1").count()
