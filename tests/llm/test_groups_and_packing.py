"""Near duplicates, packing, shards and nearest vectors against brute force on small made-up rows."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadshape.llm import near_duplicates, nearest_vectors, packing, sharding, skewed_joins


def test_near_duplicate_groups(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(300)) for _ in range(6)]
    texts = [None, "", "one two", "one two", *base, *base[:2]]
    groups = [0, 0, 2, 2, 4, 5, 6, 7, 8, 9, 4, 5]
    for n in range(5):  # one word in a hundred changed: about 0.9 similar
        words = base[2].split()
        words[50 * n + 20] = "changed"
        texts.append(" ".join(words))
        groups.append(6)
    half = base[3].split()[:150] + base[4].split()[:150]
    texts.append(" ".join(half))
    groups.append(len(texts) - 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, group_id string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(groups))
    kept = near_duplicates.drop_near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert kept.columns == docs.columns and kept.count() == len(set(groups))
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(skewed_joins, "HOT_SHARE", 4)  # both ways of the last join
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(60, 300))]
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(0, 5)):  # copies drift away from the first step by step
                words[rng.randrange(len(words))] = f"w{rng.randrange(900)}"
    shingles = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, one in enumerate(shingles):
        for j, other in enumerate(shingles[:i]):
            if len(one & other) >= 0.8 * len(one | other) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.group_id, r.group_size) for r in got} == {i: (g, group.count(g)) for i, g in enumerate(group)}
    assert 12 < len(set(group)) < len(texts)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**63, 200, dtype=np.uint64)
    one, other = rng.integers(1, 5, 200).astype(float), rng.integers(1, 5, 200) + 0.5
    signatures = near_duplicates.dart_signatures(np.concatenate([elements, elements]), np.concatenate([one, other]), np.array([0, 200, 400]), 4096)
    want = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((signatures[0] == signatures[1]).mean() - want) < 0.04


def test_blocks_of_a_large_group_find_the_same_links(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join([*words[:i], "new", *words[i:]]) for i in range(0, 100, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()))
    monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", 500)
    assert sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == whole


def test_packing_is_gapless_and_close_to_the_bound(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    texts = [None, "", "It's 42, THEN. Été <|endoftext|> a.b", *(" ".join(rng.choice(["alpha", "Beta,", "gamma."]) for _ in range(rng.randrange(1, 90))) for _ in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.token_pieces(docs, vocabulary, capacity=64)
    packed = packing.pack(pieces, capacity=64, group_pieces=60).checkpoint()
    rows = packing.with_checksums(packed).toPandas()
    coded = {(r.doc_id, r.piece): r.ids for r in packed.collect()}
    tokenizer = Tokenizer.from_file(vocabulary)
    for doc_id, group in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(at, len(ids[at : at + 64]), zlib.crc32(ids[at : at + 64].tobytes())) for at in range(0, len(ids), 64)]
        assert [tuple(r) for r in group[["start", "length", "ids_crc32"]].to_numpy().tolist()] == want
        assert [i for piece in group.piece for i in coded[doc_id, piece]] == ids.tolist()
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]] and group.length.sum() <= 64
    bound = packing.least_sequences(np.bincount(rows.length, minlength=65), 64)
    together = packing.best_fit_decreasing(rows.length.to_numpy(), 64)[0].max() + 1
    assert bound <= rows.sequence_id.nunique() <= 1.01 * together


def test_lower_bound_counts_large_pieces():
    assert packing.least_sequences(np.bincount([6, 6, 6], minlength=11), 10) == 3
    assert packing.least_sequences(np.bincount([5, 5, 5, 5], minlength=11), 10) == 2
    assert packing.least_sequences(np.zeros(11, int), 10) == 0


def test_shards_fit_and_split_only_when_full(spark):
    rows = [(i % 50, "x" * (i % 40)) for i in range(400)] + [(7, "same")] * 300 + [(None, None), (8, "y" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sharding.assign_shards(docs, limit=700).toPandas()
    assert len(out) == len(rows)
    sizes = out.groupby("shard").n_bytes.agg(["sum", "size"])
    assert ((sizes["sum"] <= 700) | (sizes["size"] == 1)).all()
    names = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # a shard's parent was over the limit
        assert not name or out.n_bytes[out.shard.str.startswith(name[:-1])].sum() > 700
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16))
    vectors[5] = vectors[6] = vectors[0]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1050, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(df, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 600, 50):
        cosines = unit @ unit[q]
        cosines[q] = -2
        want = np.lexsort((np.arange(600), -cosines.round(12)))[:5]
        hits += len(set(want) & set(got.vec_id[got.query_id == q]))
    assert got["rank"].tolist() == [1, 2, 3, 4, 5] * 12 and hits >= 54
    assert got.vec_id[got.query_id == 0].tolist()[:2] == [5, 6]
