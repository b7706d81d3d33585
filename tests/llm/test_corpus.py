"""Packing, mixing, language scores and archives: plans checked exactly, results against plain counting."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from aerolens.llm import lattice, mixing, packing, simhash, warc
from aerolens.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_ids_equal_those_of_the_tokenizers_library():
    encode, slow = packing.load_encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    rng = random.Random(1)
    texts = ["", "  ", " x ", "don't we'LL", "<|endoftext|> a", "a" * 3000, " " * 3000 + "b", "é ß 　 12 34a!!\n\n"]
    texts += ["".join(rng.choice("ab  \n\t'sé1９!?中 ") for _ in range(40)) for _ in range(500)]
    assert all(encode(t) == slow.encode(t, add_special_tokens=False).ids for t in texts)


def test_plans_place_every_item_without_gaps():
    rng = random.Random(2)
    for _ in range(25):
        capacity = rng.choice([2048, 64, 10])
        counts = {rng.randint(1, capacity): rng.randint(1, 400) for _ in range(rng.randint(1, 60))}
        plan = packing.plan_packing(counts, capacity)
        plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
        filled: dict = {}
        for i, (length, first, sequence, per, offset) in enumerate(plan.tolist()):
            last = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else counts[length]
            for k in range(last - first):
                filled.setdefault(sequence + k // per, []).append((offset + k % per * length, length))
        assert sum(map(len, filled.values())) == sum(counts.values())
        for items in filled.values():
            at = 0
            for offset, length in sorted(items):
                assert offset == at
                at += length
            assert at <= capacity


def test_packed_pieces_rebuild_the_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["alpha", "beta", "γ"]) for _ in range(rng.choice([1, 5, 40, 700]))) for _ in range(80)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, TOKENIZER, capacity=256).toPandas()
    encode = packing.load_encoder(TOKENIZER)
    for i, text in enumerate(texts):
        ids, mine = [*encode(text or ""), 0], rows[rows.doc_id == i].sort_values("piece")
        assert mine.length.sum() == len(ids) and (mine.length[1:] == 256).all() and (len(ids) > 256 or len(mine) == 1)
        assert [zlib.crc32(np.array(ids[s : s + n], "<u4").tobytes()) for s, n in zip(mine.start, mine.length, strict=True)] == mine.ids_crc32.tolist()
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 256 + 1
    assert packing.pack_documents(docs.limit(0), TOKENIZER).count() == 0


def _water_filling(size):
    """Targets by sharing again and again what is above a limit."""
    order = sorted(s for s in size if s is not None) + [None] * (None in size)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(size.values()) - sum(3 * size[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * size[s] if s in full else left * weight[s] / share for s in order}
        over = {s for s in order if target[s] > 3 * size[s] + 1e-9}
        if not over:
            return target
        full |= over


def test_targets_of_sources_that_fill_up_together(spark):
    rng = random.Random(9)
    cases = [{"a": 20, "b": 100, "c": 100, "d": 20}] + [{f"s{i:02}": rng.choice([0, 5, 5, 40, 900]) for i in range(rng.randrange(1, 12))} for _ in range(12)]
    for size in cases:
        got = mixing.source_targets(spark.createDataFrame(list(size.items()), "source string, size long")).collect()
        assert {r["source"]: r["target"] for r in got} == pytest.approx(_water_filling(size))


def test_rows_that_differ_only_in_place_of_a_null_stay_apart(spark):
    text = "one two three four"
    rows = [(1, text, None), (1, None, text)] + [(2, text * 9, "web")] * 400 + [(3, "w", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs).collect()
    assert len(mixed) == len(rows)
    web = [r for r in mixed if r["doc_id"] > 1]
    assert abs(sum(r["taken"] for r in web) - web[0]["target"]) <= web[0]["size"] + 1
    kept = simhash.drop_near_copies(docs.limit(2))
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.limit(2).collect()))


def test_leftovers_of_many_blocks_fly_again(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 40)
    monkeypatch.setattr(mixing, "KEPT_BACK", 8)
    rows = [(i, "w " * (i % 50 + 1), "a" if i % 3 else "b") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == len(rows)
    for target, part in mixed.groupby("target"):
        assert abs(part.taken.sum() - target) <= 0.01 * target


def test_targets_stop_at_the_limit_and_are_met(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 5, 30, 300]), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(900)]
    rows += [(1000 + i, "w w", "d") for i in range(5)] + [(2000, None, "a"), (2001, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).toPandas().sort_values("doc_id", ignore_index=True)
    assert first.equals(mixing.mix_sources(docs.repartition(7)).toPandas().sort_values("doc_id", ignore_index=True))
    size = Counter()
    for _, text, source in rows:
        size[source] += len((text or "").split())
    target = _water_filling(size)
    source = {i: s for i, _, s in rows}
    for s in size:
        mine = first[[source[i] == s for i in first.doc_id]]
        assert np.allclose(mine.target, target[s]) and abs(mine.taken.sum() - target[s]) <= 0.01 * target[s] + 5
    assert (first.taken <= 3 * first["size"]).all()
    assert mixing.mix_sources(docs.limit(0)).count() == 0 and mixing.take_mix(docs).columns == docs.columns


def test_flights_keep_counts_and_sizes():
    rng = np.random.default_rng(5)
    size = rng.integers(1, 50, 400).astype(float)
    p = np.full(400, 0.37)
    flown = mixing.cube_flight(p.copy(), size, rng)
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert abs(flown.sum() - p.sum()) < 1e-6 and abs((flown * size).sum() - (p * size).sum()) < 1e-4


def test_lattice_sums_over_all_segmentations():
    model = lattice.PieceLattice(os.path.join(os.environ["TOKENIZER_DIR"], lattice.PIECES_FILE), {}, 10)

    def ways(text):
        if not text:
            return 1.0
        return sum(math.exp(model.pieces[text[:k]]) * ways(text[k:]) for k in range(1, len(text) + 1) if text[:k] in model.pieces)

    for word in ("the", "nation", "abab"):
        assert math.isclose(model.log_probability(word), math.log(ways("▁" + word)) + model.end)
    assert math.isfinite(model.log_probability("中𝄞" * 3000))


def test_base_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(lattice, "FREQUENT_WORDS", 5)  # most words take the way through the join
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["The", "cat", "sat", "on", f"w{rng.randint(0, 60)}"]) for _ in range(rng.randint(0, 30)))) for i in range(120)]
    rows += [(200, None), (200, None), (201, "é ü"), (202, "x" * 20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lattice.score_texts(docs, docs.where("doc_id < 90")).collect()
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t in rows]
    count = Counter(w for i, ws in tokens if i < 90 for w in ws)
    total = sum(count.values())
    expected = sorted((i, len(ws), sum(count[w] > 0 for w in ws), round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws), 6)) for i, ws in tokens)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6)) for r in got) == expected
    assert all(r["train_tokens"] == total and r["score"] < 0 and math.isfinite(r["score"]) for r in got)
    assert len(lattice.score_texts(docs, docs.limit(0)).collect()) == len(rows)


def test_archived_pages_come_back_exactly(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "<p>é</p>"), (3, None, None), (4, "http://c/\nx", ""), (5, "u", "z" * 100_000), (7, "u", "<p>é</p>")]
    path = work_dir(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    records = warc.read_archive(spark, path)
    got = {r["page_id"]: r for r in records.collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert bytes(got[i]["payload"]) == data and got[i]["payload_bytes"] == len(data)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r["refers_to"] for i, r in got.items()} == {1: 7, 2: 7, 3: 4, 4: None, 5: None, 7: None}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    assert all(r["complete"] for r in warc.record_complete(records).collect())
    cut = records.withColumn("payload", F.expr("substring(payload, 2)"))
    assert {r["page_id"] for r in warc.record_complete(cut).collect() if not r["complete"]} == {5, 7}
    for r in warc.record_bytes(records).collect():
        head, body = bytes(r["record"]).split(b"\r\n\r\n", 1)
        length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert len(body) == length + 4 and body.endswith(b"\r\n\r\n")
