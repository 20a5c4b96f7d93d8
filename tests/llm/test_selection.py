"""Exact copies, source mixing and sharding against plain Python."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from homestead.llm.exact_copies import drop_copies, group_copies, mark_copies
from homestead.llm.kd_shards import shard_documents
from homestead.llm.source_mix import mixed_documents, plan_mix, source_targets


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_copies_keep_one_row_of_each_text(documents, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[sha256(normal(text).encode()).hexdigest()].append(doc_id)
    found = mark_copies(documents).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    for r in found:
        members = groups[r.text_sha256]
        assert r.group_size == len(members)
        assert r.keep_id == min((m for m in members if m is not None), default=None)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(dict.fromkeys(groups, 1))
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_frequent_and_other_texts_give_the_same_groups(spark):
    """With a high share all texts are shuffled, with a low one nearly all are broadcast."""
    rows = spark.range(600).selectExpr("id doc_id", "cast(id % 7 * (id % 2) as string) text_sha256", "id row")
    results = [sorted(map(tuple, group_copies(rows, share).collect())) for share in (0.9, 0.2, 0.001)]
    assert results[0] == results[1] == results[2]


def test_drop_copies_returns_whole_rows(documents, rows):
    left = drop_copies(documents)
    assert left.columns == documents.columns
    assert Counter(normal(r.text) for r in left.collect()) == Counter({normal(t): 1 for _, t, *_ in rows})


def test_targets_are_shared_by_weight_and_stop_at_twice_the_size(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 50, None: 40, "z": 0}
    found = {r.source: r.target for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", "z", None], [3, 1, 2, 3, 1, 2]))
    expected, rest = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    open_sources = set(sizes)
    while rest > 1e-9 and open_sources:
        level = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if expected[s] + level * weights[s] > 2 * sizes[s]}
        for s in full or open_sources:
            expected[s] = 2 * sizes[s] if full else expected[s] + level * weights[s]
        rest = 1.5 * sum(sizes.values()) - sum(expected.values())
        open_sources -= full
    assert found == pytest.approx(expected)


def test_mix_meets_its_targets(documents, rows):
    found = plan_mix(documents).collect()
    assert len(found) == len(rows)
    taken, target, sizes = Counter(), {}, Counter()
    for r in found:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or ""))
        assert r.taken == r.size * len(r.shards) <= 2 * r.size
        taken[r.doc.source] += r.taken
        sizes[r.doc.source] += r.size
        target[r.doc.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    largest = max(r.size for r in found if r.doc.source == "s0")
    for source in target:
        assert abs(taken[source] - target[source]) <= largest / 2 if source == "s0" else 150
    again = {(r.doc.doc_id, r.taken, tuple(r.shards)) for r in plan_mix(documents.repartition(2)).collect()}
    assert again == {(r.doc.doc_id, r.taken, tuple(r.shards)) for r in found}
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert Counter(r.doc_id for r in mixed.collect()) == sum((Counter({r.doc.doc_id: len(r.shards)}) for r in found), Counter())


def test_mix_deals_equal_numbers_of_blocks(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'one two three' text", "cast(id % 3 as string) source")
    shards = Counter(s for r in plan_mix(docs).collect() for s in r.shards)
    assert len(shards) == 16 and max(shards.values()) < 1.5 * min(shards.values())


def test_shards_hold_near_equal_bytes_without_gaps(spark, documents, rows):
    found = shard_documents(documents, 5).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    texts = {i: (t or "").encode() for i, t, *_ in rows if i is not None}
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            assert r.size == len(texts[r.doc_id]) + 8 and r.text_crc32 == zlib.crc32(texts[r.doc_id])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())

    many = spark.range(4000).selectExpr(
        "id doc_id", "repeat(cast(xxhash64(id) as string), 1 + cast(id % 9 as int)) text", "'en' lang", "cast(id % 2 * id % 5 as string) source"
    )
    sizes = Counter()
    for r in shard_documents(many, 24).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 24 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_one_text_in_most_rows_is_spread(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, cast(id as string), 'the same text') text", "'en' lang", "'s' source")
    sizes = Counter()
    for r in shard_documents(docs, 6).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 6 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_empty_tables(no_documents):
    for result in (mark_copies(no_documents), drop_copies(no_documents), plan_mix(no_documents), mixed_documents(no_documents), shard_documents(no_documents)):
        assert result.collect() == []
