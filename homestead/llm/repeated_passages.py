"""Passages that repeat across documents, exactly or nearly, by compact windows.

Every run of five words has a min-hash value under each of a few functions. A
Cartesian tree over these values gives compact windows: ranges of a text in
which every long enough passage has the same least value. Where the windows of
two functions overlap, passages share both values. Documents are joined on such
pairs of values, so that passages which agree under enough functions meet, and
are then compared word by word.

Most repeated text is repeated verbatim. Such passages are found first, through
the windows of one function, and only one document of each goes on to meet
those that are nearly alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestead.llm.shingles import mixed, shingle_hashes, word_hashes
from homestead.llm.staging import discard, staged
from homestead.shipping import ship_package

#: Words in a shingle and in the shortest passage; similarity in per cent.
WIDTH, LEAST_WORDS, PERCENT = 5, 50, 80
#: Min-hash functions; passages must agree under two of them. With six, passages
#: of the required similarity hardly ever fail to.
FUNCTIONS = 6
#: Places beside an anchor that tell apart, round by round, what one key has
#: brought together. A long enough passage has one of each two such places.
ASIDE = (23, 11, 17)
#: Documents compared with one other document in one task.
BLOCK = 256
#: Columns of a passage that was found: ``leader`` has it ``shift`` words further on.
PASSAGE = ("id", "leader", "start", "end", "shift")


def compact_windows(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place that is the least of some ``least`` values in a row: its first and last place, and itself.

    Only such places can be parents of each other in the Cartesian tree, so the
    tree is built over them alone. The first of equal values counts as least.
    """
    n = len(values)
    if n < least:
        return (np.empty(0, np.int64),) * 3
    keyed = (values & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // least) * least, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keyed
    blocks = padded.reshape(-1, least)
    upto = np.minimum.accumulate(blocks, 1).reshape(-1)
    since = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
    lowest = np.minimum(since[: n - least + 1], upto[least - 1 : n])
    places = lowest[np.append(True, lowest[1:] != lowest[:-1])]
    first, last, open_nodes = [0] * len(places), [n - 1] * len(places), []
    listed = places.tolist()
    for i, value in enumerate(listed):
        while open_nodes and listed[open_nodes[-1]] > value:
            last[open_nodes.pop()] = (value & 0xFFFFFFFF) - 1
        if open_nodes:
            first[i] = (listed[open_nodes[-1]] & 0xFFFFFFFF) + 1
        open_nodes.append(i)
    return np.array(first), np.array(last), (places & np.uint64(0xFFFFFFFF)).astype(np.int64)


def least_places(shingles: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the least shingle of a passage of ``least`` shingles changes under any function, and its place under each from there on."""
    runs = []
    for turn in range(FUNCTIONS):
        first, _, place = compact_windows(mixed(shingles + np.uint64(turn + 1)), least)
        runs.append((np.maximum(first, place - least + 1), place))
    starts = np.unique(np.concatenate([first for first, _ in runs]))
    return starts, np.array([place[np.searchsorted(first, starts, "right") - 1] for first, place in runs], np.int64)


def open_places(shingles: np.ndarray, least: int, known: list[dict] | None) -> np.ndarray:
    """The least places of all passages but those wholly inside a ``known`` span of words."""
    starts, places = least_places(shingles, least)
    if not known:
        return places
    unknown = np.ones(len(shingles) - least + 1, bool)
    for span in known:
        unknown[span["start"] : max(0, span["end"] - WIDTH - least + 2)] = False
    upto = np.append(0, np.cumsum(unknown))
    return places[:, upto[np.append(starts[1:], len(unknown))] > upto[starts]]


def passage_keys(shingles: np.ndarray, places: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all passages with the given least places, and the anchor of each: a place in every such passage.

    There is a key for each pair of functions whose windows overlap, if both
    least shingles are ``shared``, which has a mark for each shingle.
    """
    one, two = np.array(list(combinations(range(len(places)), 2))).T
    own, other = places[one], places[two]
    new = shared[own] & shared[other]
    new[:, 1:] &= (own[:, 1:] != own[:, :-1]) | (other[:, 1:] != other[:, :-1])
    turn, own, other = np.nonzero(new)[0], own[new], other[new]
    return mixed(mixed(shingles[own] + turn.astype(np.uint64)) + shingles[other]), own


def passage_hashes(shingles: np.ndarray, least: int) -> np.ndarray:
    """A hash of the ``least`` shingles from each place on."""
    found, width = shingles, 1
    while 2 * width <= least:
        found, width = mixed(mixed(found[:-width]) + found[width:]), 2 * width
    gap = least - width
    return mixed(mixed(found[:-gap]) + found[gap:]) if gap else found


def common_passage(a: np.ndarray, b: np.ndarray, at: int, start: int, least: int, percent: int) -> tuple[int, int] | None:
    """The passage of ``b`` around its anchor ``start`` that is like ``a`` around ``at``, as first and last shingle.

    Of all passages with the anchor, those most equal in step are compared: a
    quarter of their shingles must be equal in step, and ``percent`` of their
    distinct shingles must be in common. The passage is
    then extended as long as shingles are equal in step.
    """
    before, after = min(at, start, least - 1), min(len(a) - at, len(b) - start, least)
    if before + after < least:
        return None
    equal = np.append(0, np.cumsum(a[at - before : at + after] == b[start - before : start + after]))
    runs = equal[least:] - equal[:-least]
    if 4 * runs.max() < least:
        return None
    shift = int(np.argmax(runs)) - before
    at, start = at + shift, start + shift
    x, y = a[at : at + least], b[start : start + least]
    if not np.array_equal(x, y):
        common = len(np.intersect1d(x, y))
        if 100 * common < percent * (len(np.unique(x)) + len(np.unique(y)) - common):
            return None
    after = min(len(a) - at, len(b) - start)
    unlike = np.flatnonzero(a[at + least : at + after] != b[start + least : start + after])
    last = start + (least + unlike[0] if len(unlike) else after) - 1
    before = min(at, start)
    unlike = np.flatnonzero(a[at - before : at] != b[start - before : start])
    return int(start - before + (unlike[-1] + 1 if len(unlike) else 0)), int(last)


def verbatim_spans(a: np.ndarray, b: np.ndarray, shift: int, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` shingles of ``b`` that ``a`` has ``shift`` places further on, as first and last shingle."""
    begin, end = max(0, -shift), min(len(b), len(a) - shift)
    if end - begin < least:
        return []
    equal = np.concatenate([[False], a[begin + shift : end + shift] == b[begin:end], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2) + begin
    return [(first, last - 1) for first, last in edges.tolist() if last - first >= least]


def _as_batches(rows: Iterator[tuple], names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rows of whole numbers as Arrow batches."""
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*part)], list(names))


def _compare_in_turns(pairs: DataFrame, docs: DataFrame, compare: Callable, names: Sequence[str], name: str) -> DataFrame:
    """What ``compare`` makes of the documents in ``pairs`` of (key, leader, at, id, place), each beside its leader.

    A document's text is needed once for each of its leaders. They are taken in turns, so
    that no more texts are under way at once than there are documents.
    """
    step = F.struct((F.col("at") - F.col("place")).alias("shift"), "place", "key")
    spans = staged(pairs.groupBy("leader", "id").agg(F.collect_list(step).alias("spans")), "passage-spans")
    turns = max(1, -(-spans.count() // max(1, docs.count())))
    schema, found = ", ".join(f"{column} long" for column in names), []
    for turn in range(turns):
        dealt = _with_leaders(spans.where(F.pmod(F.xxhash64("leader"), F.lit(turns)) == turn), docs)
        found.append(staged(dealt.mapInArrow(lambda batches: _as_batches(compare(batches), names), schema), name))
    discard(spans)
    return reduce(DataFrame.union, found)


def _with_leaders(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Texts of the documents in ``spans`` of (leader, id, spans), dealt so that each follows its leader."""
    parts = spans.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    queries = spans.join(parts, "leader").select("leader", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.lit(True).alias("query"), "id", "spans")
    leaders = parts.select(
        "leader",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(False).alias("query"),
        F.col("leader").alias("id"),
        F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"),
    )
    dealt = queries.union(leaders).join(docs, "id").select("leader", "part", "query", "id", "spans", "text")
    return dealt.repartition("leader", "part").sortWithinPartitions("leader", "part", "query")


def _beside_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, list[dict]]]:
    """Each document dealt by :func:`_with_leaders`: its id, its leader's, the shingles of the leader and its own, and where they meet."""
    block = own = None
    for batch in batches:
        for leader, part, query, doc_id, spans, text in zip(*batch.columns):
            shingles, met = shingle_hashes(word_hashes(text.as_py() or b""), WIDTH), (leader.as_py(), part.as_py())
            if not query.as_py():
                block, own = met, shingles
            elif met == block:
                yield doc_id.as_py(), met[0], own, shingles, spans.as_py()


def _one_text_per_id(docs: DataFrame) -> DataFrame:
    """Leave out all texts but one of each id that has several."""
    text_hash = F.xxhash64("text")
    several = docs.groupBy("id").agg(F.min(text_hash).alias("chosen"), F.max(text_hash).alias("other")).where("chosen < other")
    return docs.join(staged(several, "repeated-ids"), "id", "left").where(F.col("chosen").isNull() | (text_hash == F.col("chosen"))).select("id", "text")


def _verbatim_passages(docs: DataFrame, least: int) -> DataFrame:
    """Passages that a document with a smaller id has word by word: id, leader, start, end and shift.

    A passage reaches at least half its length to one side of its least shingle,
    so documents meet on that shingle and the one half a passage beside it. Each
    is compared with the first that has both. What that one lacks isn't found here.
    """
    side = least // 2

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                shingles = shingle_hashes(word_hashes(text.as_py() or b""), WIDTH)
                places = compact_windows(mixed(shingles + np.uint64(1)), least)[2]
                left, right = places[places >= side], places[places + side < len(shingles)]
                anchors, beside = np.append(left, right), np.append(left - side, right + side)
                found.append((mixed(mixed(shingles[anchors]) + shingles[beside] + (beside > anchors).astype(np.uint64)), anchors))
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(k) for k, _ in found])
            hashes, places = (np.concatenate([f[i] for f in found]) for i in (0, 1)) if found else (np.empty(0, np.uint64), ids)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids, pa.int64()), pa.array(places, pa.int32())], ["key", "id", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, leader, own, shingles, spans in _beside_leaders(batches):
            for shift in {span["shift"] for span in spans}:
                for first, last in verbatim_spans(own, shingles, shift, least):
                    yield doc_id, leader, first, last + WIDTH, shift

    keyed = staged(docs.mapInArrow(keys, "key long, id long, place int"), "verbatim-keys")
    first = keyed.groupBy("key").agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last")).where("first.id < last")
    leaders = staged(first.select("key", "first"), "verbatim-leaders")
    met = keyed.join(leaders, "key").where("first.id < id")
    pairs = staged(met.select("key", F.col("first.id").alias("leader"), F.col("first.place").alias("at"), "id", "place"), "verbatim-pairs")
    discard(keyed, leaders)
    found = _compare_in_turns(pairs, docs, compare, PASSAGE, "verbatim-passages")
    discard(pairs)
    return found


def _with_shared(docs: DataFrame, least: int) -> DataFrame:
    """Stage the documents of distinct ids with ``shared``: those of their least shingles that are least in another document too.

    Passages can only meet on such shingles, and most texts have few of them.
    Passages in the spans ``known`` are left out.
    """

    def least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, found = batch.slice(begin, 500), []
                for text, known in zip(part.column(1), part.column(2)):
                    shingles = shingle_hashes(word_hashes(text.as_py() or b""), WIDTH)
                    found.append(np.unique(shingles[open_places(shingles, least, known.as_py())]) if len(shingles) >= least else shingles[:0])
                ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids, pa.int64())], ["shingle", "id"])

    found = staged(docs.select("id", "text", "known").mapInArrow(least_shingles, "shingle long, id long"), "least-shingles")
    several = staged(found.groupBy("shingle").count().where("count > 1").select("shingle"), "shared-shingles")
    shared = staged(found.join(several, "shingle").groupBy("id").agg(F.collect_set("shingle").alias("shared")), "shared-by-text")
    discard(found, several)
    texts = staged(docs.join(shared.where("size(shared) > 1"), "id").dropDuplicates(["id"]), "passage-texts")
    discard(shared)
    return texts


def _keyed(texts: DataFrame, least: int) -> DataFrame:
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, found = batch.slice(begin, 500), []
                for text, shared, known in zip(*part.columns[1:]):
                    shingles = shingle_hashes(word_hashes(text.as_py() or b""), WIDTH)
                    marks = np.isin(shingles, shared.values.to_numpy().view(np.uint64))
                    found.append(passage_keys(shingles, open_places(shingles, least, known.as_py()), marks))
                ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(k) for k, _ in found])
                columns = [np.concatenate([f[i] for f in found]) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(ids, pa.int64()), pa.array(columns[1], pa.int32())], ["key", "id", "place"])

    return texts.select("id", "text", "shared", "known").mapInArrow(keys, "key long, id long, place int")


def _compared(pairs: DataFrame, docs: DataFrame, least: int, percent: int, aside: int) -> DataFrame:
    """Compare candidate passages of (leader, id, at, place).

    Returns each passage that is alike, without a key, and new keys for the
    anchors of the others, made of the old key (``was``) and one shingle beside it.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, leader, own, shingles, spans in _beside_leaders(batches):
            shift, last, unlike = None, -1, []
            for span in sorted(spans, key=lambda s: (s["shift"], s["place"])):
                place = span["place"]
                if span["shift"] == shift and place <= last:
                    continue  # in the passage just found
                if unlike and unlike[-1][1:] == (place, span["shift"]):
                    unlike.append((span["key"], place, span["shift"]))
                    continue  # just compared, for another key
                if found := common_passage(own, shingles, place + span["shift"], place, least, percent):
                    shift, last = span["shift"], found[1]
                    yield doc_id, leader, found[0], last + WIDTH, shift, None, None
                    continue
                unlike.append((span["key"], place, span["shift"]))
            was, places, _ = np.array(unlike, np.int64).reshape(-1, 3).T
            for step in (-aside, aside):
                inside = (places + step >= 0) & (places + step < len(shingles))
                old, at = was[inside], places[inside]
                keys = mixed(shingles[at + step] + old.view(np.uint64) + np.uint64(step > 0)).view(np.int64)
                for key, place, own_key in zip(keys.tolist(), at.tolist(), old.tolist()):
                    yield doc_id, leader, place, None, None, key, own_key

    return _compare_in_turns(pairs, docs, compare, (*PASSAGE, "key", "was"), "compared-passages")


def _exact_passages(places: DataFrame, texts: DataFrame, least: int) -> DataFrame:
    """Passages around the given places (id, place) that are word by word in another document's, too.

    They are grouped by all their words, so no passage depends on what others have in common.
    """

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part, found = batch.slice(begin, 500), []
                for text, around in zip(part.column(1), part.column(2)):
                    shingles, around = shingle_hashes(word_hashes(text.as_py()), WIDTH), around.values.to_numpy()
                    n = max(0, len(shingles) - least + 1)
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, np.clip(around - least + 1, 0, n), 1)
                    np.add.at(edges, np.clip(around + 1, 0, n), -1)
                    starts = np.flatnonzero(np.cumsum(edges)[:n])
                    found.append((passage_hashes(shingles, least)[starts] if n else shingles[:0], starts))
                ids = np.repeat(part.column(0).to_numpy(zero_copy_only=False), [len(f) for f, _ in found])
                hashes, starts = (np.concatenate([f[i] for f in found]) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids, pa.int64()), pa.array(starts, pa.int64())], ["passage", "id", "start"])

    around = places.groupBy("id").agg(F.collect_set(F.col("place").cast("long")).alias("around"))
    marked = texts.join(around, "id").select("id", "text", "around")
    placed = staged(marked.mapInArrow(passages, "passage long, id long, start long"), "exact-passages")
    own = F.struct("id", "start")
    several = placed.groupBy("passage").agg(F.min(own).alias("first"), F.max(own).alias("last")).where("first.id < last.id")
    like = F.when(F.col("id") == F.col("first.id"), F.col("last")).otherwise(F.col("first"))
    alike = placed.join(several, "passage").select("id", "start", like["id"].alias("leader"), (like["start"] - F.col("start")).alias("shift"))
    run = F.col("start") - F.row_number().over(Window.partitionBy("id", "leader", "shift").orderBy("start"))
    joined = alike.withColumn("run", run).groupBy("id", "leader", "shift", "run")
    found = staged(joined.agg(F.min("start").alias("start"), (F.max("start") + least + WIDTH - 1).alias("end")), "exact-runs")
    discard(placed)
    return found


def find_repeated_passages(docs: DataFrame, words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """Passages of at least ``words`` words that another document has as well.

    Returns doc_id, start_word and end_word (exclusive), and like_id, like_start
    and like_end, a passage elsewhere that it is like. Every document of a
    repeated passage has a row; documents without one have none, nor do null or
    shorter texts. Rows without a doc_id are left out, and rows that share one
    count as one document.

    Documents that meet on a key are compared with the first of them. Those
    unlike it are grouped anew by what stands beside the key's place, so that a
    shorter passage which many documents share doesn't hide a longer one. Where
    some are unlike the first, exact passages are also looked up by all their words.
    """
    ship_package(docs.sparkSession)
    least = words - WIDTH + 1
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    docs = _one_text_per_id(docs)
    found = [_verbatim_passages(docs, least)]
    known = staged(found[0].groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("known")), "known-passages")
    texts = _with_shared(docs.join(known, "id", "left"), least)
    keyed = staged(_keyed(texts, least), "passage-keys")
    one = F.struct("id", "place")
    # The first document's other places are compared with the last document.
    other = F.when(F.col("id") == F.col("first.id"), F.col("last")).otherwise(F.col("first"))
    for turn, aside in enumerate((*ASIDE, 0)):
        ends = keyed.groupBy("key").agg(F.min(one).alias("first"), F.max(one).alias("last")).where("first.id < last.id")
        met = keyed.join(ends, "key").where(one != F.col("first"))
        pairs = staged(met.select("key", other["id"].alias("leader"), other["place"].alias("at"), "id", "place"), "passage-pairs")
        if not turn:
            discard(keyed)
        if turn and pairs.isEmpty():
            break
        compared = _compared(pairs, texts.select("id", "text"), least, percent, aside)
        if not turn:
            mixed_keys = compared.where("key is not null").select(F.col("was").alias("key")).distinct()
            members = pairs.join(mixed_keys, "key")
            places = members.select("id", "place").union(members.select("leader", "at"))
            found.append(_exact_passages(places, texts, least).select(*PASSAGE))
        discard(pairs)
        found.append(compared.where("key is null").select(*PASSAGE))
        keyed = compared.where("key is not null").select("key", "id", F.col("start").cast("int").alias("place"))
    alike = reduce(DataFrame.union, found).withColumns({"like_start": F.expr("start + shift"), "like_end": F.expr("end + shift")})
    own = alike.select(F.col("id").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"), F.col("leader").alias("like_id"), "like_start", "like_end")
    other = alike.select("leader", "like_start", "like_end", "id", "start", "end")
    like = F.min(F.struct("like_id", "like_start", "like_end")).alias("like")
    return own.union(other).groupBy("doc_id", "start_word", "end_word").agg(like).select("doc_id", "start_word", "end_word", "like.*")
