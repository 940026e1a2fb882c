"""Passages that repeat an earlier document, found by their order as suffixes.

In suffix order the earlier matches of a position are its previous and next smaller
positions. For matches of a fixed length the order need not look further than that
many bytes: of neighbours that agree on them the smallest document id comes first
and keeps the passage; the others lose it.

One array over a whole corpus fits no machine. Every string of the given
length is therefore filed under its minimiser, the lowest hash of its 24-byte
grams, which equal strings share. Strings whose minimiser occurs in a single
document can't repeat and drop out. The rest are ordered per batch of
documents, so that each task hands on a string at most once however often it
occurs, and then per bucket of minimisers over all batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeboard.llm.shingles import mixed
from edgeboard.llm.staging import staged

_GRAM = 24
# Text bytes that one batch orders at a time, and that one bucket stands for.
BATCH_BYTES = 6 << 20
BUCKET_BYTES = 4 << 20
_LAST = np.iinfo(np.int64).max
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)

_BUCKETS = "bucket int, done boolean, nodes binary, ids binary, keys binary, starts binary, lengths binary, content binary"
_BUCKET_SCHEMA = pa.schema([("bucket", pa.int32()), ("done", pa.bool_()), *[(c, pa.binary()) for c in ("nodes", "ids", "keys", "starts", "lengths", "content")]])


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as a number in text order."""
    ones = data.astype(np.uint64)
    twos = ones[:-1] << np.uint64(8) | ones[1:]
    fours = twos[:-2] << np.uint64(16) | twos[2:]
    return fours[:-4] << np.uint64(32) | fours[4:]


def _minimisers(eights: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the lowest hash of its grams."""
    low = mixed(mixed(eights[:-16] * _PRIME + eights[8:-8]) * _PRIME + eights[16:])
    width, grams = 1, length - _GRAM + 1
    while 2 * width <= grams:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = grams - width
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def _runs(values: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal neighbours."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _may_repeat(eights: np.ndarray, starts: np.ndarray, offsets: list[int]) -> np.ndarray:
    """The strings that can be equal to another: all that are, and few others."""
    hashes = np.zeros(len(starts), np.uint64)
    for k in offsets:
        hashes = (hashes ^ eights[starts + k]) * _PRIME
        hashes ^= hashes >> np.uint64(30)
    in_order = np.sort(hashes)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    marks = np.zeros(1 << 24, bool)
    marks[twice >> np.uint64(40)] = True
    return np.flatnonzero(marks[hashes >> np.uint64(40)])


def _earlier_matches(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings at ``starts`` also start in a document with a smaller id.

    Suffixes that may repeat are put in the order of their first ``length`` bytes.
    Equal ones then stand side by side in the order of their ids, so the first of
    them is the previous smaller position of all others.
    """
    eights, offsets = _eights(data), [*range(0, length - 8, 8), length - 8]
    some = _may_repeat(eights, starts, offsets)
    parts = [eights[starts[some] + k] for k in offsets]
    order = np.lexsort((ids[some], *reversed(parts)))
    differs = np.zeros(max(len(order) - 1, 0), bool)
    for part in parts:
        differs |= part[order[1:]] != part[order[:-1]]
    runs = np.flatnonzero(np.concatenate([[True], differs]))[: len(order)]
    own = ids[some[order]]
    out = np.zeros(len(starts), dtype=bool)
    out[some[order]] = own > np.repeat(own[runs], np.diff(runs, append=len(order)))
    return out


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of some megabytes of text, which is the first column; at least one row each."""
    for batch in batches:
        ends = np.cumsum([x.as_buffer().size if x.is_valid else 0 for x in batch.column(0)])
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + BATCH_BYTES)))
            yield batch.slice(at, stop - at)
            at = stop


def _row(bucket: int, done: bool, **columns: np.ndarray | bytes) -> dict:
    return {"bucket": bucket, "done": done} | {k: v if isinstance(v, bytes) else v.tobytes() for k, v in columns.items()}


def _numbers(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in table.column(column).to_pylist() if x), dtype=kind)


def _anchor_rows(length: int, buckets: int):
    """Distinct minimisers of each document, by bucket; those that two documents of a batch share are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(_batches(batches)):
            keys, owners = [], []
            for row, text in enumerate(batch.column(0).to_pylist()):
                if text and len(text) >= length:
                    low = _minimisers(_eights(np.frombuffer(text, np.uint8)), length)
                    keys.append(np.unique(low[_runs(low)]))
                    owners.append(np.full(len(keys[-1]), row))
            if not keys:
                continue
            key, owner = np.concatenate(keys), np.concatenate(owners)
            nodes = batch.column(1).to_numpy()
            order = np.argsort(key, kind="stable")
            starts = _runs(key[order])
            sizes = np.diff(starts, append=len(order))
            shared = np.empty(len(key), dtype=bool)
            shared[order] = np.repeat(sizes > 1, sizes)
            rows = [_row(turn % buckets, True, nodes=nodes[owner[shared]], keys=key[shared])]
            # One entry speaks for all documents of the batch that have the minimiser.
            speaks = np.zeros(len(key), dtype=bool)
            speaks[order[starts]] = True
            bucket = (key & _LOW) % np.uint64(buckets)
            sent = np.flatnonzero(speaks)
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            cuts = _runs(bucket[sent])
            for part in np.split(sent, cuts[1:]):
                rows.append(_row(int(bucket[part[0]]), False, nodes=nodes[owner[part]], keys=(key[part] >> np.uint64(32)).astype("u4"), content=shared[part].tobytes()))
            yield pa.RecordBatch.from_pylist(rows, schema=_BUCKET_SCHEMA)

    return run


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and upper half of a minimiser: enough to tell it from the others of its bucket."""
    return ((keys & _LOW) % np.uint64(buckets)) << np.uint64(32) | keys >> np.uint64(32)


def _shared_anchors(buckets: int):
    """Per document, the minimisers that another document has too."""

    def run(table: pa.Table) -> pa.Table:
        done, open_ = table.filter(table["done"]), table.filter(pa.compute.invert(table["done"]))
        nodes, keys = [_numbers(done, "nodes", "i8")], [_short(_numbers(done, "keys", "u8"), buckets)]
        if open_.num_rows:
            key, node, known = _numbers(open_, "keys", "u4"), _numbers(open_, "nodes", "i8"), _numbers(open_, "content", "?")
            order = np.argsort(key, kind="stable")
            starts = _runs(key[order])
            sizes = np.diff(starts, append=len(order))
            asked = order[np.repeat(sizes > 1, sizes)]
            asked = asked[~known[asked]]
            nodes.append(node[asked])
            keys.append(np.uint64(open_["bucket"][0].as_py()) << np.uint64(32) | key[asked].astype(np.uint64))
        node, key = np.concatenate(nodes), np.concatenate(keys)
        return pa.table({"node": node, "key": key.view(np.int64)})

    return run


def _string_rows(length: int, buckets: int):
    """Strings with a shared minimiser that no earlier document of the batch has; the others are settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, batch in enumerate(_batches(batches)):
            regions, content = [], []
            nodes, ids = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for row, text in enumerate(batch.column(0).to_pylist()):
                low = _minimisers(_eights(np.frombuffer(text, np.uint8)), length)
                starts = _runs(low)
                shared = np.sort(batch.column(3)[row].values.to_numpy().view(np.uint64))
                mine = _short(low[starts], buckets)
                known = shared[np.minimum(np.searchsorted(shared, mine), len(shared) - 1)] == mine
                # A region is a run of strings with one minimiser.
                begin, count = starts[known], np.diff(starts, append=len(low))[known]
                regions.append((np.full(len(begin), row), begin, count, low[begin]))
                content += [text[i : i + n + length - 1] for i, n in zip(begin.tolist(), count.tolist())]
            row, begin, count, low = (np.concatenate(x) for x in zip(*regions))
            if not len(row):
                continue
            region = np.repeat(np.arange(len(row)), count)
            within = np.arange(len(region)) - np.repeat(np.cumsum(count) - count, count)
            sizes = count + length - 1
            places = (np.cumsum(sizes) - sizes)[region] + within
            gone = _earlier_matches(np.frombuffer(b"".join(content), np.uint8), places, ids[row[region]], length)
            rows = [_row(turn % buckets, True, **_spans(nodes[row[region[gone]]], begin[region[gone]] + within[gone]))]
            # Of each string only the smallest id of the batch is handed on, in runs of neighbours.
            sent = np.flatnonzero(~gone)
            runs = np.flatnonzero(np.concatenate([[True], (region[sent][1:] != region[sent][:-1]) | (np.diff(within[sent]) != 1)]))
            of, first = region[sent[runs]], within[sent[runs]]
            strings = np.diff(runs, append=len(sent))
            bucket = (low[of] & _LOW) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            for part in np.split(order, _runs(bucket[order])[1:]):
                r, s, n = of[part], first[part], strings[part] + length - 1
                text = b"".join([content[i][j : j + k] for i, j, k in zip(r.tolist(), s.tolist(), n.tolist())])
                rows.append(_row(int(bucket[part[0]]), False, nodes=nodes[row[r]], ids=ids[row[r]], starts=(begin[r] + s).astype("u4"), lengths=n.astype("u4"), content=pa.compress(text, "zstd", asbytes=True)))
            yield pa.RecordBatch.from_pylist(rows, schema=_BUCKET_SCHEMA)

    return run


def _spans(nodes: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings of one document as first position and count."""
    if not len(at):
        return {"nodes": nodes, "starts": np.empty(0, "u4"), "lengths": np.empty(0, "u4")}
    cuts = np.flatnonzero(np.concatenate([[True], (nodes[1:] != nodes[:-1]) | (np.diff(at) != 1)]))
    return {"nodes": nodes[cuts], "starts": at[cuts].astype("u4"), "lengths": np.diff(cuts, append=len(at)).astype("u4")}


def _repeated_strings(length: int):
    def run(table: pa.Table) -> pa.Table:
        done, open_ = table.filter(table["done"]), table.filter(pa.compute.invert(table["done"]))
        found = [(_numbers(done, "nodes", "i8"), _numbers(done, "starts", "u4"), _numbers(done, "lengths", "u4"))]
        if open_.num_rows:
            packed = zip(open_["content"].to_pylist(), open_["lengths"].to_pylist())
            texts = [pa.decompress(x, int(np.frombuffer(n, "u4").sum()), "zstd", asbytes=True) for x, n in packed]
            data = np.frombuffer(b"".join(texts), "u1")
            node, ids = _numbers(open_, "nodes", "i8"), _numbers(open_, "ids", "i8")
            start, size = _numbers(open_, "starts", "u4").astype(np.int64), _numbers(open_, "lengths", "u4").astype(np.int64)
            strings = size - length + 1
            region = np.repeat(np.arange(len(size)), strings)
            within = np.arange(len(region)) - np.repeat(np.cumsum(strings) - strings, strings)
            gone = _earlier_matches(data, (np.cumsum(size) - size)[region] + within, ids[region], length)
            spans = _spans(node[region[gone]], start[region[gone]] + within[gone])
            found.append((spans["nodes"], spans["starts"], spans["lengths"]))
        nodes, starts, counts = (np.concatenate(x) for x in zip(*found))
        return pa.table({"node": nodes, "start": starts.astype(np.int32), "stop": (starts + counts + length - 1).astype(np.int32)})

    return run


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50) -> DataFrame:
    """``(node, spans)``: the bytes of each document that repeat a smaller ``key``.

    A byte is in a span if a string of ``length`` bytes (24 or more) covers it
    that also starts in a document with a smaller key. ``spans`` are maximal,
    ``[start, stop)`` in UTF-8 bytes; ``node`` is ``document_node`` of the row.
    Documents without any are absent. Rows with equal keys never count as
    earlier than each other, and a null key counts as the largest.
    """
    if length < 24:
        raise ValueError("length must be at least 24")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    rows = docs.select(F.col(text).cast("binary").alias("text"), document_node(text, key).alias("node"), F.coalesce(F.col(key).cast("long"), F.lit(int(_LAST))).alias("id"))
    rows = rows.where(F.octet_length("text") >= length)
    anchors = rows.select("text", "node").mapInArrow(_anchor_rows(length, buckets), _BUCKETS)
    shared = staged(anchors.groupBy("bucket").applyInArrow(_shared_anchors(buckets), "node long, key long"), "shared_anchors")
    known = shared.groupBy("node").agg(F.collect_list("key").alias("keys"))
    strings = rows.join(known, "node").select("text", "node", "id", "keys").mapInArrow(_string_rows(length, buckets), _BUCKETS)
    spans = staged(strings.groupBy("bucket").applyInArrow(_repeated_strings(length), "node long, start int, stop int"), "repeated_strings")
    joined = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.array().cast("array<struct<start:int,stop:int>>"),
        lambda done, s: F.when((F.size(done) > 0) & (F.element_at(done, -1)["stop"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop"))))
        ).otherwise(F.concat(done, F.array(s))),
    )
    return spans.groupBy("node").agg(joined.alias("spans"))


def document_node(text: str, key: str):
    """A number for a row's key and text; only rows equal in both share it."""
    return F.xxhash64(F.col(key), F.col(text))


def without_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = 50) -> DataFrame:
    """Adds ``spans`` (see ``repeated_spans``; empty if none) and ``kept``, the remaining bytes.

    A null text counts as empty. Existing columns of these names are replaced.
    """
    spans = repeated_spans(docs, text, key, length)
    named = docs.drop("spans", "kept").withColumn("_node", document_node(text, key))
    joined = named.join(spans.withColumnRenamed("node", "_node"), "_node", "left").drop("_node")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    empty = F.array().cast("array<struct<start:int,stop:int>>")
    spans_or_none = F.coalesce("spans", empty)
    starts = F.concat(F.array(F.lit(0)), F.transform(spans_or_none, lambda s: s["stop"]))
    stops = F.concat(F.transform(spans_or_none, lambda s: s["start"]), F.array(F.octet_length(data)))
    pieces = F.zip_with(starts, stops, lambda a, b: F.hex(F.substring(data, a + 1, b - a)))
    rest = F.when(F.col("spans").isNull(), data).otherwise(F.unhex(F.array_join(pieces, "")))
    return joined.withColumn("kept", rest).withColumn("spans", spans_or_none)
