"""Exact removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would have to be built in one place. Here every string of the
minimum length is assigned to an anchor, a short piece of it that depends on its bytes alone, so
equal strings share an anchor wherever they stand. Spark brings the surroundings of equal anchors
together, and a Burrows-Wheeler transform of those few finds the common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from themelens.session import stored

MIN_BYTES = 400
#: Length of an anchor. The shorter it is, the fewer there are, and the more are equal by chance.
ANCHOR_BYTES = 96
#: Surroundings of one anchor that are compared in one task; more are split by what they share.
GROUP_ROWS = 20_000
_BLOCK = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_CODES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
_ABSENT = 0xFF  # a byte that UTF-8 never has


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_ODD, _BLOCK + 4096), _powers(pow(_ODD, -1, 1 << 64), _BLOCK + 4096)


def anchors(data: bytes, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES) -> Iterator[tuple[np.ndarray, ...]]:
    """Hash, position, and first and last start of the strings of ``min_bytes`` that each anchor stands for.

    The anchor of a string is the piece of ``anchor_bytes`` in it with the least hash, the
    leftmost of equals. Long texts come in several blocks.
    """
    width = min_bytes - anchor_bytes + 1
    for at in range(0, len(data) - min_bytes + 1, _BLOCK):
        part = np.frombuffer(data, np.uint8, min(_BLOCK + min_bytes - 1, len(data) - at), at)
        n = len(part)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[part] * _UP[:n], out=sums[1:])
        hashes = (sums[anchor_bytes:] - sums[:-anchor_bytes]) * _DOWN[:n - anchor_bytes + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_ODD)
        pieces, starts = len(hashes), n - min_bytes + 1
        # The least of every run of `width` keys: the end of one row of the table and the start of the next.
        keys = np.full(-(-pieces // width) * width, np.iinfo(np.uint64).max)
        keys[:pieces] = hashes & np.uint64(~0x1FFFFF & (1 << 64) - 1) | np.arange(pieces, dtype=np.uint64)
        table = keys.reshape(-1, width)
        ahead = np.minimum.accumulate(table, axis=1).ravel()[width - 1:width - 1 + starts]
        behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
        chosen = (np.minimum(ahead, behind) & np.uint64(0x1FFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], starts) - 1
        yield hashes[chosen[first]].view(np.int64), chosen[first] + at, first + at, last + at


def repeated_starts(contexts: list[bytes], before: np.ndarray, min_bytes: int = MIN_BYTES,
                    anchor_bytes: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``min_bytes`` around an anchor occur in another context at the same place.

    ``before``: how many bytes each context has before its anchor. Returns pairs of a context's
    number and a start within it.

    The contexts are aligned at their anchors, and a positional Burrows-Wheeler transform of them
    is extended backwards, one byte of all contexts at a time. It keeps the contexts sorted by what
    follows, so equal strings are neighbours, and derives how far neighbours agree from the step
    before. A common prefix of ``min_bytes`` ends the search for that start.
    """
    reach = min_bytes - anchor_bytes
    columns, n = reach + min_bytes, len(contexts)
    table = np.full((n, columns), _ABSENT, np.uint8)
    first = reach - before
    for row, context, a in zip(table, contexts, first):
        row[a:a + len(context)] = np.frombuffer(context, np.uint8)
    last = first + np.array([len(c) for c in contexts]) - min_bytes
    table = np.ascontiguousarray(table.T)
    order = np.arange(n)
    # agree[i]: the column up to which the i-th context in order equals the one before it.
    agree = np.full(n + 1, columns)
    agree[0] = agree[n] = 0
    found = []
    for column in range(columns - 1, -1, -1):
        byte = table[column][order]
        to = np.argsort(byte, kind="stable")
        order, byte = order[to], byte[to]
        a, b = to[:-1] + 1, to[1:] + 1
        new = agree[np.minimum(a, n)]
        same = byte[1:] == byte[:-1]
        far = np.flatnonzero(same & (b > a + 1))
        if len(far):
            # Contexts with other bytes stood in between: the least agreement on the way counts.
            new[far] = np.minimum.reduceat(agree, np.stack([a[far], b[far]], axis=1).ravel())[::2]
        new[~same] = column
        agree[1:n] = new
        if column <= reach:
            equal = agree >= column + min_bytes
            rows = order[equal[:-1] | equal[1:]]
            rows = rows[(first[rows] <= column) & (column <= last[rows])]
            found.append((rows, column - first[rows]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last start of each run of successive starts."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    return rows[new], starts[new], starts[np.append(new[1:], len(rows)) - 1] if len(rows) else starts


def cover(data: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``data`` without the bytes of ``spans``, and how many runs of bytes were removed."""
    kept, end, runs = [], 0, 0
    for a, b in sorted(spans):
        if a > end or not runs:
            kept.append(data[end:a])
            runs += 1
        end = max(end, b)
    kept.append(data[end:])
    return b"".join(kept), runs


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.row_id) & (a.text_hash == b.row_hash)


def repeated_spans(texts: DataFrame, min_bytes: int = MIN_BYTES, anchor_bytes: int = ANCHOR_BYTES,
                   group_rows: int = GROUP_ROWS) -> DataFrame:
    """``row_id, row_hash, spans``: per text (``doc_id, text_hash, data``) the byte ranges that repeat."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            for value in batch.column(2):
                data = value.as_buffer().to_pybytes()
                parts = list(anchors(data, min_bytes, anchor_bytes))
                joined = [np.concatenate(p) for p in zip(*parts)] or [np.zeros(0, np.int64)] * 4
                view = memoryview(data)
                digests = [xxhash.xxh3_64_intdigest(view[a:b + min_bytes]) - (1 << 63)
                           for a, b in zip(joined[2].tolist(), joined[3].tolist())]
                for column, values in zip(columns, [*joined, np.array(digests, np.int64)]):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *[
                pa.array(c, pa.list_(pa.int64())) for c in columns]], [
                "doc_id", "text_hash", "anchor", "place", "first", "last", "digest"])

    lists = ["anchor", "place", "first", "last", "digest"]
    found = texts.mapInArrow(find, f"doc_id {id_type}, text_hash long, " + ", ".join(f"{c} array<long>" for c in lists))
    found = found.select("doc_id", "text_hash", F.explode(F.arrays_zip(*lists)).alias("a")).select(
        "doc_id", "text_hash", "a.anchor", "a.digest", F.col("a.first").cast("int").alias("first"),
        (F.col("a.place") - F.col("a.first")).cast("short").alias("before"),
        (F.col("a.last") - F.col("a.first")).cast("short").alias("more"))
    found = stored(found, "anchors")
    # Stored tables carry no partitioning, so that Spark can split a frequent anchor in the joins.
    shared = stored(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "frequent-anchors")
    found = stored(found.join(shared, "anchor", "left_semi"), "shared-anchors")

    # Anchors with equal surroundings make one class; two or more of them repeat from end to end.
    one = ["anchor", "digest", "before", "more"]
    classes = stored(found.groupBy(*one).agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first")).alias(
        "of")), "classes")
    whole = found.join(classes.where("n > 1").select(*one), one).select(
        "doc_id", "text_hash", "first", (F.col("first") + F.col("more") + min_bytes).alias("end"))

    # Where one anchor has several surroundings, one of each class is compared with the others.
    contested = stored(classes.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "contested")
    wanted = classes.join(contested, "anchor", "left_semi").select(
        F.col("of.doc_id").alias("row_id"), F.col("of.text_hash").alias("row_hash"),
        F.struct("anchor", F.col("of.first").alias("first"), "before", "more", (F.col("n") > 1).alias("whole")).alias("at"))
    wanted = wanted.groupBy("row_id", "row_hash").agg(F.collect_list("at").alias("wanted"))
    cut = texts.join(wanted, _same_row(texts, wanted)).select(
        "doc_id", "text_hash", "data", F.explode("wanted").alias("at")).select(
        "doc_id", "text_hash", F.col("at.anchor").alias("key"), "at.first", "at.before", "at.whole",
        F.substring("data", F.col("at.first") + 1, F.col("at.more") + min_bytes).alias("context"))
    partly = _compare(stored(cut, "surroundings"), min_bytes, anchor_bytes, group_rows)
    return whole.unionByName(partly).groupBy(F.col("doc_id").alias("row_id"), F.col("text_hash").alias("row_hash")).agg(
        F.collect_set(F.struct("first", "end")).alias("spans"))


def _compare(cut: DataFrame, min_bytes: int, anchor_bytes: int, group_rows: int) -> DataFrame:
    """``doc_id, text_hash, first, end`` of the strings in ``cut`` that repeat under the same key.

    A key with more than ``group_rows`` rows is split: its strings are halved by where they start
    before the anchor, and each half gets a new key from the longer piece that all of it shares.
    Halves of a single start share the whole string, so counting them is enough.
    """
    id_type = cut.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_hash", "first", "end"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []

        def results(table: pa.Table) -> pa.RecordBatch:
            rows, starts = repeated_starts(table["context"].to_pylist(), table["before"].to_numpy().astype(int),
                                           min_bytes, anchor_bytes)
            new = ~table["whole"].to_numpy()[rows]
            rows, first, last = _runs(rows[new], starts[new])
            base = table["first"].to_numpy()[rows]
            table = table.select(["doc_id", "text_hash"]).take(pa.array(rows)).combine_chunks()
            return pa.RecordBatch.from_arrays([
                pa.concat_arrays(table["doc_id"].chunks) if len(rows) else pa.array([], table["doc_id"].type),
                pa.concat_arrays(table["text_hash"].chunks) if len(rows) else pa.array([], pa.int64()),
                pa.array(base + first, pa.int32()), pa.array(base + last + min_bytes, pa.int32())], names)

        for batch in batches:
            waiting.append(pa.Table.from_batches([batch]))
            if sum(map(len, waiting)) >= group_rows:
                table = pa.concat_tables(waiting)
                # Rows come sorted by key; the last key may go on in the next batch.
                keys = table["key"].to_numpy()
                split = int(np.searchsorted(keys, keys[-1]))
                if split:
                    yield results(table.slice(0, split))
                waiting = [table.slice(split)]
        if waiting and sum(map(len, waiting)):
            yield results(pa.concat_tables(waiting))

    # The place of a string is how far before the anchor it starts.
    parts, out = cut.withColumn("low", F.lit(0)).withColumn("high", F.lit(min_bytes - anchor_bytes)), None
    while True:
        sizes = stored(parts.groupBy("key").agg(F.count("*").alias("n"), F.max("whole").alias("any")), "group-sizes")
        small = parts.join(sizes.where(F.col("n").between(2, group_rows)).select("key"), "key", "left_semi")
        some = small.select("doc_id", "text_hash", "key", "first", "before", "whole", "context").repartition(
            "key").sortWithinPartitions("key").mapInArrow(
            compare, f"doc_id {id_type}, text_hash long, first int, end int")
        out = some if out is None else out.unionByName(some)
        large = sizes.where(F.col("n") > group_rows).select("key")
        if large.isEmpty():
            return out
        large = parts.join(large, "key", "left_semi")
        single = F.col("low") == F.col("high")
        out = out.unionByName(large.where(single & ~F.col("whole")).select(
            "doc_id", "text_hash", "first", (F.col("first") + min_bytes).alias("end")))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.explode(F.array(F.struct(F.col("low").alias("low"), middle.alias("high")),
                                   F.struct((middle + 1).alias("low"), F.col("high").alias("high"))))
        large = large.where(~single).withColumn("half", halves).select(
            "*", F.greatest("half.low", F.col("before") - F.length("context") + min_bytes).alias("near"),
            F.least("half.high", F.col("before").cast("int")).alias("far")).where("near <= far")
        # Only the strings of this half stay in the context; its key is what all of them have in common.
        skipped = F.col("before") - F.col("far")
        core = F.substring("context", F.col("before") - F.col("half.low") + 1,
                           F.col("half.low") - F.col("half.high") + min_bytes)
        parts = stored(large.select(
            "doc_id", "text_hash", F.xxhash64("half.low", "half.high", core).alias("key"),
            (F.col("first") + skipped).cast("int").alias("first"), F.col("far").cast("short").alias("before"), "whole",
            F.substring("context", skipped + 1, F.col("far") - F.col("near") + min_bytes).alias("context"),
            F.col("half.low").alias("low"), F.col("half.high").alias("high")), "split-groups")


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES,
                         anchor_bytes: int = ANCHOR_BYTES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Remove every byte covered by a string of ``min_bytes`` that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, one row per document; ``kept`` holds the
    remaining bytes put together, which can split a character. All copies of a string go, the first
    one included, and strings never cross documents. Repeated rows are copies of each other. NULL
    texts count as empty. Other columns are ignored, and an empty table gives an empty result.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(data).alias("text_hash"), data.alias("data"))
    spans = stored(repeated_spans(texts, min_bytes, anchor_bytes, group_rows), "repeated-spans")
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, kept, runs = [], [], []
            for value, ranges in zip(batch.column(1), batch.column(2).to_pylist()):
                text = value.as_buffer().to_pybytes()
                rest, n = cover(text, [(r["first"], r["end"]) for r in ranges or ()])
                sizes.append(len(text))
                kept.append(rest)
                runs.append(n)
            removed = [a - len(b) for a, b in zip(sizes, kept)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, _same_row(texts, spans), "left").select("doc_id", "data", "spans").mapInArrow(remove, schema)
