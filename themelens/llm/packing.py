"""Pack documents into training sequences of several permitted lengths."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096)
#: What every sequence costs besides its length.
SEQUENCE_COST = 32
#: A task packs its documents in runs of so many words.
RUN_WORDS = 1_000_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def word_count(text: str) -> int:
    return len(text.encode("utf-8", "replace").split())


def cut_text(text: str, most: int) -> list[tuple[str, int]]:
    """``text`` in parts of at most ``most`` words, with their word counts; joined they give the text."""
    n = word_count(text)
    if n <= most:
        return [(text, n)]
    starts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i % most == 0]
    ends = [*starts[1:], len(text)]
    return [(text[0 if not i else a:b], min(most, n - i * most)) for i, (a, b) in enumerate(zip(starts, ends))]


def pack_sizes(sizes: list[int], lengths: tuple[int, ...] = LENGTHS, owners: list | None = None) -> list[tuple[int, list[int]]]:
    """Best-fit decreasing into bins of several capacities: ``(capacity, positions in sizes)`` per bin.

    The largest items go first, each into the bin where it leaves the least room. If none
    has room, a bin opens whose capacity costs least per word that is still there to fill it.
    In the end every bin shrinks to the smallest permitted length that holds its contents.

    Items with the same entry in ``owners`` share a bin only towards the end, when no other open
    one has room and too little is left to fill a new one.
    """
    lengths = tuple(sorted(lengths))
    owners = range(len(sizes)) if owners is None else owners
    bins: list[list[int]] = []
    held: list[set] = []
    by_room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if some bin has room for exactly r more words
    left = sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        fitting = open_rooms >> size
        r, place, apart = _tightest(by_room, fitting, size, held, owners[item])
        if fitting and (apart or left < lengths[-1]):
            at = by_room[r].pop(place)
            if not by_room[r]:
                open_rooms &= ~(1 << r)
        else:
            r = min((c for c in lengths if c >= size), key=lambda c: ((c + SEQUENCE_COST) / max(1, min(c, left)), c))
            at = len(bins)
            bins.append([])
            held.append(set())
        bins[at].append(item)
        held[at].add(owners[item])
        by_room.setdefault(r - size, []).append(at)
        open_rooms |= 1 << (r - size)
        left -= size
    return [(min(c for c in lengths if c >= sum(sizes[i] for i in items)), items) for items in bins]


def _tightest(by_room: dict[int, list[int]], fitting: int, size: int, held: list[set],
              owner: object) -> tuple[int, int, bool]:
    """Room and place of the open bin with the least room, without ``owner`` if there is one; whether it is."""
    tightest = 0, 0, False
    while fitting:
        lowest = fitting & -fitting
        r = size + lowest.bit_length() - 1
        for place in range(len(by_room[r]) - 1, -1, -1):
            if owner not in held[by_room[r][place]]:
                return r, place, True
            tightest = tightest if tightest[0] else (r, place, False)
        fitting ^= lowest
    return tightest


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   lengths: tuple[int, ...] = LENGTHS, run_words: int = RUN_WORDS) -> DataFrame:
    """Sequences of whole documents, one row each.

    Returns ``sequence_id, capacity, n_words, doc_ids, parts, part_words, texts``: the
    permitted length chosen, the words in it, and per piece its document, its number within the
    document (from 0), its words and its text. Documents longer than the greatest length are
    cut between words; the pieces of a document, put together in order, give its text.

    Copies and pieces of a document are kept apart where others have room for them.
    Tasks pack what they read, in runs of ``run_words``, so nothing is shuffled. Empty and NULL
    texts take no room and have an empty piece. Repeated rows are packed each. Other columns are
    ignored, and an empty table gives no sequences.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("sequence_id", T.LongType()), T.StructField("capacity", T.IntegerType()),
        T.StructField("n_words", T.LongType()), T.StructField("doc_ids", T.ArrayType(id_type)),
        T.StructField("parts", T.ArrayType(T.IntegerType())), T.StructField("part_words", T.ArrayType(T.IntegerType())),
        T.StructField("texts", T.ArrayType(T.StringType()))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        words = 0

        def sequences(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            nonlocal number
            packed = pack_sizes([p[2] for p in pieces], lengths, [p[0] for p in pieces])
            for i in range(0, len(packed), 256):
                part = packed[i:i + 256]
                columns = [[[pieces[j][k] for j in items] for _, items in part] for k in range(4)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(number, number + len(part)), pa.int64()), pa.array([c for c, _ in part], pa.int32()),
                    pa.array(map(sum, columns[2]), pa.int64()), pa.array(columns[0], pa.list_(kind)),
                    pa.array(columns[1], pa.list_(pa.int32())), pa.array(columns[2], pa.list_(pa.int32())),
                    pa.array(columns[3], pa.list_(pa.string()))], schema.names)
                number += len(part)

        kind = None
        for batch in batches:
            kind = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for i, (part, n) in enumerate(cut_text(text, max(lengths))):
                    pieces.append((doc_id, i, n, part))
                    words += n
                if words >= run_words or len(pieces) >= run_words:
                    yield from sequences(kind)
                    pieces, words = [], 0
        if pieces:
            yield from sequences(kind)

    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(pack, schema)
