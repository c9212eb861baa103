"""Remove byte strings that an earlier document already holds.

Every window of ``length`` bytes is a suffix cut at that depth. The suffixes are grouped digit by
digit, most significant digit first, and only those whose digits so far also occur in another
document go on to the next, deeper pass:

1. a 20-byte piece of the window, chosen by smallest hash so that equal windows choose alike and
   neighbouring windows share one row;
2. the whole stretch that neighbouring windows cover: if an earlier document has the same
   stretch, all its windows are done at once;
3. a longer piece, for the windows still open;
4. the window itself: equal groups are exactly the repeated windows, and in each group all but the
   smallest document lose the bytes.

Rows travel packed, as one binary row for each batch and range of digits. A batch first settles
what it can by itself, so a passage in a third of all documents sends one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.hashing import BLOCK, in_small_batches, portions, stretches, utf8, windows

#: Bytes of text for each range of digits; its rows then take some tens of MB in a task.
RANGE_BYTES = 16 << 20
#: A run of windows as one number: start, window count (up to BLOCK), and whether it is removed.
COUNT_BITS = 20

PACKED = "part int, settled boolean, digits binary, docs binary, runs binary, shared binary"


def _pack(values: np.ndarray) -> bytes:
    """The bytes by significance, so that the many zeros compress."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(v.as_py(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()
             for v in column]
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _runs(mask: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of set positions with one value."""
    change = np.ones(len(mask) + 1, bool)
    change[1:-1] = (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(change)
    keep = mask[at[:-1]]
    return at[:-1][keep], np.diff(at)[keep]


def _merged(ids: np.ndarray, text: np.ndarray, runs: np.ndarray):
    """Documents and runs of removed windows, with runs that follow on each other made one."""
    order = np.lexsort((runs, text))
    text, start = text[order], runs[order] >> (COUNT_BITS + 1)
    end = start + ((runs[order] >> 1) & ((1 << COUNT_BITS) - 1))
    head = np.ones(len(order), bool)
    # A run that could make a count too large for its bits starts anew.
    head[1:] = ((text[1:] != text[:-1]) | (start[1:] != end[:-1])
                | (start[1:] // BLOCK != start[:-1] // BLOCK))
    at = np.flatnonzero(head)
    count = (np.append(end[at[1:] - 1], end[-1:]) if len(at) else end) - start[at]
    return ids[text[at]], (start[at] << (COUNT_BITS + 1)) | (count << 1) | 1


def _lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring hashes."""
    step = 1
    while 2 * step <= width:
        hashes = np.minimum(hashes[:-step], hashes[step:])
        step *= 2
    rest = width - step
    return np.minimum(hashes[:len(hashes) - rest], hashes[rest:]) if rest else hashes


def _digits(data: np.ndarray, is_open: np.ndarray, length: int, depth: int):
    """(start, count, digit) of the runs of open windows that share their piece of ``depth``
    bytes."""
    found = []
    for base in range(0, len(data) - length + 1, BLOCK):
        mask = is_open[base:min(base + BLOCK, len(data) - length + 1)]
        if mask.any():
            digit = _lowest(windows(data[base:base + len(mask) + length - 1], depth),
                            length - depth + 1)
            start, count = _runs(mask, digit)
            found.append((start + base, count, digit[start]))
    if not found:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),)
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranges(digit: np.ndarray, pieces: int, parts: int) -> np.ndarray:
    """The range of each digit. Digits are the smallest of ``pieces`` neighbouring hashes and crowd near
    zero, so low ranges are narrower and all hold about equally many.

    Only products and sums are taken, which come out alike on every machine."""
    rest = 1.0 - digit.astype(np.float64) / 2.0 ** 64
    power = rest.copy()
    for _ in range(pieces - 1):
        power *= rest
    share = 1.0 - ((pieces + 1) * power - (pieces - 1) * (power * rest)) / 2.0
    return np.clip((share * parts).astype(np.int64), 0, parts - 1)


def _pass(batches: Iterator[pa.RecordBatch], length: int, depth: int, parts: int
          ) -> Iterator[pa.RecordBatch]:
    """Packed digits of the open windows. ``depth`` 0 takes whole stretches as digits; from then
    on, and at full depth, a smaller document settles a window instead of another one."""
    ordered = depth in (0, length)
    for batch in portions(batches, 1):
        ids = batch.column(0).to_numpy()
        data, offsets = utf8(batch.column(1))
        if "runs" in batch.schema.names:
            lists = batch.column("runs")
            text = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            runs = lists.flatten().to_numpy().astype(np.int64)
            done = (runs & 1).astype(bool)
            gone = _merged(ids, text[done], runs[done])
            text, runs = text[~done], runs[~done]
            start = offsets[text] + (runs >> (COUNT_BITS + 1))
            # A run can come from a longer text with the same id.
            count = np.minimum((runs >> 1) & ((1 << COUNT_BITS) - 1),
                               offsets[text + 1] - length + 1 - start)
            start, count = start[count > 0], count[count > 0]
            order = np.argsort(start)
            start, count = start[order], count[order]
        else:
            gone = np.empty(0, np.int64), np.empty(0, np.int64)
            start = offsets[:-1]
            count = np.diff(offsets) - length + 1
            start, count = start[count > 0], count[count > 0]
        if depth:
            edge = np.zeros(len(data) + 1, np.int32)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + count, -1)
            start, count, digit = _digits(data, np.cumsum(edge[:-1], dtype=np.int32) > 0,
                                          length, depth)
        else:
            digit = stretches(data, start, start + count + length - 1)
        text = np.searchsorted(offsets, start, "right") - 1
        doc = ids[text]
        run = ((start - offsets[text]) << (COUNT_BITS + 1)) | (count << 1)

        # What the batch can settle: of the documents with a digit only the smallest asks on.
        order = np.lexsort((doc, digit))
        first = np.ones(len(order), bool)
        first[1:] = digit[order][1:] != digit[order][:-1]
        group = np.cumsum(first) - 1
        lowest = doc[order][first][group] if len(order) else doc
        later = doc[order] != lowest
        shared = np.zeros(first.sum(), bool)
        shared[group[later]] = True
        asks = np.empty(len(order), bool)
        asks[order] = ~later
        known = np.empty(len(order), bool)
        known[order] = shared[group]
        settled = run[~asks] | (1 if ordered else 0)
        rows = {name: [] for name in ("part", "settled", "digits", "docs", "runs", "shared")}

        def add(part, is_settled, *columns):
            for name, value in zip(rows, (part, is_settled, *map(_pack, columns))):
                rows[name].append(value)

        none = np.empty(0, np.uint8)
        for docs, done in ((doc[~asks], settled), gone):
            if len(docs):
                add(int(ids[0]) % parts, True, none, docs, done, none)
        digit, doc, run, known = digit[asks], doc[asks], run[asks], known[asks]
        part = _ranges(digit, length - depth + 1 if depth else 1, parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1))
        for p in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[p]:cuts[p + 1]]
            # In the first pass half of a digit will do: a chance match costs a look, no error.
            add(int(p), False, digit[own] if ordered else digit[own].astype(np.uint32),
                doc[own], run[own], known[own].view(np.uint8))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows["part"], pa.int32()), pa.array(rows["settled"], pa.bool_()),
             *(pa.array(rows[c], pa.binary()) for c in ("digits", "docs", "runs", "shared"))],
            list(rows))


def _judge(table: pa.Table, length: int, depth: int) -> pa.Table:
    """The windows that stay open or are removed, after all documents with a digit have met."""
    ordered = depth in (0, length)
    passed = table.filter(table["settled"])
    table = table.filter(pa.compute.invert(table["settled"]))
    digit = _unpack(table["digits"], np.uint64 if ordered else np.uint32)
    doc, run = _unpack(table["docs"], np.int64), _unpack(table["runs"], np.int64)
    known = _unpack(table["shared"], np.uint8).astype(bool)
    order = np.lexsort((doc, digit))
    digit, doc, run, known = digit[order], doc[order], run[order], known[order]
    first = np.ones(len(doc), bool)
    first[1:] = digit[1:] != digit[:-1]
    group = np.cumsum(first) - 1
    later = doc != doc[first][group] if len(doc) else known
    if ordered:
        run = run | later
        keep = later if depth else np.ones(len(doc), bool)
    else:
        shared = np.zeros(first.sum(), bool)
        shared[group[later | known]] = True
        keep = shared[group]
    return pa.table({
        "id": np.concatenate([doc[keep], _unpack(passed["docs"], np.int64)]),
        "run": np.concatenate([run[keep], _unpack(passed["runs"], np.int64)])})


def _cut(text: str, runs, length: int):
    """The bytes that stay and the removed (start, length), from the removed windows."""
    data = (text or "").encode()
    spans: list[list[int]] = []
    for run in sorted(int(r) for r in (runs if runs is not None else ()) if r & 1):
        start = run >> (COUNT_BITS + 1)
        end = min(start + ((run >> 1) & ((1 << COUNT_BITS) - 1)) + length - 1, len(data))
        if start >= end:
            continue
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    edges = [0, *(at for span in spans for at in span), len(data)]
    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    return kept, len(data), [(a, b - a) for a, b in spans]


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        length: int = 50, carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: id, the UTF-8 bytes that stay, the byte count before, and the
    removed spans (start and length in bytes, in order, apart from each other). The columns that
    ``carry`` names, small ones at best, come back unchanged in one more column, the struct
    ``carried``.

    A byte goes if a string of ``length`` bytes that covers it also starts in a document with a
    smaller id. Strings are judged on the input, may overlap, and never cross documents. A null
    text counts as empty; a text shorter than ``length`` stays whole; an empty table gives an
    empty result. Ids are integers and not null; rows that share an id count as one document, so
    they take nothing from each other, but each loses what any of them loses at the same place.
    Other columns are not read.

    The texts cross the network once, keyed by id, and every pass reads that copy.
    """
    if length < 28:
        raise ValueError("length must be at least 28 bytes")
    texts = in_small_batches(docs).select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // RANGE_BYTES
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        *([F.struct(*carry).alias("carried")] if carry else []))
    keyed = rows.filter("id is not null").repartition(int(parts) * 2, "id")

    def judge(depth: int):
        def in_part(table: pa.Table) -> pa.Table:
            return _judge(table, length, depth)
        return in_part

    state = texts
    for depth in (20, 0, length - 7, length):
        # With the carried columns left in, all passes read one and the same exchange.
        packed = state.mapInArrow(
            partial(_pass, length=length, depth=depth, parts=parts), PACKED)
        runs = (packed.groupBy("part")
                .applyInArrow(judge(depth), "id long, run long")
                .groupBy("id").agg(F.collect_set("run").alias("runs")))
        state = keyed.join(runs, "id", "inner" if depth != length else "left")
    cut = F.udf(lambda text, runs: _cut(text, runs, length),
                "struct<kept:binary,n_bytes:long,removed:array<struct<start:long,length:long>>>",
                useArrow=True)
    carried = ["carried"] if carry else []
    return state.select(F.col("id").alias(id_col), cut("text", "runs").alias("_new"), *carried).select(
        id_col, "_new.*", *carried)
