"""Removal of passages that occur more than once in a corpus, exact to the byte.

A passage is repeated if a string of 400 bytes in it also starts anywhere else.  Comparing all
suffixes of a corpus would move each byte many times, so the strings are first parted by an
anchor: the place in a string whose 32 bytes have the smallest hash.  Equal strings have equal
anchors, and neighbouring strings mostly share theirs and form a run.

* A run whose anchor occurs once is unique.
* A run that occurs again as a whole is repeated.
* All others are sorted by deep-shallow sorting.  A multikey quicksort orders the suffixes by
  their first 64 bytes, and blind tries order groups that still agree: each suffix is compared
  with one of the group, up to the byte where it branches off.
* An anchor with very many different runs, such as a common line in different surroundings, is
  too much for one task.  Its runs are cut into shorter ones, which are parted by a longer common
  string, and go through the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.rolling import span_hashes
from daytally.llm.texts import blocks, text_bytes
from daytally.operators.lineage import checkpoint_root, materialize

LENGTH, GRAM = 400, 32
REACH = LENGTH - GRAM + 1
WORDS, SHALLOW = LENGTH // 8, 8
BLOCK_BYTES, SORTED_BYTES = 2 << 20, 4 << 20
#: Different runs of one anchor that one task compares.
TOGETHER = 1000
#: From a generator of their own, so that they are the same in every worker, whatever it imported before.
SYMBOLS = np.random.default_rng(20240301).integers(0, 2**64, 256, np.uint64)
TEXT = ["t1", "t2"]
RUN = "t1 bigint, t2 bigint, start bigint, size int, at int, gram bigint, h1 bigint, h2 bigint"
SPAN = "t1 bigint, t2 bigint, start bigint, size int"


def text_key() -> list[Column]:
    """Two hashes that stand for a text."""
    return [F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    count = len(values) - width + 1
    rows = np.append(values, np.full(-len(values) % width, values.max())).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def find_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: the row of the text, the first string's
    start, the number of strings, the anchor and its hash."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = span_hashes(SYMBOLS[data], slice(0, len(data) - GRAM + 1), slice(GRAM, None))
    # The place in the low half settles ties: the first of equal hashes counts.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (sliding_least(keys, REACH) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchors))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchors)]
    whole = starts + LENGTH <= offsets[row + 1]
    starts, anchors, row = starts[whole], anchors[whole], row[whole]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    return row[heads], starts[heads], np.diff(np.append(heads, len(starts))), anchors[heads], hashes[anchors[heads]].view(np.int64)


def digests(view: memoryview, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each span as two numbers."""
    joined = b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
    return np.frombuffer(joined, np.int64).reshape(-1, 2)


def settle_here(found: np.ndarray, row: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of a block to hand on, where one that is repeated inside the block appears twice; and
    the first and last of neighbouring runs that repeat an earlier one and need nothing more."""
    order = np.lexsort([np.arange(len(found)), found[:, 1], found[:, 0]])
    new = np.ones(len(order), bool)
    new[1:] = np.any(found[order[1:]] != found[order[:-1]], axis=1)
    heads = np.flatnonzero(new)
    sizes = np.diff(np.append(heads, len(order)))
    again = np.ones(len(order), bool)
    again[order[heads]] = False
    rest = np.flatnonzero(again)
    parted = np.ones(len(rest) + 1, bool)
    parted[1:-1] = (np.diff(rest) > 1) | (np.diff(row[rest]) != 0) | (start[rest[1:]] != start[rest[:-1]] + size[rest[:-1]])
    return np.repeat(order[heads], np.minimum(sizes, 2)), rest[parted[:-1]], rest[parted[1:]]


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", BLOCK_BYTES):
        whole, bounds = text_bytes(batch.column("text"))
        keys = [batch.column(c).to_numpy() for c in TEXT]
        # A text longer than a block is read in parts that overlap by all but one byte of a string.
        for base in range(0, max(len(whole) - LENGTH + 1, 1), BLOCK_BYTES) if len(keys[0]) == 1 else [0]:
            data = whole[base : base + BLOCK_BYTES + LENGTH - 1] if len(keys[0]) == 1 else whole
            row, start, size, anchor, gram = find_runs(data, bounds if len(keys[0]) > 1 else np.array([0, len(data)]))
            if not len(row):
                continue
            found = digests(memoryview(data), start, start + size + LENGTH - 1)
            kept, first, last = settle_here(found, row, start, size)
            local = start - bounds[row] + base
            rows = np.concatenate([kept, first])
            sizes = np.concatenate([size[kept], start[last] + size[last] - start[first]])
            unset = np.arange(len(rows)) >= len(kept)
            columns = [pa.array(x) for x in (keys[0][row[rows]], keys[1][row[rows]], local[rows], sizes.astype(np.int32), (anchor - start)[rows].astype(np.int32))]
            columns += [pa.array(gram[rows], mask=unset), *[pa.array(found[rows, k]) for k in (0, 1)]]
            yield pa.RecordBatch.from_arrays(columns, ["t1", "t2", "start", "size", "at", "gram", "h1", "h2"])


def shorter_runs(width: int):
    """Cuts runs where their strings' distance to the anchor passes a multiple of ``width``.  What all
    strings between two multiples have in common takes the anchor's place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            for row in batch.to_pylist():
                text, out = row["text"].encode(), []
                for run in row["runs"]:
                    anchor, low, end = run["start"] + run["at"], run["start"], run["start"] + run["size"]
                    while low < end:
                        group = (anchor - low) // width
                        high = min(end, anchor - group * width + 1)
                        core = text[anchor - (group * width) : anchor - (group * width + width - 1) + LENGTH]
                        gram = xxhash.xxh3_64_intdigest(core, group) - 2**63
                        h1, h2 = np.frombuffer(xxhash.xxh3_128_digest(text[low : high + LENGTH - 1]), np.int64).tolist()
                        out += [(row["t1"], row["t2"], low, high - low, anchor - low, gram, h1, h2)] * min(run["copies"], 2)
                        low = high
                schema = pa.schema([(n, pa.int32() if n in ("size", "at") else pa.int64()) for n in ("t1", "t2", "start", "size", "at", "gram", "h1", "h2")])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), schema, strict=True)], schema=schema)

    return cut


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings of each run, to be compared elsewhere."""
    for batch in blocks(batches, "text", BLOCK_BYTES):
        data, offsets = text_bytes(batch.column("text"))
        whole, runs = data.tobytes(), batch.column("runs")
        lists, flat = runs.value_lengths().to_numpy(), runs.flatten()
        row = np.repeat(np.arange(batch.num_rows), lists)
        starts = flat.field("start").to_numpy() + offsets[row]
        ends = starts + flat.field("size").to_numpy() + LENGTH - 1
        columns = [batch.column(c).take(pa.array(row)) for c in TEXT] + [flat.field(c) for c in ("start", "size", "at", "gram", "copies")]
        columns.append(pa.array([whole[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, ["t1", "t2", "start", "size", "at", "gram", "copies", "piece"])


def groups_of(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorts by ``keys``: the order, in which groups of equal ones are numbered; without groups of one."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    group = np.cumsum(new) - 1
    several = np.bincount(group, minlength=1)[group] > 1
    order, group = order[several], group[several]
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    return order, np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(group)))), heads


def deep_shallow(words: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which of the suffixes that begin ``at`` places agree with another of their ``group`` in the
    first 400 bytes.  ``words`` holds the eight bytes from each place on as a number."""
    repeated = np.zeros(len(at), bool)
    left = np.arange(len(at))
    for depth in range(SHALLOW):
        order, numbers, heads = groups_of([words[at[left] + 8 * depth], group])
        left, group = left[order], numbers
    depth = np.full(len(left), SHALLOW)
    while len(left):
        pivot = left[heads][group]
        going = np.arange(len(left))
        while len(going):
            same = words[at[left[going]] + 8 * depth[going]] == words[at[pivot[going]] + 8 * depth[going]]
            going = going[same]
            depth[going] += 1
            going = going[depth[going] < WORDS]
        whole = depth == WORDS
        repeated[left[whole & (np.bincount(group, whole)[group] > 1)]] = True
        left, group, depth = left[~whole], group[~whole], depth[~whole]
        order, numbers, heads = groups_of([words[at[left] + 8 * depth], depth, group])
        left, group, depth = left[order], numbers, depth[order] + 1
        # Groups that agree in all words now have no byte left to compare.
        ended = depth == WORDS
        repeated[left[ended]] = True
        left, group, depth = left[~ended], group[~ended], depth[~ended]
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(group))))
    return repeated


def compare(table: pa.Table) -> pa.Table:
    """The repeated strings of runs that occur once, as spans of neighbours."""
    table = table.combine_chunks()
    size, at, gram, copies = (table[c].to_numpy() for c in ("size", "at", "gram", "copies"))
    data = np.frombuffer(b"".join(table["piece"].to_pylist()) + bytes(8), np.uint8)
    words = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | data[k : k + len(words)]
    bases = np.concatenate([[0], np.cumsum(size.astype(np.int64) + LENGTH - 1)])[:-1]
    run = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size)
    order, numbers, _ = groups_of([at[run] - within, gram[run]])
    run, within = run[order], within[order]
    found = deep_shallow(words, bases[run] + within, numbers) & (copies[run] == 1)
    run, within = run[found], within[found]
    order = np.lexsort([within, run])
    run, within = run[order], within[order]
    parted = np.ones(len(run) + 1, bool)
    parted[1:-1] = (np.diff(run) != 0) | (np.diff(within) != 1)
    first, last = np.flatnonzero(parted[:-1]), np.flatnonzero(parted[1:])
    rows = run[first]
    starts = table["start"].to_numpy()[rows] + within[first]
    sizes = (within[last] - within[first] + 1).astype(np.int32)
    return pa.table([table["t1"].to_numpy()[rows], table["t2"].to_numpy()[rows], starts, sizes], ["t1", "t2", "start", "size"])


def stored(runs: DataFrame) -> DataFrame:
    """``runs`` from a table in the shared checkpoint folder, whose columns take far less room than rows."""
    folder = f"{checkpoint_root(runs)}/passages-{uuid4()}"
    runs.write.parquet(folder)
    return runs.sparkSession.read.schema(runs.schema).parquet(folder)


def repeated_strings(docs: DataFrame) -> DataFrame:
    """The starts of all repeated strings, as spans of ``size`` neighbours from ``start`` on, for
    each text of ``docs`` (``doc_id``, ``text`` and the two parts of its key)."""
    firsts = materialize(docs.groupBy(*TEXT).agg(F.min("doc_id").alias("first")))
    runs, spans = docs.select(*TEXT, "text").mapInArrow(runs_of, RUN), []
    for width in (16, 1, 0):
        runs = stored(runs)
        spans.append(runs.where("gram IS NULL").select(*TEXT, "start", "size"))
        # Most anchors occur once; counting them alone leaves few runs to move.
        frequent = runs.where("gram IS NOT NULL").groupBy("gram").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
        runs = stored(runs.join(frequent, "gram", "left_semi"))
        place = F.min(F.struct(*TEXT, "start", "size", "at")).alias("place")
        kinds = runs.groupBy("gram", "h1", "h2").agg(F.count(F.lit(1)).alias("copies"), place)
        grams = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"))
        shared = stored(kinds.join(grams, "gram").select("gram", "h1", "h2", "copies", "kinds", "place.*"))
        again = shared.where("copies > 1").select("gram", "h1", "h2")
        spans.append(runs.join(again, ["gram", "h1", "h2"], "left_semi").select(*TEXT, "start", "size"))

        def with_text(some: DataFrame) -> DataFrame:
            """The runs of each text beside one document that has it."""
            lists = some.groupBy(*TEXT).agg(F.collect_list(F.struct("start", "size", "at", "gram", "copies")).alias("runs"))
            lists = lists.join(firsts, TEXT).select(*[F.col(c).alias(f"its {c}") for c in TEXT], "first", "runs")
            same = (F.col("t1") == F.col("its t1")) & (F.col("t2") == F.col("its t2")) & F.col("doc_id").eqNullSafe(F.col("first"))
            return docs.join(lists, same).select(*TEXT, "text", "runs")

        few = shared.where(F.col("kinds").between(2, TOGETHER))
        total = few.agg(F.sum(F.col("size") + LENGTH)).first()[0] or 0
        if total:
            sent = with_text(few).mapInArrow(pieces, f"{SPAN}, at int, gram bigint, copies bigint, piece binary")
            bucket = F.pmod(F.xxhash64("gram"), F.lit(1 + total // SORTED_BYTES)).alias("bucket")
            spans.append(materialize(sent.groupBy(bucket).applyInArrow(compare, SPAN)))
        many = shared.where(F.col("kinds") > TOGETHER)
        if not width or many.isEmpty():
            break
        runs = with_text(many).mapInArrow(shorter_runs(width), RUN)
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    return found.distinct()


def cut_out(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes and runs removed, and the digest of what is left, if all strings of ``spans`` go."""
    kept, end, runs, removed = [], 0, 0, 0
    for start, size in sorted(spans):
        stop = start + size + LENGTH - 1
        if start > end or not runs:
            kept.append(text[end:start])
            runs, removed, end = runs + 1, removed + stop - start, stop
        elif stop > end:
            removed, end = removed + stop - end, stop
    return removed, runs, hashlib.sha256(b"".join([*kept, text[end:]])).hexdigest()


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_sha256``
    for every row of ``docs``, once each byte that lies in a repeated string of 400 bytes is gone.

    All occurrences go, the first included.  Rows with equal texts repeat each other, whatever their
    ``doc_id``.  A null text counts as empty, and a text below 400 bytes keeps all.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select("*", *text_key())
    spans = repeated_strings(rows).groupBy(*TEXT).agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", BLOCK_BYTES):
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            found = [cut_out(t, [(x["start"], x["size"]) for x in s or []]) for t, s in zip(texts, batch.column("spans").to_pylist(), strict=True)]
            removed, runs, digest = zip(*found, strict=True)
            columns = [pa.array([len(t) for t in texts]), pa.array(removed), pa.array(runs), pa.array(digest)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.join(spans, TEXT, "left").select("doc_id", "text", "spans").mapInArrow(cut, schema)
