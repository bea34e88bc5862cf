"""Token files: ids of whole documents under a canonical length-limited Huffman code.

A token file set is a folder with `codebook` (code length of each id in use)
and `documents` (Parquet part files in ascending key order).  A document's ids
are one run of code bits that starts on a byte of its own, with the bit offset
of every CHECKPOINT-th id beside it, so readers decode any stretch alone and
many stretches at once by table lookup.  Code lengths come from the id counts
of all documents; the counts hold one number per vocabulary entry.

Documents are range-partitioned by key and text hash, so neither a frequent key
nor a hot source gathers in one task.

Defined results: a null or empty text has only its end id; rows with equal keys
lie side by side, ordered by their text's hash; an empty table gives an empty
file set.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksift.llm.tokens import encoder, slices
from tracksift.sources.storage import work_dir

LONGEST_CODE = 20
CHECKPOINT = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal prefix code lengths of at most `longest` bits (0: id not in use), by package-merge."""
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    n = len(used)
    if n < 2:
        lengths[used] = 1
        return lengths
    if n > 1 << longest:
        raise ValueError(f"{n} ids need codes longer than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    merged, levels = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        levels.append(order < n)
    take, total = 2 * n - 2, np.zeros(n, np.int64)
    for leaf in reversed(levels):
        leaves = int(leaf[:take].sum())
        total[:leaves] += 1
        take = 2 * (take - leaves)
    lengths[used] = total
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code of each id: ascending by length, then id."""
    codes = np.zeros(len(lengths), np.uint32)
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    steps = np.uint64(1) << (np.uint64(LONGEST_CODE) - lengths[order].astype(np.uint64))
    starts = np.cumsum(steps) - steps
    codes[order] = starts >> (np.uint64(LONGEST_CODE) - lengths[order].astype(np.uint64))
    return codes


def encode_ids(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, codes: np.ndarray):
    """Code bits of documents given end to end: all bytes, each document's first byte, bit offset of each id."""
    bits = lengths[ids].astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(bits)])
    firsts = np.concatenate([[0], np.cumsum(sizes)])
    doc_bits = ends[firsts[1:]] - ends[firsts[:-1]]
    begins = np.concatenate([[0], np.cumsum((doc_bits + 7) >> 3)])
    offsets = ends[:-1] - np.repeat(ends[firsts[:-1]], sizes)
    at = offsets + 8 * np.repeat(begins[:-1], sizes)
    word = codes[ids].astype(np.int64) << (32 - (at & 7) - bits)
    out = np.zeros(begins[-1] + 4, np.float64)
    for k in range(4):  # codes never share a bit, so bytes add up
        out += np.bincount((at >> 3) + k, (word >> (24 - 8 * k)) & 255, len(out))
    return out.astype(np.uint8)[: begins[-1]], begins, offsets


def decode_ids(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Ids of stretches that start at the given bits and hold the given numbers of ids, end to end."""
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    used = used[np.argsort(lengths[used], kind="stable")]
    spans = 1 << (LONGEST_CODE - lengths[used].astype(np.int64))
    by_code = np.zeros(1 << LONGEST_CODE, np.uint32)
    assert not len(used) or codes[used[0]] == 0
    by_code[: spans.sum()] = np.repeat(used, spans)
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    windows = (padded[:-3] << 24) | (padded[1:-2] << 16) | (padded[2:-1] << 8) | padded[3:]
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order].copy(), counts[order]
    target = (np.cumsum(counts) - counts)[order]
    out = np.empty(int(counts.sum()), np.uint32)
    sizes = lengths.astype(np.int64)
    for step in range(int(left[0]) if len(left) else 0):
        live = int(np.searchsorted(-left, -step, side="left"))  # stretches with more than `step` ids
        now = at[:live]
        code = (windows[now >> 3] >> (32 - LONGEST_CODE - (now & 7)).astype(np.uint32)) & ((1 << LONGEST_CODE) - 1)
        found = by_code[code]
        out[target[:live] + step] = found
        now += sizes[found]
    return out


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices([len(t or "") for t in texts]):
                ids = [np.append(x, encode.dtype.type(end_id)) for x in encode.encode(texts[a:b])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_key")[a:b], batch.column("text_hash")[a:b],
                     pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_key", "text_hash", "ids"],
                )
    return run


def _count(width: int, vocabulary: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total += np.bincount(np.frombuffer(ids.as_buffer(), f"<u{width}"), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])
    return run


def _compress(width: int, lengths: np.ndarray):
    """Code the documents of one part file, numbered and with the ids that come earlier in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part, before = canonical_codes(lengths), TaskContext.get().partitionId(), 0
        for batch in batches:
            raw = batch.column("ids")
            for a, b in slices([len(x.as_buffer()) // width for x in raw], 1_000_000):
                docs = [np.frombuffer(x.as_buffer(), f"<u{width}") for x in raw[a:b]]
                sizes = np.array([len(x) for x in docs])
                data, begins, offsets = encode_ids(np.concatenate(docs), sizes, lengths, codes)
                firsts = np.cumsum(sizes) - sizes
                marks = [offsets[f:f + n:CHECKPOINT].astype("<u4").tobytes() for f, n in zip(firsts, sizes)]
                whole = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_key")[a:b], pa.array(sizes),
                     pa.array([whole[x:y] for x, y in zip(begins, begins[1:])], pa.binary()),
                     pa.array(marks, pa.binary()),
                     pa.array(np.full(len(sizes), part, np.int32)), pa.array(before + firsts)],
                    ["doc_key", "n_tokens", "code", "checkpoints", "part", "part_start"],
                )
                before += int(sizes.sum())
    return run


def write_token_files(
    documents: DataFrame, tokenizer: str, path: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text and write the file set into a new folder."""
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    encode = encoder(tokenizer)
    width, vocabulary = encode.dtype.itemsize, max(encode.vocabulary, end_id + 1)
    ids_path = work_dir(spark, "token-ids")
    documents.select(
        F.col(key).alias("doc_key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")
    ).mapInArrow(_tokenize(tokenizer, end_id), f"doc_key {kind}, text_hash long, ids binary").write.option(
        "compression", "zstd"
    ).parquet(ids_path)
    ids = spark.read.parquet(ids_path)
    counts = np.zeros(vocabulary, np.int64)
    # At most one row for each vocabulary entry.
    for row in ids.select("ids").mapInArrow(_count(width, vocabulary), "id long, n long").groupBy("id").sum("n").collect():
        counts[row[0]] = row[1]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        [(int(i), int(lengths[i])) for i in used], "id long, length int"
    ).coalesce(1).write.parquet(f"{path}/codebook")
    ids.repartitionByRange("doc_key", "text_hash").sortWithinPartitions("doc_key", "text_hash").mapInArrow(
        _compress(width, lengths),
        f"doc_key {kind}, n_tokens long, code binary, checkpoints binary, part int, part_start long",
    ).write.parquet(f"{path}/documents")


def _expand(lengths: np.ndarray, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n_tokens").to_numpy()
            for a, b in slices(n.tolist(), 1_000_000):
                codes = [x.as_buffer() for x in batch.column("code")[a:b]]
                sizes = np.array([len(x) for x in codes])
                marks = [np.frombuffer(x.as_buffer(), "<u4").astype(np.int64) for x in batch.column("checkpoints")[a:b]]
                each = np.array([len(x) for x in marks])
                starts = np.concatenate(marks) + 8 * np.repeat(np.cumsum(sizes) - sizes, each)
                counts = np.full(len(starts), CHECKPOINT)
                counts[np.cumsum(each) - 1] = n[a:b] - (each - 1) * CHECKPOINT
                ids = decode_ids(np.frombuffer(b"".join(codes), np.uint8), starts, counts, lengths)
                docs = np.split(ids, np.cumsum(n[a:b])[:-1])
                last = (
                    pa.array([zlib.crc32(x.tobytes()) for x in docs], pa.int64()) if digest
                    else pa.array([x.astype(np.int64) for x in docs], pa.list_(pa.int64()))
                )
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c)[a:b] for c in ("doc_key", "n_tokens", "part", "part_start")), last],
                    ["doc_key", "n_tokens", "part", "part_start", "ids"],
                )
    return run


def read_token_files(spark: SparkSession, path: str, digest: bool = False) -> DataFrame:
    """Documents of a file set: doc_key, start (ids of all before it), n_tokens and ids.

    With digest, `ids` is the unsigned crc32 of the ids as little-endian
    unsigned 32-bit integers instead of their list.
    """
    book = spark.read.parquet(f"{path}/codebook").collect()
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.uint8)
    for r in book:
        lengths[r.id] = r.length
    stored = spark.read.parquet(f"{path}/documents")
    kind = stored.schema["doc_key"].dataType.simpleString()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    found = stored.mapInArrow(
        _expand(lengths, digest),
        f"doc_key {kind}, n_tokens long, part int, part_start long, ids {'long' if digest else 'array<long>'}",
    )
    return found.join(F.broadcast(parts), "part").select(
        "doc_key", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )
