"""Token ids, token files and packed sequences: exact round trips."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracksift.llm import packing, token_files, tokens
from tracksift.llm.tokens import PieceEncoder, tokenizer_path
from tracksift.sources.storage import work_dir

# Made-up texts with odd spacing, marks and scripts.
ODD = [
    "", None, " ", "  a", " a  b ", "a \n b", "\n\n x", "don't  's  x", "a　 b  c", "<|endoftext|> x <|endoftext|>",
    "x \x1c y \x1f", "é " * 5, "\t a\t b", "a ᠎ b", "1 2  3\r\n 4 ' s", "🙂 🙂x  🙂", " " * 50, "x" * 3000,
]


def plain_ids(texts):
    plain = Tokenizer.from_file(tokenizer_path())
    return [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def corpus():
    pick = np.random.default_rng(3)
    return ODD + [" ".join(f"word{k % 97}" for k in pick.integers(0, 9999, n)) for n in [1, 1, 3, 40, 700, 2500] * 8]


def digest(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_give_the_tokenizers_ids():
    encode = PieceEncoder(tokenizer_path())
    assert [x.tolist() for x in encode.encode(ODD)] == plain_ids(ODD)
    assert [x.tolist() for x in encode.encode(ODD)] == plain_ids(ODD)


def test_added_tokens_keep_their_ids():
    ids = PieceEncoder(tokenizer_path()).encode(["end <|endoftext|> next", "end next"])
    assert len(ids[0]) == 4 and 50256 in ids[0] and 50256 not in ids[1]


@pytest.mark.parametrize("counts", [[0, 5], [3, 3, 3], [2 ** k for k in range(40)], [0, 0]])
def test_code_lengths(counts):
    lengths = token_files.code_lengths(np.array(counts))
    used = lengths[lengths > 0].astype(float)
    assert ((lengths > 0) == (np.array(counts) > 0)).all() and lengths.max() <= token_files.LONGEST_CODE
    assert len(used) < 2 or (2.0 ** -used).sum() == 1


def test_token_files_round_trip(spark):
    texts = corpus()
    rows = [(None if i == 5 else (7 if i in (7, 8) else i), t, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(df, tokenizer_path(), path, end_id=2)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    want = sorted((-1 if i is None else i, ids + [2]) for (i, *_), ids in zip(rows, plain_ids(texts)))
    assert sorted((-1 if r.doc_key is None else r.doc_key, r.ids) for r in found) == want
    keys = [-1 if r.doc_key is None else r.doc_key for r in found]
    assert keys == sorted(keys)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    short = {r.start: r.ids for r in token_files.read_token_files(spark, path, digest=True).collect()}
    assert short == {r.start: digest(r.ids) for r in found}


def test_empty_token_files(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(df, tokenizer_path(), path, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0
    assert packing.pack(df, tokenizer_path(), end_id=0).count() == 0


def test_a_full_dictionary_changes_no_id(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 40)
    monkeypatch.setattr(tokens, "PATIENCE", 3)
    texts = corpus() * 2
    encode = tokens.PieceEncoder(tokenizer_path())
    assert [x.tolist() for x in encode.encode(texts)] == plain_ids(texts)


def test_patterns_leave_little_stock():
    pick = np.random.default_rng(1)
    demand = np.append(pick.integers(1000, 2000, 32), np.zeros(32, int))
    patterns, times = packing.solve_patterns(demand)
    sizes = np.arange(1, 65)
    assert (patterns @ sizes <= 64).all() and (times @ patterns <= demand).all()
    # Sequences are full but for a thousandth, and few pieces stay over.
    assert times.sum() * 64 <= 1.001 * (times @ patterns @ sizes) + 64
    assert (demand - times @ patterns) @ sizes <= 64 * len(patterns)


def test_packing_places_every_id_once(spark):
    texts = corpus() * 3
    df = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, class string")
    pieces = packing.pack(df.repartition(4), tokenizer_path(), end_id=0).collect()
    want = defaultdict(list)
    for i, ids in enumerate(plain_ids(texts)):
        want[i // 2].append(ids + [0])
    sequences = defaultdict(list)
    for p in pieces:
        assert any(len(x) == p.doc_tokens and digest(x[p.start:p.start + p.length]) == p.ids_crc32 for x in want[p.row_id])
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(len(x) for docs in want.values() for x in docs)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= packing.CAPACITY
    assert len(sequences) <= sum(p.length for p in pieces) / packing.CAPACITY * 1.02 + 2
