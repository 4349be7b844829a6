import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import Quanta, pack_documents
from tessera.llm.range_coder import decode_blocks, encode_blocks
from tessera.llm.text_encoder import TextEncoder
from tessera.llm.token_files import read_token_pieces, token_file_index, write_token_files

# Made up for the tests: white space, letters and marks in unusual places.
ODD_TEXTS = [
    None, "", " ", "\n", "a  b", "a   b c ", "x \n  y\n\n z", "  a    b", "It's we'll  DON'T",
    "<|endoftext|> <|startoftext|>", "ΣΑΣ İstanbul ﬁ é a\x1c b\x1c \x1d c", "a\tb \t c", "  lead",
    "trail  ", "x" * 3000, "1 22  333 4a b5", "naïve Ünï ª º µ ß 中文 字 😀 a  b　 c",
    "one two three. " * 900, "same text here", "same text here", "end.\n\nNext\nline ,, ;a",
]
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def library_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encoder_equals_the_library(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    encoder = TextEncoder(path)
    assert encoder.by_piece
    for _ in range(2):  # the second time from stored pieces
        ids, begins = encoder.encode(pa.array(ODD_TEXTS))
        for i, text in enumerate(ODD_TEXTS):
            assert ids[begins[i]:begins[i + 1]].tolist() == library_ids(path, text), text


def test_blocks_round_trip():
    rng = np.random.default_rng(5)
    blocks = [np.array([], np.uint32), np.array([7]), np.zeros(3000, int), np.arange(700),
              rng.integers(0, 50_000, 2000), rng.zipf(1.3, 4000) % 50_000,
              np.tile(rng.integers(0, 50_000, 30), 100)]
    coded = encode_blocks(blocks, 50_000)
    for found, block in zip(decode_blocks(coded), blocks):
        assert found.tolist() == block.tolist()
    # every block can be read alone, and repeated content is coded in few bytes
    assert decode_blocks([coded[5]])[0].tolist() == blocks[5].tolist()
    assert len(coded[6]) < 1000 and encode_blocks([], 10) == decode_blocks([]) == []


def test_damaged_block_is_refused():
    coded = encode_blocks([np.arange(500)], 1000)[0]
    broken = coded[:40] + bytes([coded[40] ^ 1]) + coded[41:]  # damaged on purpose
    with pytest.raises(ValueError):
        decode_blocks([broken])
    with pytest.raises(ValueError):
        decode_blocks([b"none"])


@pytest.mark.parametrize("block_ids", [64, 8192])
def test_token_files(spark, folder, tokenizer_dir, block_ids):
    path = f"{tokenizer_dir}/{TOKENIZERS[0]}"
    rows = [(i * 7 % 23, text, "more") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    write_token_files(docs, folder, path, end_id=0, block_ids=block_ids)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = library_ids(path, text) + [0]
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    found = [tuple(row) for row in token_file_index(spark, folder).orderBy("start").collect()]
    assert found == expected
    pieces = read_token_pieces(spark, folder).orderBy("shard", "at").collect()
    assert sum(piece.n for piece in pieces) == start
    assert all(zlib.crc32(piece.ids) == piece.crc for piece in pieces)


def test_token_files_of_an_empty_table(spark, folder, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(docs, folder, f"{tokenizer_dir}/{TOKENIZERS[0]}", end_id=0)
    assert token_file_index(spark, folder).count() == 0


def packed_rows(spark, folder, tokenizer_dir, rows, size):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string")
    path = f"{tokenizer_dir}/{TOKENIZERS[1]}"
    pieces = pack_documents(docs.repartition(3), folder, path, 2, size).collect()
    return pieces, {i: library_ids(path, text) + [2] for i, text, _, _ in rows}


@pytest.mark.parametrize("size", [16, 256])
def test_packing(spark, folder, tokenizer_dir, size):
    sources = ["large", "large", "large", "small", None]
    rows = [(i, text, sources[i % 5], "x") for i, text in enumerate(ODD_TEXTS * 3)]
    pieces, ids = packed_rows(spark, folder, tokenizer_dir, rows, size)
    total = sum(map(len, ids.values()))
    for i, expected in ids.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        joined = b"".join(p.ids for p in own)
        assert np.frombuffer(joined, "<u4").tolist() == expected
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(expected)}
    mix = {}
    for number in range(-(-total // size)):
        own = sorted((p for p in pieces if p.sequence_id == number), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == min(size, total - number * size)
        for p in own:
            mix[number, p.source] = mix.get((number, p.source), 0) + p.length
    share = sum(len(ids[i]) for i, _, source, _ in rows if source == "large") / total
    full = total // size
    assert all(abs(mix[number, "large"] - share * size) <= 2 for number in range(full))


def test_small_sources_keep_their_share_of_the_sequences(spark, folder, tokenizer_dir):
    sources = [f"s{i % 100}" for i in range(300)] + ["rare"]  # 1% each, and one far below
    rows = [(i, "one two three. " * 20, source, "x") for i, source in enumerate(sources)]
    size = 1024
    pieces, ids = packed_rows(spark, folder, tokenizer_dir, rows, size)
    total = sum(map(len, ids.values()))
    assert sum(p.length for p in pieces) == total
    for source in set(sources):
        share = sum(len(ids[i]) for i, _, of, _ in rows if of == source) / total
        spent = np.zeros(-(-total // size))
        for p in pieces:
            spent[p.sequence_id] += p.length * (p.source == source)
        due = share * np.minimum(np.arange(1, len(spent) + 1) * size, total)
        assert abs(np.cumsum(spent) - due).max() <= 4 * size / 64


def test_packing_an_empty_table(spark, folder, tokenizer_dir):
    assert packed_rows(spark, folder, tokenizer_dir, [], 64)[0] == []


def test_quanta_never_shrink_and_fill_every_sequence():
    for totals in ([10 ** 15, 3 * 10 ** 14, 10 ** 14 + 7], [900, 77, 23], [5]):
        quanta = Quanta(totals, 64)
        last = quanta.sequences
        spent = quanta.spent(np.arange(max(0, last - 50), last + 1))
        assert (np.diff(spent, axis=0) >= 0).all() and spent[-1].tolist() == totals
        assert (np.diff(spent[:-1].sum(axis=1)) == 64).all()
