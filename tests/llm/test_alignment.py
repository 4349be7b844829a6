import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import alignment
from tessera.llm.alignment import align_tokenizers, gallop
from tessera.llm.text_encoder import byte_letters


def plain_alignment(texts, tokenizer_dir):
    """Whole texts through both libraries, every pair of tokens compared."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    byte_of = {letter: byte for byte, letter in byte_letters().items()}

    def b_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    found, documents = [], Counter()
    for text in texts:
        cut = []
        if text:
            for ids, data in (
                    (a.encode(" " + text, add_special_tokens=False).ids,
                     lambda i: bytes(byte_of[c] for c in a.id_to_token(i))), (b.encode(text), b_bytes)):
                spans, at = [], 0
                for i in ids:
                    spans.append((i, at, at := at + len(data(i))))
                cut.append((spans, b"".join(map(data, ids))))
        if not cut or {cut[0][1], cut[1][1]} != {(" " + text).encode()}:
            found.append((0, 0, [], []))
            continue
        (a_spans, _), (b_spans, _) = cut
        links = [(i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e]
        common = sorted({e for *_, e in a_spans} & {f for *_, f in b_spans})
        groups = ["|".join(",".join(str(i) for i, s, e in spans if low <= s and e <= high)
                           for spans in (a_spans, b_spans)) for low, high in zip([0, *common], common)]
        documents.update(set(links))
        found.append((len(a_spans), len(b_spans), groups, links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, len(groups), len(links), sum(documents[p] == best[p[0]] for p in links),
             sum(documents[p] for p in links), ";".join(groups)) for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("common_pairs", [1 << 20, 40])
def test_alignment_equals_comparing_all_tokens(spark, folder, tokenizer_dir, monkeypatch,
                                               common_pairs):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common_pairs)
    rng = random.Random(common_pairs)
    # made-up texts: odd white space, special tokens' strings, letters of many scripts
    parts = ["unbelievably", "The", "naïve", "tokenization", "2024", "1,234.50", "<|endoftext|>",
             "<s>", "<0x0A>", "東京都", "Привет", "🙂👍🏽", "é", "don't", "\n", "\t", "  ", " ",
             "\x1c", "\x00", "...", "ſ", " ", "x" * 40]
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", " ", " ", ""]).join(
        rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(150)]
    texts += [None, "", " ", "a", "a ", "low▁line", *texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in align_tokenizers(
        docs.repartition(3), folder, os.path.join(tokenizer_dir, "byte_bpe_50k.json"),
        os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(plain_alignment(texts, tokenizer_dir)):
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum,
                row.token_groups) == expected, texts[i]


def test_alignment_of_an_empty_table(spark, folder, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, row long")
    assert align_tokenizers(docs, folder, os.path.join(tokenizer_dir, "byte_bpe_50k.json"),
                            os.path.join(tokenizer_dir, "piece_bpe_32k.model")).collect() == []


def test_gallop():
    rng = np.random.default_rng(1)
    ends = np.unique(rng.integers(0, 5000, 900))
    wanted = np.sort(rng.integers(0, ends[-1] + 1, 300))
    ranks = np.searchsorted(ends, wanted)
    for start in (np.zeros_like(ranks), ranks, ranks // 2):
        assert (gallop(wanted, ends, start) == ranks).all()
