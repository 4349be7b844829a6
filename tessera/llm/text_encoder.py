"""Token ids of many texts at once with the ``tokenizers`` library.

A byte-pair tokenizer never merges across the space in front of a word, so a
batch of texts is cut there, every distinct piece is encoded once, and the ids
of the texts are put together from the pieces with array operations.
"""

from __future__ import annotations

import functools
import itertools
import operator
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space inside a longer run of white space may not start a piece of its own.
_SPACE_RUN = r"[\s\v\x{1c}-\x{1f}\x{85}\p{Z}] ([\s\v\x{1c}-\x{1f}\x{85}\p{Z}]|\z)"
_WORD_GAP = re.compile(r"(?<=\S) (?=\S)")
_MARKS = '.,;:!?"#$%&()*+-/=@[]\\^_`{}~'  # without those of contractions and special tokens
_PLAIN = re.compile(rf"[A-Za-zÀ-ÖØ-öø-ÿ]+|[{re.escape(_MARKS)}]+|(?<!\n)\n(?!\n)")
_ID = operator.attrgetter("id")
_KEPT = 250_000  # pieces, and as many units, of a store: about 30 MB; beyond it, it starts afresh
_PROBE = "It's (a) x-y_z, #1 [b]*** --> \"c\"$ u@v.w/~  two\n lines, Été 42  \t x<|endoftext|> ﬁn  z "


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                step: int = 1 << 19) -> np.ndarray:
    """Concatenates ``values[s:s+n]`` for every start and length."""
    out = np.empty(int(lengths.sum()), values.dtype)
    at = 0
    for i in range(0, len(starts), step):
        n = lengths[i:i + step]
        ends = np.cumsum(n)
        total = int(ends[-1])
        index = np.repeat(starts[i:i + step] - ends + n, n)
        index += np.arange(total)
        np.take(values, index, out=out[at:at + total])
        at += total
    return out


def portions(batch: pa.RecordBatch, text: int, most: int) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the texts in column ``text`` of a part have about
    ``most`` bytes in total, unless one alone has more."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(edges, edges[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a worker process, kept between its tasks."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes Arrow string arrays with the tokenizer file at ``path``.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``;
    so the strings of special tokens become their ids. Null texts are empty.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.lower = self.tokenizer.normalizer is not None
        self.keeps_space = self._whole(" a") != self._whole("a")
        self.space = " " if self.keeps_space else ""
        self.pieces: dict[str, dict[str, tuple[int, ...]]] = {"": {}, " ": {}}
        self.units: dict[str, tuple[int, ...]] = {}
        self.numbers = list(range(self.size))  # one object per id, however often it is stored
        self.by_piece = True
        ids, _ = self.encode(pa.array([_PROBE]))
        self.by_piece = ids.tolist() == self._whole(_PROBE)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, pieces: list[str], space: str,
                often: np.ndarray | None = None) -> list[tuple[int, ...]]:
        """Ids of each piece, read with ``space`` in front of it.

        The ids of the pieces marked in ``often`` are kept for later batches.
        """
        known = self.pieces[space]
        if len(known) > _KEPT:
            known.clear()
        found = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._new_pieces([pieces[i] for i in new], space)):
            found[i] = ids
        if often is not None:
            for i in np.array(new, np.int64)[often[new]].tolist():
                known[pieces[i]] = found[i]
        return found

    def _new_pieces(self, pieces: list[str], space: str) -> list[tuple[int, ...]]:
        """Ids of pieces that are not in the store.

        Runs of Latin letters and runs of sentence marks are units of their
        own for every splitting rule, so most words with a mark behind them need
        no encoding either. A piece with anything else takes the tokenizer's
        full path.
        """
        found: list = [None] * len(pieces)
        rest = []
        units, encode, split = self.units, self._unit, _PLAIN.findall
        if len(units) > _KEPT:
            units.clear()
        if not self.keeps_space:
            units["\n"] = ()
        for i, piece in enumerate(pieces):
            if piece.isalpha() and piece.isascii():
                unit = space + piece
                found[i] = units.get(unit) or encode(unit)
                continue
            word = piece.rstrip(_MARKS)
            parts = ([word, piece[len(word):]] if word.isalpha() and word.isascii()
                     else split(piece))
            if sum(map(len, parts)) != len(piece) or not piece or space and piece[0] == "\n":
                rest.append(i)
                continue
            parts[0] = space + parts[0]
            ids: tuple[int, ...] = ()
            for unit in parts:
                known = units.get(unit)
                ids += encode(unit) if known is None else known
            found[i] = ids
        for at in range(0, len(rest), 20_000):
            part = rest[at:at + 20_000]
            batch = self.tokenizer.encode_batch_fast(
                [space + pieces[i] for i in part], add_special_tokens=False)
            for i, encoded in zip(part, batch):
                found[i] = tuple(encoded.ids)
        return found

    def _unit(self, unit: str) -> tuple[int, ...]:
        shown = unit.lower() if self.lower else unit
        if not shown.isalpha() or not shown.isascii():
            shown = shown.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(shown)
        ids = self.units[unit] = tuple(map(self.numbers.__getitem__, map(_ID, tokens)))
        return ids

    def _spaced_text(self, text: str) -> list[int]:
        """Ids of a text with runs of white space, cut only at single spaces."""
        if not self.by_piece:
            return self._whole(text)
        first, *rest = _WORD_GAP.split(text)
        ids = self._whole(first)
        for piece in self._pieces(rest, self.space):
            ids.extend(piece)
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the offset where each text's ids begin
        (one more offset than texts)."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self.by_piece and self.keeps_space:
            whole = pc.match_substring_regex(texts, _SPACE_RUN)
        else:
            whole = pa.array(np.full(len(texts), not self.by_piece))
        whole_at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        whole_ids = [self._spaced_text(texts[int(i)].as_py()) for i in whole_at]

        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        bounds = split.offsets.to_numpy()
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        often = np.bincount(codes, minlength=len(words)) > 1
        vocabulary = self._pieces(words, self.space, often)
        if self.keeps_space:  # a text's first piece has no space in front
            firsts, seen = codes[bounds[:-1]], {}
            for code in firsts.tolist():
                seen.setdefault(code, len(words) + len(seen))
            vocabulary += self._pieces([words[code] for code in seen], "")
            codes[bounds[:-1]] = [seen[code] for code in firsts.tolist()]
        codes[bounds[whole_at]] = len(vocabulary) + np.arange(len(whole_at))
        vocabulary += whole_ids

        lengths = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
        values = np.fromiter(itertools.chain.from_iterable(vocabulary), np.uint32,
                             int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths
        counts = lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ragged_take(values, starts[codes], counts), ends[bounds]
