"""SentencePiece BPE encoding and decoding of whole texts, a batch of texts at a time in numpy.

A text becomes a flat array of symbols, one for each character, and words that can't share a piece
are merged side by side: in each round every word merges its best-ranked pair wherever it stands,
from the left, until no word has a pair left. The ids are those of the sentencepiece library.

Covers models of type BPE with byte fallback that neither change characters nor drop white space.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from vitalstats.llm.text import slices, utf8

#: How a piece writes a space.
SPACE = "▁"
#: Words whose ids a Python worker remembers from one batch to the next, in bytes of text.
REMEMBERED_BYTES = 10_000_000
_NONE = np.iinfo(np.int32).max
_DECODED_ROWS = 500


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@functools.cache  # a Python worker serves many tasks
class PieceModel:
    """The pieces of a model file as lookup tables.

    Symbols are numbered as the pieces are; a character that is no piece has the number of a piece
    that never merges. ``pairs`` lists the pairs of symbols that make up a piece, in order, with the
    piece and its rank. ``one_at_a_time`` marks pieces that may become part of a better-ranked one:
    merging one of them can change what comes next, so a word merges only the leftmost in a round.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size, self.end = model.vocab_size(), model.eos_id()
        ids = range(self.size)
        special = [i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)]
        pieces = {model.id_to_piece(i): i for i in ids}
        self.bytes = np.array([pieces[f"<0x{b:02X}>"] for b in range(256)], np.int32)
        self.texts = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for i in special:
            self.texts[i] = b""
        for b, i in enumerate(self.bytes.tolist()):
            self.texts[i] = bytes([b])
        self.texts = pa.array(self.texts, pa.binary())

        for i in special:
            del pieces[model.id_to_piece(i)]
        #: The symbol of each code point; those of no piece are numbered ``size``.
        self.symbols = np.full(0x110000, self.size, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        scores = np.array([model.get_score(i) for i in ids])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.one_at_a_time = np.zeros(self.size, bool)
        pairs, neighbours = {}, set()
        for piece, i in pieces.items():
            neighbours.update(zip(piece, piece[1:]))
            for k in range(1, len(piece)):
                a, b = pieces.get(piece[:k]), pieces.get(piece[k:])
                if a is not None and b is not None:
                    pairs[a * (self.size + 1) + b] = i
                    for part in (a, b):
                        self.one_at_a_time[part] |= ranks[part] >= ranks[i]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[x] for x in self.pairs.tolist()], np.int32)
        self.ranks = ranks[self.merged]
        self._forget()
        self.neighbours = np.array(sorted(ord(a) << 32 | ord(b) for a, b in neighbours), np.int64)

    def _pair(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols and the piece that it becomes; no rank if it is none or
        its symbols are not ``joined``."""
        keys = left.astype(np.int64) * (self.size + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(joined & (self.pairs[at] == keys), self.ranks[at], _NONE), self.merged[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word; ``word`` numbers the word of each symbol, ascending.

        Returns the symbols left and their words.
        """
        done = []
        # Of each symbol and the next one.
        ranks, pieces = self._pair(symbols, np.append(symbols[1:], 0), np.append(word[1:] == word[:-1], False))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(ranks, starts)
            open_words = best < _NONE
            if not open_words.all():
                # Words without a pair are done; the others go on in shorter arrays.
                going = np.repeat(open_words, lengths)
                done.append((symbols[~going], word[~going]))
                symbols, word, ranks, pieces = symbols[going], word[going], ranks[going], pieces[going]
                lengths, best = lengths[open_words], best[open_words]
                if not len(symbols):
                    break
            here = np.flatnonzero(ranks == np.repeat(best, lengths))
            # Of pairs that overlap, the first, third and so on merge.
            heads = np.flatnonzero(np.append(True, np.diff(here) != 1))
            run = np.arange(len(here)) - np.repeat(heads, np.diff(np.append(heads, len(here))))
            leftmost = np.append(True, word[here[1:]] != word[here[:-1]])
            own = np.flatnonzero(leftmost)
            alone = np.logical_or.reduceat(self.one_at_a_time[pieces[here]], own)
            here = here[np.where(np.repeat(alone, np.diff(np.append(own, len(here)))), leftmost, run % 2 == 0)]
            symbols[here] = pieces[here]
            kept = np.ones(len(symbols), bool)
            kept[here + 1] = False
            symbols, word, ranks, pieces = symbols[kept], word[kept], ranks[kept], pieces[kept]
            # Only pairs with a new piece in them have changed.
            here -= np.arange(len(here))
            here = np.concatenate([here, here[here > 0] - 1])
            after = np.minimum(here + 1, len(symbols) - 1)
            ranks[here], pieces[here] = self._pair(symbols[here], symbols[after], (word[here] == word[after]) & (after > here))
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        points = np.frombuffer(utf8(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(words)), sizes)
        # Characters that stand side by side in no piece never meet in one, so a long word falls
        # into many short ones.
        spaced = np.where(points == ord(" "), ord(SPACE), points)
        keys = spaced[:-1] << 32 | spaced[1:]
        at = np.minimum(np.searchsorted(self.neighbours, keys), len(self.neighbours) - 1)
        cut = (self.neighbours[at] != keys) | (owner[1:] != owner[:-1])
        part = np.cumsum(np.append(False, cut)[:len(points)])
        first = np.flatnonzero(np.append(True, cut)[:len(points)])
        # A character that is no piece is a word of its own: it can't merge, and keeps its place.
        ids, parts = self.merge(self.symbols[points], part)
        unknown = np.flatnonzero(ids == self.size)
        counts = np.ones(len(ids), np.int64)
        if len(unknown):
            texts = [chr(points[first[p]]).encode() for p in parts[unknown].tolist()]
            counts[unknown] = [len(x) for x in texts]
            places = np.cumsum(counts) - counts
            ids = np.repeat(ids, counts)
            ids[_ragged(places[unknown], counts[unknown])] = self.bytes[np.frombuffer(b"".join(texts), np.uint8)]
        return ids, np.bincount(owner[first[parts]], counts, len(words)).astype(np.int64)

    def _known_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and counts of all words that the worker remembers, and the number of each of ``words``."""
        if self.known.nbytes > REMEMBERED_BYTES:
            self._forget()
        numbers = pc.index_in(words, value_set=self.known)
        new = np.flatnonzero(numbers.is_null())
        numbers = pc.fill_null(numbers, 0).to_numpy().astype(np.int64)
        numbers[new] = len(self.known) + np.arange(len(new))
        unknown = words.take(pa.array(new))
        ids, counts = self._words(unknown)
        self.known = pa.concat_arrays([self.known, unknown])
        self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        return self.ids, self.counts, numbers

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text and an end id. A null text is an empty one."""
        # Every text but an empty one gets a space in front. No piece holds a space after another
        # character, so texts fall into words that begin with their spaces, each encoded once.
        texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), SPACE, " ")
        data, bounds = utf8(pc.replace_substring_regex(texts, r"\A((?s:.))", r" \1"))
        space = data == ord(" ")
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        coded = words.dictionary_encode()
        ids, counts, numbers = self._known_words(coded.dictionary)
        codes = numbers[coded.indices.to_numpy()]
        lengths = counts[codes]
        before = np.append(0, np.cumsum(lengths))
        ends = before[np.searchsorted(starts, bounds)] + np.arange(len(bounds))
        out = np.full(ends[-1], self.end, np.int32)
        inside = np.ones(len(out), bool)
        inside[ends[1:] - 1] = False
        out[inside] = ids[_ragged((np.cumsum(counts) - counts)[codes], lengths)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; control ids have none, and null has no ids."""
        ids = pc.fill_null(ids, [])
        pieces = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), self.texts.take(ids.flatten()))
        data = pc.binary_join(pieces, b"")
        try:
            texts = data.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that no encoder puts side by side
            texts = pa.array([x.decode(errors="replace") for x in data.to_pylist()], pa.string())
        return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``: the piece ids of the whole text, with an end id and no other mark.

    ``model`` is the path of a model file that every executor can read, by default
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. A null text counts as an empty one, which has
    just the end id. Repeated rows and null doc_ids stay; other columns are not read.
    """
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(path)
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pieces.encode(batch["text"])], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """The columns of ``encoded`` and ``text``, which its ``ids`` stand for; null ids give an empty text."""
    path, columns = _model(model), encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(path)
        for batch in batches:
            for at in range(0, batch.num_rows, _DECODED_ROWS):
                part = batch.slice(at, _DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, pieces.decode(part["ids"])], [*part.schema.names, "text"])

    return columns.mapInArrow(run, StructType([*columns.schema, StructField("text", StringType())]))
