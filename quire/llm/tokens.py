"""Token ids of whole batches of texts, each distinct word encoded once.

Byte-pair tokenizers that cut a text into words before merging never merge
over the edge between a word and the white space after it, nor over the edge
between a letter and a punctuation mark. A batch is cut at such edges, its
distinct pieces are encoded by the tokenizer, and the ids of every text are
put together from them. The result equals encoding each whole text.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quire.llm.text_arrays import text_bytes

CACHED_BYTES = 10_000_000  # of encoded pieces that a worker remembers at most, apart from those of one batch; looking them up takes several times as much
TOGETHER = 1000  # new pieces encoded as one text
WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿ]+$"  # pieces that tokenizers take for one word, whatever stands beside them

_VISIBLE = np.zeros(256, bool)  # ASCII characters that no tokenizer takes for white space or control
_VISIBLE[0x21:0x7F] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_TWO_BYTE_LEAD = np.zeros(256, bool)  # of characters from U+00C0 to U+07FF, none of them white space
_TWO_BYTE_LEAD[0xC3:0xE0] = True
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x0A]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(mark) for mark in '.,!?;:)"#$%&*']] = True  # none of them follows a letter in special tokens or starts a contraction


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which the texts can be cut without changing their tokens, text starts included."""
    cut = np.zeros(len(data), bool)
    before = data[:-1]
    ends_word = _VISIBLE[before]
    ends_word[1:] |= (before[1:] >= 0x80) & _TWO_BYTE_LEAD[before[:-1]]
    cut[1:] = (_BLANK[data[1:]] & ends_word) | (_STOP[data[1:]] & _LETTER[before])
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def take_runs(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of `values` that `bounds` delimit, picked by number, and their new bounds."""
    counts = np.diff(bounds)[which]
    ends = np.cumsum(counts)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[which] - ends + counts, counts)
    return values[source], np.concatenate([[0], ends])


class PieceTokenizer:
    """A `tokenizers` file applied to batches, as the library applies it to each whole text.

    Pieces met before are looked up a batch at a time in one array of pieces,
    whose ids stand in another. New ones are encoded together. Words are simply
    joined, since their tokens show where each begins or ends; other pieces are
    joined by a special token, which tokenizers never merge with its neighbours.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self.largest_id = self._tokenizer.get_vocab_size() - 1
        special = [(i, t.content) for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special and not (t.lstrip or t.rstrip or t.normalized)]
        self._between = max(special, default=None)
        self._marks_end, self._marks = self._word_marks()
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._bounds, self._met, self._batch = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int32), 0

    def _word_marks(self) -> tuple[bool, np.ndarray | None]:
        """Whether the vocabulary marks the ends of words or, by the blank before them, their starts; and which ids do."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        cut = self._tokenizer.pre_tokenizer
        blank = cut.pre_tokenize_str(" a")[0][0].removesuffix("a") if cut else ""
        added = any(t.content.strip().isalpha() for t in self._tokenizer.get_added_tokens_decoder().values())  # may cut words, without marks
        if added or not (suffix or blank):
            return False, None
        vocabulary = self._tokenizer.get_vocab()
        marks = np.zeros(max(vocabulary.values()) + 1, bool)
        marks[[i for token, i in vocabulary.items() if (token.endswith(suffix) if suffix else token.startswith(blank))]] = True
        return bool(suffix), marks

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of pieces that match `WORD` and the number of each one's ids, if the vocabulary tells them apart."""
        if self._marks is None:
            return None
        found = self._encode_text("".join(words))
        marked = self._marks[found]
        ends = np.flatnonzero(marked if self._marks_end else np.append(marked[1:], True)) + 1
        return (found, np.diff(ends, prepend=0)) if len(ends) == len(words) and ends[-1] == len(found) else None

    def _encode_new(self, pieces: pa.Array, are_words: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces and the number of each one's ids."""
        ids, sizes = [], []
        for start in range(0, len(pieces), TOGETHER):
            part = pieces.slice(start, TOGETHER).to_numpy(zero_copy_only=False).tolist()
            words = self._encode_words(part) if are_words else None
            if words:
                ids.append(words[0])
                sizes.append(words[1])
                continue
            joined = self._between and self._between[1].join(part)
            if joined and joined.count(self._between[1]) == len(part) - 1:
                found = self._encode_text(joined)
                ends = np.append(np.flatnonzero(found == self._between[0]), len(found))
                sizes.append(np.diff(ends, prepend=-1) - 1)
                ids.append(np.delete(found, ends[:-1]))
            else:  # a text holds the special token itself
                found = [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
                sizes.append([len(f) for f in found])
                ids += found
        return np.concatenate([*ids, np.zeros(0, np.uint32)]), np.concatenate([*sizes, np.zeros(0, np.int64)])

    def _forget(self) -> None:
        """Drop the half of the pieces that have not been met for longest."""
        kept = np.sort(np.argsort(-self._met, kind="stable")[: len(self._met) // 2])
        self._pieces = self._pieces.take(pa.array(kept))
        self._ids, self._bounds = take_runs(self._ids, self._bounds, kept)
        self._met = self._met[kept]

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct pieces: the ids of all known pieces, their bounds, and each piece's place in them."""
        if self._pieces.nbytes + self._ids.nbytes + 12 * len(self._met) > CACHED_BYTES:
            self._forget()
        self._batch += 1
        places = pc.index_in(pieces, value_set=self._pieces)
        is_new = places.is_null().to_numpy(zero_copy_only=False)
        is_word = pc.match_substring_regex(pieces, WORD).to_numpy(zero_copy_only=False)
        places = pc.fill_null(places, 0).to_numpy().astype(np.int64)
        for are_words in (True, False):
            which = np.flatnonzero(is_new & (is_word == are_words))
            new = pieces.take(pa.array(which))
            ids, sizes = self._encode_new(new, are_words)
            places[which] = len(self._pieces) + np.arange(len(new))
            self._pieces = pa.concat_arrays([self._pieces, new])
            self._bounds = np.concatenate([self._bounds, len(self._ids) + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
            self._met = np.concatenate([self._met, np.zeros(len(new), np.int32)])
        self._met[places] = self._batch
        return self._ids, self._bounds, places

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by `end_id`, and the bounds of the texts in them."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.full(len(texts), end_id, np.uint32), np.arange(len(texts) + 1)
        starts = cut_pieces(data, offsets)
        bounds = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        pieces = pa.LargeStringArray.from_buffers(len(starts), bounds, pa.py_buffer(data))
        pieces = pc.dictionary_encode(pieces)
        known_ids, known_bounds, places = self._encode(pieces.dictionary)
        found, ends = take_runs(known_ids, known_bounds, places[pieces.indices.to_numpy()])
        first = np.searchsorted(starts, offsets)
        totals = ends[first]
        text_sizes = np.diff(totals)
        bounds = np.concatenate([[0], np.cumsum(text_sizes + 1)])
        ids = np.full(bounds[-1], end_id, np.uint32)
        place = np.ones(len(ids), bool)
        place[bounds[1:] - 1] = False
        ids[place] = found
        return ids, bounds


_loaded: dict[str, PieceTokenizer] = {}


def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    if path not in _loaded:
        _loaded[path] = PieceTokenizer(path)
    return _loaded[path]
