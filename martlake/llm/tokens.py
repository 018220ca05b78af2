"""Token ids of many texts at once, with a tokenizer file of the ``tokenizers`` library.

Texts repeat their words, so they are cut into short pieces, each different piece is
encoded once per process, and the ids of a text are gathered from its pieces.  Blanks
end a piece; this needs a tokenizer that drops blanks and never joins what they
separate.  One that also ignores case and keeps letters apart from signs, like the
default one, has far fewer different pieces: lower-case words, and the signs between.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"

# Pieces remembered per process, at some 40 bytes each: Spark keeps its Python workers.
REMEMBERED = 1_500_000
# Text that is cut at a time; bounds the memory of a call beyond its result.
SLICE_BYTES = 12 << 20

# Rules that keep letters apart from signs, but for an apostrophe, and ignore case.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file, by default the word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def _keeps_words_apart(definition: str) -> bool:
    rules = json.loads(definition)
    steps = (rules["pre_tokenizer"] or {}).get("pretokenizers", [])
    return ((rules["normalizer"] or {}).get("normalizers") == _NORMALIZERS and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and (steps[0]["pattern"], steps[0]["behavior"], steps[0]["invert"]) == ({"Regex": _WORDS}, "Removed", True)
            and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"])


class TextEncoder:
    """Encodes string columns; made once per process by :func:`encoder`."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        signs = [max(mark.encode()) for mark in self.marks]
        self.apart = _keeps_words_apart(definition) and all(s < 128 and not chr(s).isalpha() for s in signs)
        # Bytes that are letters to cut at, and those that keep the piece around them whole.
        self.letter, self.whole = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
        self.lower = np.arange(256, dtype=np.uint8)
        if self.apart:
            self.letter[[*range(65, 91), *range(97, 123)]] = True
            self.whole[[ord("'"), *signs, *range(128, 256)]] = True
            self.lower[65:91] += 32
            # How the vocabulary spells the letters of western languages.
            self.spelling = {code: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
                             for code in range(128, 256) if chr(code).isalpha()}
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(1, dtype=np.int64)  # of the ids of each known piece, after a 0

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece: normalised and split together, merged word by word."""
        whole = self.tokenizer.normalizer.normalize_str(" ".join(pieces))
        blanks = np.flatnonzero(np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32) == 32)
        if len(blanks) != len(pieces) - 1 or any(mark in whole for mark in self.marks):
            return [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(whole)
        owner = np.searchsorted(blanks, np.fromiter((span[0] for _, span in words), np.int64, len(words)))
        out: list[list[int]] = [[] for _ in pieces]
        merge = self.tokenizer.model.tokenize
        for at, (word, _) in zip(owner.tolist(), words):
            out[at] += [token.id for token in merge(word)]
        return out

    def _learn(self, pieces: pa.Array) -> None:
        merge = self.tokenizer.model.tokenize
        lists: list[list[int]] = []
        others: list[tuple[int, str]] = []
        for piece in pieces.cast(pa.string()).to_pylist():
            if self.apart and piece.isalpha() and piece.islower() and (piece.isascii() or max(piece) <= "\xff"):
                word = piece if piece.isascii() else piece.translate(self.spelling)
                lists.append([token.id for token in merge(word)])
            else:
                others.append((len(lists), piece))
                lists.append([])
        for start in range(0, len(others), 500):
            part = others[start:start + 500]
            for (at, _), ids in zip(part, self._encode_pieces([piece for _, piece in part])):
                lists[at] = ids
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        flat = np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=int(lengths.sum()))
        self.known = pa.concat_arrays([self.known, pieces])
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def _letters(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which bytes of UTF-8 text are letters to cut at, where pieces stay whole, and the text in lower case."""
        letter, text = self.letter[data], self.lower[data]
        whole = np.flatnonzero(self.whole[data])
        if self.apart and len(whole):
            accented = np.flatnonzero(data[:-1] == 0xC3)  # U+00C0 to U+00FF
            second = data[accented + 1]
            known = (second != 0x97) & (second != 0xB7)  # the signs for times and divided by
            accented, second = accented[known], second[known]
            letter[accented] = letter[accented + 1] = True
            text[accented + 1] = np.where(second < 0x9F, second + np.uint8(32), second)
            whole = whole[~letter[whole]]
        return letter, whole, text

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The pieces of texts that stand in ``data`` between ``bounds``, and how many come before each bound."""
        solid = (data != 32) & (data != 10)
        letter, whole, text = self._letters(data)
        first = np.ones(len(data), dtype=bool)  # of a run without blanks
        first[1:] = ~solid[:-1]
        first[bounds[bounds < len(data)]] = True
        starts = first.copy()
        starts[1:] |= letter[1:] != letter[:-1]
        starts = np.flatnonzero(starts & solid)
        if len(whole):
            opens = first[starts]
            run = np.cumsum(opens) - 1
            kept = np.zeros(len(starts), dtype=bool)  # by run, then by piece
            kept[run[np.searchsorted(starts, whole, side="right") - 1]] = True
            kept = kept[run]
            # A whole run keeps its case, since accents may combine with its letters.
            raw = np.repeat(kept, np.diff(np.append(starts, len(data))))
            np.copyto(text[starts[0]:], data[starts[0]:], where=raw)
            starts = starts[opens | ~kept]
        blanks = np.cumsum(~solid, dtype=np.int32)
        ends = np.append(starts - blanks[starts], np.count_nonzero(solid)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(text[solid])])
        return pieces, np.searchsorted(starts, bounds)

    def _encode_part(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pieces, before = self._cut(data, bounds)
        if len(self.known) > REMEMBERED:
            self.forget()
        piece = pc.index_in(pieces, value_set=self.known)
        if piece.null_count:
            missing = pieces.filter(piece.is_null()).dictionary_encode()
            n = len(self.known)
            self._learn(missing.dictionary)
            piece = pc.replace_with_mask(piece, piece.is_null(), pc.add(missing.indices, pa.scalar(n, pa.int32())))
        piece = piece.to_numpy()
        starts = self.ends[piece]
        lengths = self.ends[piece + 1] - starts
        total = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - total[:-1], lengths)
        places += np.arange(total[-1])
        return self.ids[places], total[before]

    def encode(self, batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the texts of ``batch`` in parts of some :data:`SLICE_BYTES`.

        Yields the rows of each part, the ids of all its texts in a row, and the
        offsets of each text in them (NULL: empty).
        """
        texts = pc.fill_null(batch[column].cast(pa.large_string()), "")
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:] if len(texts) else None
        data = np.frombuffer(data or b"", dtype=np.uint8)
        row = 0
        while row < len(texts):
            stop = int(np.searchsorted(bounds[:len(texts) + 1], bounds[row] + SLICE_BYTES, side="right")) - 1
            stop = max(stop, row + 1)
            part = bounds[row:stop + 1]
            yield batch.slice(row, stop - row), *self._encode_part(data[part[0]:part[-1]], part - part[0])
            row = stop


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)
