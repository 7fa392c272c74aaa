"""A SentencePiece model as a lattice that can be solved chunk by chunk.

A segmentation is a path of pieces through the text. A state says how that path crosses a cut
between two chunks, and a chunk's transfer matrix holds the best score from each state at its start
to each state at its end.

For a unigram model the state is where the crossing piece ends. A byte-pair model does not maximise
a score: its result is the one path whose neighbouring pieces all stay as they are when encoded
together (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). There the state is the
crossing piece itself, and other paths score minus infinity. Both give SentencePiece's own ids.
"""

import math
import re
from array import array
from collections.abc import Callable, Sequence
from functools import cache, lru_cache

import sentencepiece

from kitchenscope.errors import InputError

# A state is the span of text, as offsets, that is encoded again on both sides of a cut.
State = tuple[int, int]

_WORD_MARK = "▁"
_WORDS = re.compile(f"{_WORD_MARK}*[^{_WORD_MARK}]+|{_WORD_MARK}+")

_CACHED_WORDS = 300_000
_CACHED_WORD_CHARS = 32
# A long run of one character is the costliest text to scan, but its chunks are all alike.
_CACHED_CHUNKS = 16
# If paths do not meet this near a chunk's edges, the chunk is solved whole for every state.
_EDGE_CHARS = 128

# Field numbers and values of the model file's protocol buffer.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BYTE_PAIRS = 2, 3, 1, 2
# Appended to a model, this empties its character map and turns off both of its white-space rules.
_NO_NORMALIZER_PROTO = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """A serialised model, ready for use in a task."""

    def __init__(self, serialized: bytes) -> None:
        kind = _fields(_fields(serialized).get(_TRAINER_SPEC, b"")).get(
            _MODEL_TYPE, _UNIGRAM
        )
        if kind not in (_UNIGRAM, _BYTE_PAIRS):
            raise InputError(
                "only unigram and byte-pair SentencePiece models are supported"
            )
        self._by_merges = kind == _BYTE_PAIRS
        self._whole, self._raw = (
            sentencepiece.SentencePieceProcessor(model_proto=proto, num_threads=1)
            for proto in (serialized, serialized + _NO_NORMALIZER_PROTO)
        )
        model = self._raw
        ids = range(self._raw.get_piece_size())
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        self._pieces = {
            model.id_to_piece(at): at
            for at in ids
            if not any(test(at) for test in special)
        }
        self._scores = [model.get_score(at) for at in ids]
        self._words_stand_alone = not any(
            _WORD_MARK in piece.lstrip(_WORD_MARK) for piece in self._pieces
        )
        self._word_ids = _WordCache(model.encode)
        self.longest_piece = max(map(len, self._pieces))
        self.unknown_id = model.unk_id()

    @staticmethod
    @lru_cache(maxsize=1)
    def cached(serialized: bytes) -> "PieceModel":
        """The model, loaded once per process rather than once per task."""
        return PieceModel(serialized)

    def normalize(self, text: str) -> str:
        """The text as the lattice sees it."""
        return self._whole.normalize(text)

    def encode(self, text: str) -> bytes:
        """The ids, as 32-bit integers, of a text that is a single chunk."""
        normal = self.normalize(text)
        parts = _WORDS.findall(normal) if self._words_stand_alone else [normal]
        return b"".join(map(self._word_ids.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        return self._whole.decode(ids) if ids else ""

    def __len__(self) -> int:
        return len(self._scores)

    def states(self, text: str, cut: int) -> list[State]:
        """The ways to cross a cut: one per piece that covers the character before it."""
        if cut in (0, len(text)):
            return [(cut, cut)]
        spans = self._covering(text, cut)
        return spans if self._by_merges else sorted({(end, end) for _, end in spans})

    @lru_cache(maxsize=_CACHED_CHUNKS)
    def transfer(self, text: str, start: int, end: int) -> list[list[float]]:
        """The matrix of the chunk `text[start:end]`, up to a constant that all paths share.

        All paths meet where no piece spans two characters. Between the first and the last such
        place they are the same, so usually only the chunk's edges need solving.
        """
        entries = self.states(text, start)
        exits = self.states(text, end)
        inside = range(
            max(state[1] for state in entries), min(state[0] for state in exits) + 1
        )
        first, last = (self._meeting_place(text, way) for way in (inside, inside[::-1]))
        encode = cache(self._raw.encode)

        def score(entry: State, leaving: State) -> float:
            ids = self._path(text, entry, leaving, encode)
            return (
                -math.inf
                if ids is None
                else sum(map(self._scores.__getitem__, ids), 0.0)
            )

        if first is None or last is None:
            return [[score(entry, leaving) for leaving in exits] for entry in entries]
        tails = [score(last, leaving) for leaving in exits]
        return [
            [head + tail for tail in tails]
            for head in (score(e, first) for e in entries)
        ]

    def backtrace(
        self, text: str, start: int, end: int, entry: int, leaving: int
    ) -> list[int]:
        """The ids of a chunk between two of its states, given by their positions in the matrix."""
        states = self.states(text, start)[entry], self.states(text, end)[leaving]
        return self._path(text, *states, self._raw.encode)

    def _path(
        self, text: str, entry: State, leaving: State, encode: Callable
    ) -> list[int] | None:
        """The ids after `entry`, through `leaving`; None if no path holds both."""
        ids = encode(text[entry[0] : leaving[1]])
        head, tail = (self._own_ids(text[begin:end]) for begin, end in (entry, leaving))
        holds_both = ids[: len(head)] == head and ids[len(ids) - len(tail) :] == tail
        return ids[len(head) :] if holds_both else None

    def _own_ids(self, piece: str) -> list[int]:
        return (
            [self._pieces[piece]] if piece in self._pieces else self._raw.encode(piece)
        )

    def _covering(self, text: str, cut: int) -> list[State]:
        return [
            (begin, end)
            for begin in range(max(cut - self.longest_piece, 0), cut)
            for end in range(cut, min(begin + self.longest_piece, len(text)) + 1)
            if end - begin == 1 or text[begin:end] in self._pieces
        ]

    def _meeting_place(self, text: str, places: Sequence[int]) -> State | None:
        for place in places[:_EDGE_CHARS]:
            if all(end == place for _, end in self._covering(text, place)):
                return place, place
        return None


class _WordCache(dict):
    """The ids of recently seen short words."""

    def __init__(self, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._encode(word)).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= _CACHED_WORD_CHARS:
            self[word] = ids
        return ids


def _fields(message: bytes) -> dict[int, int | bytes]:
    """The last value of each field of a protocol buffer; the model's type has no accessor."""
    found, at = {}, 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while at < len(message):
        field, wire_type = divmod(number(), 8)
        if wire_type == 0:
            found[field] = number()
        else:
            size = number() if wire_type == 2 else 8 if wire_type == 1 else 4
            found[field], at = message[at : at + size], at + size
    return found
