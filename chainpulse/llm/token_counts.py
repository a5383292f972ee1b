"""Token counts by a compiled finite-state transducer.

A byte-level BPE vocabulary is turned, state by state as texts need it, into one
deterministic transducer that reads the bytes of a word. Every transition carries the
number of tokens that it adds to the running total (it can be negative when a byte
fuses earlier tokens). Words end in the start state, so a word met before is a single
composed transition. No token is ever built.

Why finitely many states do: in a greedy-merge vocabulary a sequence of tokens is the
encoding of its text exactly if each pair of neighbours is the encoding of theirs. The
encoding of a word so far is therefore fixed by its last token, and what may still
change lies within the reach of the longest token. A state keeps the open positions in
that reach, with the token that ends there and its count relative to the current end.

Long texts are read in chunks. A chunk's map says what it does to any state that comes
in: up to its first certain word end it depends on that state, from there on it doesn't.
Maps are associative, so a text's maps are combined pairwise in a tree (a prefix scan),
and only the few characters around each seam are read again.
"""

from __future__ import annotations

import json
import re
from typing import NamedTuple

import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import shipped, text_function

CHUNK_CHARS = 1 << 16
#: States and words kept by one Python worker; beyond them the table is compiled anew.
MOST_STATES, MOST_WORDS = 250_000, 1_000_000
COUNTS = "n_bytes bigint, n_tokens bigint"

#: How byte-level vocabularies of this family cut a text into words.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A visible ASCII character before white space: a word ends between them, whatever stands around.
_SURE_END = re.compile(r"[!-~](?=[ \n\t\r])")
#: In a text whose white space is all of these four characters, words end before each run of it.
_SPACED = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
_RARE_SPACE = re.compile("[\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class State(dict):
    """A word so far. Transitions by byte: (next state, tokens added).

    ``open`` has, for each position from where a token may still grow, its place in the
    vocabulary's trie, the token that ends there, and the tokens up to there less those
    up to the word's end.
    """

    __slots__ = ("open",)


class Transducer:
    """States and transitions of one vocabulary, compiled when first needed."""

    NONE = -1

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(pairs)}
        self.made = {vocab[a + b]: (i, vocab[a], vocab[b]) for i, (a, b) in reversed([*enumerate(pairs)])}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        of_char = character_bytes()
        for token, number in vocab.items():
            if all(c in of_char for c in token):
                place = 0
                for c in token:
                    place = self.children.setdefault(place << 8 | of_char[c], len(self.children) + 1)
                self.token_at[place] = number
        self.inner = {edge >> 8 for edge in self.children}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self._state(((0, self.NONE, 0),))

    def _state(self, still_open: tuple) -> State:
        if (state := self.states.get(still_open)) is None:
            state = self.states[still_open] = State()
            state.open = still_open
        return state

    def fit(self, left: int, right: int) -> bool:
        """Whether ``left`` then ``right`` is how their text is encoded.

        Undoes the merges next to the border, latest first. The parts that then touch stood
        side by side until that merge, so an earlier merge of the two would have come first.
        """
        if left == self.NONE:
            return True
        until, whole = float("inf"), (-1, 0, 0)
        while self.rank.get((left, right), until) >= until:
            (made_left, _, end), (made_right, start, _) = self.made.get(left, whole), self.made.get(right, whole)
            if made_left > made_right:
                until, left = made_left, end
            elif made_right >= 0:  # of equal merges the left one comes first, so here an equal one would win too
                until, right = made_right + 0.5, start
            else:
                return True
        return False

    def _compile(self, state: State, byte: int) -> tuple[State, int]:
        grown, last, added = [], None, 0
        for place, before, tokens in state.open:
            if place := self.children.get(place << 8 | byte):
                if place in self.inner:
                    grown.append((place, before, tokens))
                if last is None and (token := self.token_at.get(place)) is not None and self.fit(before, token):
                    last, added = token, tokens + 1
        step = state[byte] = self._state((*[(place, before, tokens - added) for place, before, tokens in grown], (0, last, 0))), added
        return step

    def read(self, word: str) -> int:
        """Tokens of one word."""
        state, total = self.start, 0
        for byte in word.encode():
            state, tokens = state.get(byte) or self._compile(state, byte)
            total += tokens
        return total


class Words(dict):
    """Text between white space as one transition from start to start, composed when first met."""

    def __init__(self, read):
        self.read = read

    def __missing__(self, text: str) -> int:
        tokens = self[text] = sum(map(self.read, PATTERN.findall(text)))
        return tokens


class CharMap(NamedTuple):
    """What a chunk does: ``head`` and ``tail`` depend on their surroundings, ``tokens`` doesn't.

    A chunk without a certain word end is all head, and ``tail`` is None.
    """

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's library encodes them, without special tokens added."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS, most_states: int = MOST_STATES, most_words: int = MOST_WORDS):
        spec = json.loads(tokenizer_json)
        before = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec["model"]["type"] != "BPE":
            raise ValueError("the transducer needs a byte-level BPE tokenizer without normalizer and prefix space")
        added = [t["content"] for t in spec.get("added_tokens") or ()]
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.transducer = Transducer(spec["model"])
        self.words = Words(self.transducer.read)
        self.chunk_chars, self.most_states, self.most_words = chunk_chars, most_states, most_words

    def _run(self, text: str) -> int:
        """Tokens of a text that starts and ends at certain word ends."""
        if len(self.transducer.states) > self.most_states:
            self.transducer.clear()
        if len(self.words) > self.most_words:
            self.words.clear()
        return sum(map(self.transducer.read, PATTERN.findall(text))) if _RARE_SPACE.search(text) else sum(map(self.words.__getitem__, _SPACED.findall(text)))

    def chunk_map(self, chunk: str) -> CharMap:
        first = _SURE_END.search(chunk)
        if not first:
            return CharMap(chunk, 0, None)
        last, reach = first, 256
        while reach < 2 * len(chunk):  # the last certain end, looked for from the back
            if found := list(_SURE_END.finditer(chunk, max(0, len(chunk) - reach))):
                last = found[-1]
                break
            reach *= 4
        return CharMap(chunk[: first.end()], self._run(chunk[first.end() : last.end()]), chunk[last.end() :])

    def combine(self, left: CharMap, right: CharMap) -> CharMap:
        """The map of two chunks in a row."""
        if left.tail is None:
            return CharMap(left.head + right.head, right.tokens, right.tail)
        if right.tail is None:
            return CharMap(left.head, left.tokens, left.tail + right.head)
        return CharMap(left.head, left.tokens + self._run(left.tail + right.head) + right.tokens, right.tail)

    def _count_plain(self, text: str) -> int:
        size = self.chunk_chars
        if len(text) <= size:
            return self._run(text)
        maps = [self.chunk_map(text[i : i + size]) for i in range(0, len(text), size)]
        while len(maps) > 1:
            maps = [self.combine(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        whole = maps[0]
        return self._run(whole.head) + whole.tokens + (self._run(whole.tail) if whole.tail is not None else 0)

    def count(self, text: str) -> int:
        if self.added and self.added.search(text):
            return sum(map(self._count_plain, self.added.split(text))) + len(self.added.findall(text))
        return self._count_plain(text)


_counters: dict[tuple, TokenCounter] = {}


def _counter(tokenizer: Broadcast, chunk_chars: int) -> TokenCounter:
    """One transducer per Python worker, kept between tasks."""
    key = (hash(tokenizer.value), chunk_chars)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(tokenizer.value, chunk_chars)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_path: str, context: int = 1024, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` for every row of ``docs``.

    Counts equal the library's for the same file, added special tokens included where
    their strings stand in a text. A null text counts as an empty one: 0 tokens.
    Repeated rows stay repeated; other columns are ignored, whatever their names.
    """
    tokenizer = shipped(docs.sparkSession, tokenizer_path)

    def start():
        counter = _counter(tokenizer, chunk_chars)
        return lambda text: (len(text.encode()), counter.count(text))

    counted = docs.select(F.col(id_col), text_function(start, COUNTS)(text_col).alias("of"))
    return counted.select(id_col, "of.n_bytes", "of.n_tokens", (F.col("of.n_tokens") > context).alias("over_limit"))
