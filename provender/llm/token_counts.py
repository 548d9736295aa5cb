"""Token counts of texts by a byte-level BPE vocabulary compiled into finite-state transducers.

Two deterministic machines read a text.  The splitter cuts it into pieces (words, numbers,
runs of marks or blanks); the counter reads the bytes of a piece.  Each transition of the
counter carries the change in the number of tokens, so the sum along the way is the count.

The splitter runs on all chunks of a text at once: a chunk's effect is a map from every state
it may begin in to the state it ends in, and the maps are composed by a parallel prefix scan.
The counter has too many states for full maps; a piece longer than a chunk composes the
entries of its chunks' maps that it needs.  States of the counter are made when a text first
reaches them, and stay for later texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from provender.llm.words import slices

CHUNK = 64
MOST_STATES = 1 << 18  # of the counter, some 300 MB; a full machine starts afresh
FEW = 16  # tokens a node may lead to for a check of all of them
NEVER = 1 << 30

# What a character is to the splitter.  Some letters can end a contraction such as 'll.
LETTER, E, STMD, RV, L, NUMBER, BLANK, SPACE, MARK, APOSTROPHE, SPECIAL, INSIDE = range(12)
KINDS = 12
NEW, IN_LETTERS, IN_NUMBER, IN_MARKS, IN_BLANK, IN_SPACE, QUOTE, QUOTE_RV, QUOTE_L, IN_SPECIAL = range(10)
BEGINS = [IN_LETTERS] * 5 + [IN_NUMBER, IN_BLANK, IN_SPACE, IN_MARKS, QUOTE, IN_SPECIAL, IN_SPECIAL]
HERE, BEFORE = 1, 2  # a piece starts at this character, or did at the one before


def _split_step(state: int, kind: int) -> tuple[int, int]:
    """The splitter's next state, and where pieces start."""
    letter = kind <= L
    if kind == SPECIAL:
        return IN_SPECIAL, HERE | (BEFORE if state in (QUOTE_RV, QUOTE_L) else 0)
    if state == QUOTE and kind in (STMD, RV, L):
        return {STMD: NEW, RV: QUOTE_RV, L: QUOTE_L}[kind], 0
    if (state, kind) in ((QUOTE_RV, E), (QUOTE_L, L)):
        return NEW, 0
    if state in (QUOTE_RV, QUOTE_L):  # no contraction after all: the letter before began a word
        return (IN_LETTERS, BEFORE) if letter else (BEGINS[kind], HERE | BEFORE)
    if state in (IN_BLANK, IN_SPACE):
        if kind in (BLANK, SPACE):
            return BEGINS[kind], 0
        if state == IN_SPACE:
            return BEGINS[kind], HERE | BEFORE
        return IN_MARKS if kind == APOSTROPHE else BEGINS[kind], BEFORE  # a blank belongs to what follows
    goes_on = {IN_LETTERS: letter, IN_NUMBER: kind == NUMBER, IN_SPECIAL: kind == INSIDE,
               IN_MARKS: kind in (MARK, APOSTROPHE), QUOTE: kind in (MARK, APOSTROPHE)}
    if goes_on.get(state):
        return IN_MARKS if state == QUOTE else state, 0
    return BEGINS[kind], HERE


@cache
def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state (times the number of kinds) and output by state and kind.

    Kinds come twice: from ``KINDS`` on they belong to the first character of a text.
    """
    moves, starts = np.zeros((10, 2 * KINDS), np.uint16), np.zeros((10, 2 * KINDS), np.uint8)
    for state in range(10):
        for kind in range(KINDS):
            moves[state, kind], starts[state, kind] = _split_step(state, kind)
            moves[state, KINDS + kind] = BEGINS[kind]
            starts[state, KINDS + kind] = HERE | (BEFORE if state in (QUOTE_RV, QUOTE_L) else 0)
    return moves.ravel() * (2 * KINDS), starts.ravel()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Where pieces start in characters of these kinds."""
    moves, outputs = _splitter()
    size = len(kinds)
    kinds = np.pad(kinds, (0, -(size + 1) % CHUNK + 1), constant_values=KINDS + MARK).reshape(-1, CHUNK).T.copy()
    states = np.repeat(np.arange(10, dtype=np.uint16)[:, None] * np.uint16(2 * KINDS), kinds.shape[1], 1)
    for column in kinds:
        states = moves[states + column]
    maps, reach = (states // (2 * KINDS)).T.astype(np.intp), 1
    while reach < len(maps):  # after each round a map covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    state = np.concatenate([[NEW], maps[:-1, NEW]]).astype(np.uint16) * np.uint16(2 * KINDS)
    found = np.empty(kinds.shape, np.uint8)
    for place, column in enumerate(kinds):
        at = state + column
        found[place], state = outputs[at], moves[at]
    found = found.T.ravel()
    here = found[:size] & HERE > 0
    return np.flatnonzero(here | (found[1:size + 1] & BEFORE > 0))


class Counter:
    """The transducer that counts the tokens of a piece, from the merges of a vocabulary.

    Of the ways to end a text in a token exactly one is right: the one whose token fits the
    last token of what comes before it.  Two tokens fit if no merge joins them across their
    border while both are built.  A state therefore holds, for every place where a token may
    have begun, how far it has got, the last token before it and the tokens counted since.
    """

    def __init__(self, merges: np.ndarray):
        self.ranks = {pair: rank for rank, pair in enumerate(map(tuple, merges.tolist()))}
        self.edges, texts = ([], []), [bytes([i]) for i in range(256)]
        self.nodes, self.token, self.below = {}, [-1], [[]]
        for token in range(256 + len(merges)):
            # The tokens at either end of this one while it is built, each with the merge that ends it.
            for side in (0, 1):
                inner = self.edges[side][merges[token - 256, side]] if token >= 256 else []
                self.edges[side].append([(token, NEVER - 1), *((x, min(until, token - 256)) for x, until in inner)])
            if token >= 256:
                left, right = merges[token - 256].tolist()
                texts.append(texts[left] + texts[right])
                if not self.fits(left, right, token - 256):
                    continue  # other merges come first, so this token never appears
            node = 0
            for byte in texts[token]:
                if len(self.below[node]) <= FEW:
                    self.below[node].append(token)
                node = self.nodes.setdefault((node, byte), len(self.nodes) + 1)
                if node == len(self.token):
                    self.token.append(-1)
                    self.below.append([])
            self.token[node] = token
        self.restart()

    def restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers, self.open = [start], {start: 0}, {}
        # Rows are bytes, so bytes that no text holds take no memory.  No transition leads to state 0.
        self.moves, self.changes = np.zeros((256, 1 << 14), np.int32), np.zeros((256, 1 << 14), np.int8)

    def fits(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether two tokens stay apart, up to the merge ``before``."""
        ranks = self.ranks
        for x, a in self.edges[1][left]:
            for y, b in self.edges[0][right]:
                rank = ranks.get((x, y), NEVER)
                if rank <= b and rank < a and rank < before:  # equal merges apply from left to right
                    return False
        return True

    def outlook(self, node: int, last: int) -> int | None:
        """What must be remembered of the token before an unfinished one: -1 if all that it can become fit it, None if none do."""
        tokens = self.below[node]
        if last < 0 or len(tokens) > FEW:
            return last if tokens else None
        key = node, last
        if key not in self.open:
            fit = {self.fits(last, token) for token in tokens}
            self.open[key] = last if len(fit) > 1 else -1 if fit == {True} else None
        return self.open[key]

    def add(self, state: int, byte: int) -> None:
        """Make the transition from a state on a byte."""
        begun = []
        for node, last, since in self.states[state]:
            after = self.nodes.get((node, byte))
            if after is None:
                continue
            token = self.token[after]
            if token >= 0 and (last < 0 or self.fits(last, token)):
                final, change = token, 1 - since
            last = self.outlook(after, last)
            if last is not None:
                begun.append((after, last, since))
        key = (*((node, last, since + change) for node, last, since in begun), (0, final, 0))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            if number == self.moves.shape[1]:
                used, small = self.moves.any(1), (self.moves, self.changes)
                self.moves, self.changes = np.zeros((256, 2 * number), np.int32), np.zeros((256, 2 * number), np.int8)
                self.moves[used, :number], self.changes[used, :number] = (x[used] for x in small)
        self.moves[byte, state], self.changes[byte, state] = number, change

    def run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End states and counts of many stretches, read side by side."""
        sizes = ends - starts
        order = np.argsort(-sizes.astype(np.int32), kind="stable")
        starts, state, total = starts[order], states[order].astype(np.int32), np.zeros(len(order), np.int64)
        open_ = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
        for step, count in enumerate(open_):
            byte, own = data[starts[:count] + step], state[:count]
            following = self.moves[byte, own]
            missing = following == 0
            if missing.any():
                for key in np.unique(own[missing].astype(np.int64) << 8 | byte[missing]).tolist():
                    self.add(key >> 8, key & 255)
                following = self.moves[byte, own]
            total[:count] += self.changes[byte, own]
            state[:count] = following
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], total[back]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece."""
        if len(self.states) > MOST_STATES:
            self.restart()
        state, total = self.run(data, starts, np.minimum(ends, starts + CHUNK), np.zeros(len(starts), np.int32))
        for piece in np.flatnonzero(ends - starts > CHUNK):
            total[piece] += self._rest(data, int(starts[piece]), int(ends[piece]), int(state[piece]))
        return total

    def _rest(self, data: np.ndarray, start: int, end: int, state: int) -> int:
        """Tokens that a long piece gains after its first chunk, which ends in ``state``."""
        at = np.arange(start + CHUNK, end, CHUNK)
        stop = np.minimum(at + CHUNK, end)
        # A chunk mostly begins in the state that the chunk before leads to from anywhere.
        guess, _ = self.run(data, at - CHUNK, at, np.zeros(len(at), np.int32))
        after, gained = self.run(data, at, stop, guess)
        entries = {}
        total = 0
        for i in range(len(at)):
            if state == guess[i]:
                state, gain = int(after[i]), int(gained[i])
            else:
                key = state, data[at[i]:stop[i]].tobytes()
                if key not in entries:
                    one = self.run(data, at[i:i + 1], stop[i:i + 1], np.array([state]))
                    entries[key] = int(one[0][0]), int(one[1][0])
                state, gain = entries[key]
            total += gain
        return total


@cache
def _counter(merges: bytes) -> Counter:
    return Counter(np.frombuffer(merges, np.int32).reshape(-1, 2))


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [i for i in range(256) if i not in plain]
    return {chr(i): i for i in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


def character_kinds() -> np.ndarray:
    """The kind of every code point, read off the tokenizer library's own splitter."""
    from tokenizers import pre_tokenizers

    splitter = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)

    def cuts(text: str) -> np.ndarray:
        return np.array([span[0] for _, span in splitter.pre_tokenize_str(text)])

    # Neighbours of one kind make one piece, so only the first character of each is looked at.
    codes = np.array([c for c in range(0x21, 0x110000) if not 0xD800 <= c < 0xE000])
    first = cuts("".join(map(chr, codes)))
    # A letter joins the letter before it, a number the number, a mark the mark.
    probe = "".join(f"a{c}1{c}!{c}\n" for c in map(chr, codes[first]))
    cut = np.isin(np.arange(len(probe)), cuts(probe)).reshape(-1, 7)
    kinds = np.select([~cut[:, 1], ~cut[:, 3], ~cut[:, 5]], [LETTER, NUMBER, MARK], SPACE)
    out = np.full(0x110000, SPACE, np.uint8)
    out[:0x21][np.isin(np.arange(0x21), [9, 10, 11, 12, 13, 32], invert=True)] = MARK
    out[codes] = np.repeat(kinds, np.diff(first, append=len(codes)))
    for letters, kind in {"e": E, "stmd": STMD, "rv": RV, "l": L, " ": BLANK, "'": APOSTROPHE}.items():
        out[[ord(x) for x in letters]] = kind
    return out


def read_vocabulary(path: str) -> tuple[bytes, list[str]]:
    """Merges (pairs of numbers; bytes come first, then merged tokens) and special strings of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    split, model = told["pre_tokenizer"] or {}, told["model"]
    if (model["type"], split.get("type"), split.get("add_prefix_space"), told["normalizer"]) != ("BPE", "ByteLevel", False, None) \
            or any(t[flag] for t in told["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    numbers, merges = byte_letters(), []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges.append((numbers[left], numbers[right]))
        numbers[left + right] = 255 + len(merges)
    return np.array(merges, np.int32).tobytes(), [t["content"] for t in told["added_tokens"]]


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and where each begins."""
    at = np.flatnonzero(data & 0xC0 != 0x80)
    codes = data[at].astype(np.uint32)
    wide = np.flatnonzero(codes >= 0x80)
    first, data = codes[wide], np.pad(data, (0, 3))
    more = [data[at[wide] + i].astype(np.uint32) & 63 for i in (1, 2, 3)]
    codes[wide] = np.select(
        [first < 0xE0, first < 0xF0],
        [(first & 31) << 6 | more[0], (first & 15) << 12 | more[0] << 6 | more[1]],
        (first & 7) << 18 | more[0] << 12 | more[1] << 6 | more[2])
    return codes, at


def count_tokens(column: pa.Array, counter: Counter, kinds: np.ndarray, special: re.Pattern | None) -> np.ndarray:
    """Tokens of every text of a column."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    texts = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[texts[0]: texts[-1]]
    texts = texts - texts[0]
    if not len(data):
        return np.zeros(len(column), np.int64)
    codes, at = code_points(data)
    kind = kinds[codes]
    wholes = []
    for found in special.finditer(data.tobytes()) if special else ():
        if np.searchsorted(texts, found.start(), "right") == np.searchsorted(texts, found.end(), "left"):
            first, last = np.searchsorted(at, found.span())
            kind[first + 1:last], kind[first] = INSIDE, SPECIAL
            wholes.append(found.start())
    kind[np.searchsorted(at, texts[:-1][np.diff(texts) > 0])] += KINDS
    starts = at[piece_starts(kind)]
    total = counter.count(data, starts, np.append(starts[1:], len(data)))
    total[np.searchsorted(starts, wholes)] = 1
    return np.diff(np.concatenate([[0], np.cumsum(total)])[np.searchsorted(starts, texts)])


def add_token_counts(docs: DataFrame, path: str | None = None, out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each ``text``.

    ``path`` names a byte-level BPE vocabulary file, by default ``byte_bpe_50k.json`` in the
    folder ``$TOKENIZER_DIR``.  Special strings inside a text count as one token; none are
    added.  A NULL or empty text has 0 tokens.  Every row stays, repeated ones too; a column
    named ``out`` is replaced.
    """
    merges, names = read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    special = re.compile(b"|".join(re.escape(x.encode()) for x in sorted(names, key=len, reverse=True))) if names else None
    tables = docs.sparkSession.sparkContext.broadcast((merges, character_kinds()))
    rows = docs.drop(out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, kinds = tables.value
        for batch in batches:
            for part in slices(batch):
                yield part.append_column(out, pa.array(count_tokens(part.column("text"), _counter(merges), kinds, special)))

    return rows.mapInArrow(count, StructType([*rows.schema, StructField(out, LongType())]))
