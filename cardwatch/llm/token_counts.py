"""Exact token counts of texts and of all their prefixes, for byte-level BPE vocabularies.

The last token of a prefix's encoding is the one token that ends there and
that byte-pair merging would leave next to the last token of what is before
it. So a table over prefixes gives each one's count from a shorter one, and
truncation and budget questions need no further encoding. Text is cut into
pieces as the vocabulary's own library cuts it; tokens never span pieces, and
the table of a piece that occurs again is reused.
"""

from __future__ import annotations

import json
import re
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces, and token pairs, that a task remembers before it starts anew.
REMEMBERED = 600_000
_NEVER = 1 << 30
#: Cutting a text changes the tokens of no more pieces than these before the cut.
_SLACK = 4

# Letters, numbers and white space of the code points up to U+024F.
_L, _N, _S = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\\t-\\r \u0085 "
_PIECES = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_L}]+| ?[{_N}]+| ?[^{_S}{_L}{_N}]+|[{_S}]+(?![^{_S}])|[{_S}]+")
#: Other characters are classed by the tokenizer library.
_BEYOND = re.compile("[^\x00-ɏ‐-‧]")


def _byte_names() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PrefixCounter(dict):
    """Token counts by piece; a missing piece is counted when asked for.

    ``tables`` keeps the counts of every prefix of these pieces.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.ranks = {tuple(m): i for i, m in enumerate(pairs)}
        #: Every ending of a token, and whether it is a token itself.
        self.endings = {t[i:]: False for t in vocabulary for i in range(len(t))} | dict.fromkeys(vocabulary, True)
        self.names = str.maketrans({chr(b): c for b, c in _byte_names().items()})
        specials = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
        self.specials = re.compile("|".join(map(re.escape, specials))) if specials else None
        self.library = Tokenizer.from_str(definition).pre_tokenizer
        self.neighbours: dict[tuple[str, ...], bool] = {}
        self.tables: dict[str, array] = {}

    def _merges_to(self, tokens: tuple[str, ...]) -> bool:
        """Whether merging the single bytes of these tokens ends in just these tokens."""
        if len(self.neighbours) >= REMEMBERED:
            self.neighbours.clear()
        if tokens in self.ranks:
            self.neighbours[tokens] = False
            return False
        parts = list("".join(tokens))
        ranks = [self.ranks.get(p, _NEVER) for p in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) != _NEVER:
            i = ranks.index(rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = self.ranks.get((parts[i], parts[i + 1]), _NEVER)
            if i:
                ranks[i - 1] = self.ranks.get((parts[i - 1], parts[i]), _NEVER)
        known = self.neighbours[tokens] = tuple(parts) == tokens
        return known

    def by_byte(self, piece: str) -> list[int]:
        """The token count of every prefix of a piece, by its length in UTF-8 bytes."""
        s = piece.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.names)
        counts, last, endings, neighbours = [0], [""], self.endings, self.neighbours
        for end in range(1, len(s) + 1):
            for start in range(end - 1, -1, -1):
                token = s[start:end]
                whole = endings.get(token)
                if whole is None:
                    raise ValueError(f"no tokens of the vocabulary make up {piece!r}")
                if whole:
                    pair = (last[start], token) if start else (token,)
                    fits = neighbours.get(pair)
                    if self._merges_to(pair) if fits is None else fits:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        return counts

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.tables.clear()
        table = self.tables[piece] = array("i", self.by_byte(piece))
        n = self[piece] = table[-1]
        return n

    def table(self, piece: str) -> array:
        """The stored token count of every prefix of a piece, by its length in UTF-8 bytes."""
        self[piece]
        return self.tables[piece]

    def pieces(self, text: str) -> list[str]:
        """The pieces that tokens of ``text`` stay within."""
        if _BEYOND.search(text) is None:
            return _PIECES.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        """The number of tokens; a special token's string is one token."""
        parts = self.specials.split(text) if self.specials else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(p))) for p in parts)

    def by_character(self, text: str) -> list[int]:
        """The token count of every prefix of a text, by its length in characters, from 0."""
        counts, at = [0], 0
        for found in [*(self.specials.finditer(text) if self.specials else ()), None]:
            plain = text[at : found.start() if found else len(text)]
            base, done, before = counts[-1], 0, ""
            for piece in self.pieces(plain):
                by_byte = self.table(piece)
                size = 0
                for i, c in enumerate(piece, 1):
                    size += len(c.encode("utf-8", "surrogatepass"))
                    # Cut short, white space joins the piece before it, and an abbreviation after an apostrophe falls apart.
                    if before.isspace() and piece[:i].isspace() or piece[0] == "'" and i < len(piece):
                        counts.append(base + done - (self[before] if before.isspace() else 0) + sum(map(self.__getitem__, self.pieces((before if before.isspace() else "") + piece[:i]))))
                    else:
                        counts.append(base + done + by_byte[size])
                done += by_byte[-1]
                before = piece
            if found:
                start = counts[-1]
                near = "".join(self.pieces(plain)[-2:])
                cut = [sum(map(self.__getitem__, self.pieces(near + found.group()[:i]))) for i in range(len(found.group()))]
                counts += [start - cut[0] + n for n in cut[1:]] + [start + 1]
                at = found.end()
        return counts

    def parts(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces and special tokens that make up ``text``, and the token count of each."""
        if self.specials is None or self.specials.search(text) is None:
            pieces = self.pieces(text)
            return pieces, [*map(self.__getitem__, pieces)]
        found, tokens, at = [], [], 0
        for special in self.specials.finditer(text):
            pieces = self.pieces(text[at : special.start()])
            found += [*pieces, special.group()]
            tokens += [*map(self.__getitem__, pieces), 1]
            at = special.end()
        pieces = self.pieces(text[at:])
        return found + pieces, tokens + [*map(self.__getitem__, pieces)]

    def count_and_fit(self, text: str, budget: int) -> tuple[int, int]:
        """The number of tokens, and the characters of the longest prefix that has at most ``budget``.

        Whole pieces are skipped by their stored counts; prefixes are looked
        up one by one only around the piece that goes beyond the budget.
        """
        pieces, tokens = self.parts(text)
        counts = [*accumulate(tokens, initial=0)]
        if counts[-1] <= budget:
            return counts[-1], len(text)
        ends = [*accumulate(map(len, pieces), initial=0)]
        first = max(0, bisect_left(counts, budget) - _SLACK)
        last = min(len(ends) - 1, bisect_right(counts, budget + _SLACK))
        near = self.by_character(text[ends[first] : ends[last]])
        return counts[-1], ends[first] + max(i for i, n in enumerate(near) if counts[first] + n <= budget)


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _counted(batches: Iterator[pa.RecordBatch], definition, prefixes: bool, budget: int | None) -> Iterator[pa.RecordBatch]:
    counter = _counter(definition.value)
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        columns = [batch.column(0), pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64())]
        if prefixes:
            tables = [counter.by_character(t) for t in texts]
            columns += [pa.array([t[-1] for t in tables], pa.int64()), pa.array(tables, pa.list_(pa.int32()))]
        elif budget is None:
            columns.append(pa.array([counter.count(t) for t in texts], pa.int64()))
        names = ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"][: 3 + prefixes]
        if budget is not None:
            found = [counter.count_and_fit(t, budget) for t in texts]
            columns[2:3] = [pa.array([n for n, _ in found], pa.int64())]
            columns.append(pa.array([fits for _, fits in found], pa.int64()))
            names.append("n_fitting")
        yield pa.RecordBatch.from_arrays(columns, names)


def token_counts(docs: DataFrame, tokenizer_file: str, prefixes: bool = False, budget: int | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    With ``prefixes``, also ``prefix_tokens``: the count of every prefix, at
    the index of its length in characters. With a ``budget``, also
    ``n_fitting``: the characters of the longest prefix of at most so many
    tokens, where to truncate the text. ``tokenizer_file`` is a byte-level
    BPE definition in JSON; the driver reads it and sends it to the tasks. A
    NULL text counts as an empty one, with 0 tokens. Repeated rows are
    counted each, and an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = "doc_id long, n_bytes long, n_tokens long" + ", prefix_tokens array<int>" * prefixes + ", n_fitting long" * (budget is not None)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_counted, definition=definition, prefixes=prefixes, budget=budget), schema)


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""
    places = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i))
    return F.array_max(places)
