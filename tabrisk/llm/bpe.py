"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

The merge list of a tokenizer file is compiled once on the Spark driver and broadcast. It
describes an automaton whose arcs carry tokens. It starts as one state that loops on every
base symbol, and each merge (u, v) applies the same gadget, in the order of the list:

* the state behind u is copied, the copy loses its arc v, and u now leads to the copy;
* wherever u could be read, the new token uv can be read too, leading where v led.

What remains accepts exactly one segmentation of a word: the one that byte-pair encoding
gives. Encoding walks a word from left to right and keeps, for each prefix, the state its
only accepted segmentation ends in. Decoding emits the label of each arc.

Copied states share everything but the arc they lost, so they are not written out. The table
holds the step at which each token appeared and the arcs each merge removed; a transition is
looked up from those and remembered.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of newly met words that a task remembers; words that recur are remembered further on.
WORD_CACHE = 1_300_000
# Cached transitions per task; beyond these the cache starts afresh.
ARC_CACHE = 400_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {b: chr(b) for b in kept}
    for b in range(256):
        if b not in table:
            table[b] = chr(256 + len(table) - len(kept))
    return table


class TokenAutomaton:
    """The compiled merges of a word-end BPE tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in self.ids.items()} | {i: t for t, i in added.items()}
        size = max(self.labels) + 1
        self.first = [-1] * size  # left part of a merged token
        self.last = [-1] * size  # right part of a merged token
        self.born = [0] * size  # merge step that made the token; 0 for base symbols
        self.cut: dict[tuple[int, int], int] = {}  # (u, v) -> step that removed arc v behind u
        self.unread: set[int] = set()  # tokens that no word leads to
        self._arcs: dict[tuple[int, int], bool] = {}
        for step, merge in enumerate(model["merges"], start=1):
            u, v = merge if isinstance(merge, list) else merge.split(" ")
            self._gadget(self.ids[u], self.ids[v], self.ids[u + v], step)
        self.spelled = {t: i for t, i in self.ids.items() if i not in self.unread}
        # Every beginning of a token, with the token that is spelled so or -1.
        self.prefixes = {t[:k]: -1 for t in self.spelled for k in range(1, len(t))} | self.spelled
        splits = (p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = next(splits)["pattern"]["Regex"]
        self.specials = added
        self._prepare()

    def _gadget(self, u: int, v: int, merged: int, step: int) -> None:
        # Where v can no longer follow u, an earlier merge has used up its symbols.
        if u in self.unread or v in self.unread or not self.has_arc(u, v):
            self.unread.add(merged)
            return
        self._arcs.clear()
        self.first[merged], self.last[merged], self.born[merged] = u, v, step
        self.cut[u, v] = step

    def _prepare(self) -> None:
        self._arcs = {}
        self._words: dict[str, tuple[int, ...]] = {}  # words met lately
        self._earlier: dict[str, tuple[int, ...]] = {}  # words met before those
        self._letters = 0
        self._symbols = byte_symbols()
        self._split = regex.compile(self.pattern)
        self._special = (
            regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
            if self.specials
            else None
        )

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` can be read in the state that token `state` leads to.

        The state behind a merged token is the one its right part led to when the merge was
        made, so only arcs removed before that step count there. In the same way `token` is
        missing if its left part was missing when `token` was made.
        """
        known = self._arcs.get((state, token))
        if known is not None:
            return known
        open_arc = True
        w, until = state, len(self.first)
        while w >= 0 and open_arc:
            x, since = token, len(self.first)
            while x >= 0:
                step = self.cut.get((w, x))
                if step is not None and step < until and step <= since:
                    open_arc = False
                    break
                x, since = self.first[x], self.born[x]
            w, until = self.last[w], self.born[w]
        if len(self._arcs) >= ARC_CACHE:
            self._arcs.clear()
        self._arcs[state, token] = open_arc
        return open_arc

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one pre-split word, read off by transitions from left to right.

        At each position the longest token with an arc is taken. Each prefix has one accepted
        segmentation, so a position from which the word cannot be finished is never tried again.
        """
        plain = word.isascii() and word.isprintable()
        text = word if plain else "".join(map(self._symbols.__getitem__, word.encode("utf-8", "replace")))
        full, n, arcs = text + self.suffix, len(text), self._arcs
        path: list[int] = []
        ends: list[int] = []
        dead: set[int] = set()
        begin, limit = 0, n
        begins, spelled = self.prefixes.get, self.spelled.get
        while begin < n:
            found = []
            for end in range(begin + 1, min(limit, n - 1) + 1):
                token = begins(text[begin:end])
                if token is None:
                    break
                if token >= 0 and end not in dead:
                    found.append((end, token))
            if limit == n and (token := spelled(full[begin:])) is not None:
                found.append((n, token))
            while found:
                end, token = found.pop()
                if not path or arcs.get(arc := (path[-1], token)) or (arc not in arcs and self.has_arc(*arc)):
                    path.append(token)
                    ends.append(end)
                    begin, limit = end, n
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a base symbol")
                dead.add(begin)
                path.pop()
                limit = ends.pop() - 1
                begin = ends[-1] if ends else 0
        return path

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the special tokens' strings are read as those tokens."""
        out: list[int] = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.specials:
                out.append(self.specials[part])
                continue
            # Lower-casing looks at one character at a time: a final sigma stays an inner one.
            words = self._split.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            self._remember(words)
            out.extend(chain.from_iterable(map(self._words.__getitem__, words)))
        return out

    def _remember(self, words: list[str]) -> None:
        """Have the tokens of all these words at hand, encoding only those not met lately."""
        if self._letters >= WORD_CACHE:
            self._earlier, self._words, self._letters = self._words, {}, 0
        for word in set(words).difference(self._words):
            self._words[word] = self._earlier.get(word) or tuple(self.encode_word(word))
            self._letters += len(word)

    def decode(self, ids: list[int]) -> str:
        """The arc labels of the tokens, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids))


def load_automaton(path: str) -> TokenAutomaton:
    """Compile the tokenizer file at `path` (word-end BPE over bytes, JSON)."""
    with open(path, encoding="utf-8") as f:
        return TokenAutomaton(json.load(f))


def tokenize(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Encode every text and decode the result again: key, ids array<int>, decoded string.

    A null or empty text gives no ids and an empty decoded text. Repeated rows give repeated
    results, a null key stays null, other columns are not carried along. Texts of any length
    are encoded whole.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(load_automaton(tokenizer_path))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = automaton.value
        for whole in batches:
            for at in range(0, len(whole), 512):
                batch = whole.slice(at, 512)
                flat: list[int] = []
                offsets, decoded = [0], []
                for value in batch.column("text").to_pylist():
                    ids = table.encode(value or "")
                    flat.extend(ids)
                    offsets.append(len(flat))
                    decoded.append(table.decode(ids))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key"),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32())),
                        pa.array(decoded, pa.string()),
                    ],
                    ["key", "ids", "decoded"],
                )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: number of tokens and digests of the token ids and of the decoded text."""
    return tokenize(docs, tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
