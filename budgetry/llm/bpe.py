"""Byte-pair encoding and decoding of whole texts, with shared word prefixes encoded once.

The words that a batch of texts needs are put in a trie, which is walked
depth first.  A prefix's encoding is fully described by its last token:
the rest is the encoding of the shorter prefix before that token.  So each
trie node keeps one token, found from the states of its ancestors, and all
words below a node reuse it.  The walk goes over the sorted words with a
stack, which visits the trie's nodes in depth-first order without building
them as objects.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from budgetry.llm.texts import kept_in_worker, slices, with_text_columns

WORD_END = "</w>"
#: Characters on which Python's lower() and the split pattern agree with the tokenizer's own text steps.
PLAIN = re.compile(r"[\t\n\r\x20-\x7e\xa1-įı-ſ]*")
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Encoded words that a worker keeps between batches; when full, it starts anew.
KEPT_WORDS = 1_500_000

Piece = tuple[str, int]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PrefixTrieEncoder:
    """Encodes words by one depth-first walk over the trie of their prefixes.

    ``definition`` is the JSON text of a tokenizer whose model is BPE over
    byte characters with a word-end mark.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.ids)
        self.edges: dict[str, tuple[list[Piece], list[Piece]]] = {}
        self.after: dict[str, dict[str, bool]] = {t: {} for t in self.ids}  # by token: which ones it may follow
        self.bytes = byte_characters()
        self.words: dict[str, bytes] = {}
        self.library = Tokenizer.from_str(definition)
        self.cut = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")

    def pieces(self, token: str) -> tuple[list[Piece], list[Piece]]:
        """The pieces at a token's left edge and at its right edge while plain merging builds it, largest first.

        A piece is (string, rank of the merge that uses it up); the token itself is never used up.  A token
        that merging its characters does not give has no pieces.
        """
        body = token.removesuffix(WORD_END)
        symbols = [*body[:-1], body[-1:] + token[len(body):]]
        last = len(self.ranks)
        left, right = [], []
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, last), i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False)))
            if rank == last:
                return [], []
            if at == 0:
                left.append((symbols[0], rank))
            if at == len(symbols) - 2:
                right.append((symbols[-1], rank))
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return [(token, last), *left[::-1]], [(token, last), *right[::-1]]

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` may stand after ``left`` ('' at the start): merging both together changes nothing.

        It would if some piece at the right edge of ``left`` met one at the left edge of ``right`` that it
        merges with before either is used up; of equal ranks, the pair further left merges first.
        """
        for token in (left, right):
            if token not in self.edges:
                self.edges[token] = self.pieces(token) if token else ([], [])
        starts = self.edges[right][0]
        fits = bool(starts) and (not left or bool(self.edges[left][1])) and not any(
            self.ranks.get((a, b), until) < until and self.ranks[a, b] <= later
            for a, until in self.edges[left][1] for b, later in starts)
        self.after[right][left] = fits
        return fits

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids (packed as little-endian unsigned 32-bit numbers) of words given in byte characters."""
        found: dict[str, bytes] = {}
        states, starts = [""], [0]  # [k]: last token of the current word's first k characters, and where it starts
        previous = ""
        ids, after, longest = self.ids, self.after, self.longest
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(previous), size - 1, len(states) - 1)
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del states[shared + 1:], starts[shared + 1:]
            for end in range(shared + 1, size + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = word[start:end] if end < size else word[start:] + WORD_END
                    fits = after.get(token)
                    if fits is not None:
                        known = fits.get(states[start])
                        if known or known is None and self.follows(states[start], token):
                            break
                else:
                    token, start = "", 0
                states.append(token)
                starts.append(start)
            path, at = [], size
            while at:
                path.append(ids[states[at]])
                at = starts[at]
            states.pop()
            starts.pop()
            found[word] = pack(f"<{len(path)}I", *path[::-1])
            previous = word
        return found

    def in_bytes(self, word: str) -> str:
        """A word from ``split`` in byte characters."""
        return word[1:] if word[0] == "\0" else "".join([self.bytes[b] for b in word.encode()])

    def split(self, text: str) -> list[str]:
        """A text without special tokens in parts that are encoded on their own.

        Plain texts are cut at blanks only, which no token crosses; others into the tokenizer's own words,
        given in byte characters after a mark.
        """
        if PLAIN.fullmatch(text):
            return text.lower().split()
        clean = self.library.normalizer.normalize_str(text)
        return ["\0" + w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(clean)]

    def learn(self, parts: set[str]) -> None:
        """Encode parts that have not been met and keep them."""
        words = {p: [p] if p[0] == "\0" else SPLIT.findall(p) for p in parts if p[0] != "\1"}
        new = set().union(*words.values()).difference(self.words)
        named = {w: w if w.isascii() and w[0] > "\1" else self.in_bytes(w) for w in new}
        codes = self.encode_words(set(named.values()))
        self.words |= {w: codes[name] for w, name in named.items()}
        self.words |= {p: b"".join([self.words[w] for w in ws]) for p, ws in words.items() if len(ws) > 1}
        self.words |= {p: pack("<I", self.special[p[1:]]) for p in parts if p[0] == "\1"}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        parts: list[list[str]] = []
        for text in texts:
            if "<" in text and self.cut.search(text):
                own, at = [], 0
                for m in self.cut.finditer(text):
                    own += [*self.split(text[at:m.start()]), "\1" + m[0]]
                    at = m.end()
                parts.append(own + self.split(text[at:]))
            else:
                parts.append(self.split(text))
        if len(self.words) > KEPT_WORDS:
            self.words = {}
        if new := set().union(*parts).difference(self.words):
            self.learn(new)
        return [b"".join(map(self.words.__getitem__, own)) for own in parts]


def encoder(definition: str) -> PrefixTrieEncoder:
    """One encoder per worker process; it keeps its words from task to task, until another operator's tasks come."""
    known = kept_in_worker.get(__name__)
    if known is None or known[0] != definition:
        known = kept_in_worker[__name__] = (definition, PrefixTrieEncoder(definition))
    return known[1]


def read_definition(tokenizer_path: str) -> str:
    """The tokenizer's JSON text, read once where the job is built and sent to the tasks with it."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def decode(codes: np.ndarray, tokens: dict[int, str]) -> str:
    """The strings of token ids joined by spaces, as a tokenizer without a decoder step returns them."""
    return " ".join([tokens[i] for i in codes.tolist() if i in tokens])


def encode_documents(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int): the whole text as the tokenizer encodes it, without added tokens.

    Special tokens' strings in a text become their ids.  Null and empty
    texts give an empty array; an existing ``token_ids`` column is replaced.
    With ``decoded``, a column of that name has the text decoded from the
    ids again (see ``decode_documents``), made in the same pass.
    """
    definition = read_definition(tokenizer_path)
    fields = [T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]

    def compute():
        model = encoder(definition)

        def work(texts: list[str]) -> list[pa.Array]:
            codes = model.encode(texts)
            ends = np.cumsum([0, *(len(c) // 4 for c in codes)], dtype="int32")
            ids = np.frombuffer(b"".join(codes), dtype="<i4")
            columns = [pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))]
            if decoded:
                columns.append(pa.array([decode(np.frombuffer(c, dtype="<i4"), model.tokens) for c in codes], pa.string()))
            return columns

        return work

    return with_text_columns(docs, fields if decoded else fields[:1], compute)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the strings of ``token_ids`` joined by spaces, special tokens included.

    A null array gives an empty string, and ids outside the vocabulary are
    left out.
    """
    spec = json.loads(read_definition(tokenizer_path))
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    schema = T.StructType([*(f for f in encoded.schema if f.name != "decoded"), T.StructField("decoded", T.StringType())])
    kept = schema.names[:-1]

    def run(batches):
        for batch in slices(batches):
            column = batch.column(kept.index("token_ids"))
            texts = [decode(np.array(ids or [], dtype=np.int64), tokens) for ids in column.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*kept).mapInArrow(run, schema)
