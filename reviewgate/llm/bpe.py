"""Byte-pair encoding by backtracking over longest token matches, and decoding.

The usual encoder merges the best-ranked neighbours again and again. Here a
word is read from left to right instead: an Aho-Corasick automaton over the
vocabulary gives the longest token at each place, and a token may follow
another only if encoding their joined text gives those two tokens again. If
it may not, the next shorter token is tried, and then the token before. Each
place is left at most once for good, so the work grows with the length of
the word, and the result is the one that merging gives.

The tokenizer file is that of a word-level BPE vocabulary: text is brought to
composed form and lower case and cut into words, numbers and runs of signs;
the last character of each piece carries the word-end suffix. Strings of the
special tokens in a text become those tokens. Which characters are letters
follows the installed ``regex`` module; for characters that Unicode assigned
only lately, other tokenizers can differ. Decoding joins the token
strings with spaces through a table of offsets into one byte array.

Null and empty texts have no tokens and decode to the empty text. Rows are
kept as they come, repeated ones too; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewgate.llm.tables import read

TOKENIZER_FILE = "word_bpe_49k.json"
#: Encoded pieces of text that each Python worker remembers, and the longest such piece.
REMEMBERED, REMEMBERED_CHARS = 400_000, 40
#: Added to the code of a piece's last character, which is a symbol of its own.
_LAST = 0x10000
_CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    visible Latin-1 characters for themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


class Vocabulary(dict):
    """A BPE vocabulary; as a dict, the token ids of text without white space, as bytes."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")

        def symbols(token: str) -> str:
            return token[:-len(suffix) - 1] + chr(ord(token[-len(suffix) - 1]) + _LAST) if token.endswith(suffix) else token

        self.automaton = ahocorasick.Automaton()
        self.lengths = {}
        for token, number in ids.items():
            self.automaton.add_word(symbols(token), number)
            self.lengths[number] = len(symbols(token))
        self.automaton.make_automaton()
        by_symbols = {symbols(token): number for token, number in ids.items()}
        #: The longest shorter token with which each token begins.
        self.shorter = {number: next((by_symbols[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in by_symbols), None)
                        for text, number in by_symbols.items()}
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        #: The pair that makes each merged token; its rank, as merges are applied in the order of ids.
        self.halves = {ids[a + b]: (ids[a], ids[b]) for a, b in pairs}
        self.merged = {pair: number for number, pair in self.halves.items()}
        if list(self.halves) != sorted(self.halves):
            raise ValueError(f"{path}: token ids don't follow the order of merges")
        self.may_follow = lru_cache(maxsize=1 << 18)(self._may_follow)
        self.characters = {b: c for b, c in enumerate(byte_characters())}
        strings = {**{n: t for t, n in ids.items()}, **{n: t for t, n in self.special.items()}}
        encoded = [(strings.get(n, "") + " ").encode() for n in range(max(strings) + 1)]
        self.text = np.frombuffer(b"".join(encoded), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(x) for x in encoded])))

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether the joined text of two tokens encodes as these two.

        It doesn't if, while both are being built from their halves, the last
        part of the left and the first part of the right one would be merged
        before one of them goes into its whole.
        """
        left_until = right_until = float("inf")  # the merge that uses up this part
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < left_until and joined <= right_until:
                return False
            # Undo the later merge of the two: the parts that were neighbours before it.
            if left in self.halves and (left >= right or right not in self.halves):
                left_until, left = left, self.halves[left][1]
            elif right in self.halves:
                right_until, right = right, self.halves[right][0]
            else:
                return True

    def _longest(self, text: str, at: int) -> int:
        return next(self.automaton.iter_long(text, at))[1]

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one word, number or run of signs."""
        characters = [self.characters[b] for b in piece.encode()]
        characters[-1] = chr(ord(characters[-1]) + _LAST)
        text = "".join(characters)
        tokens: list[int] = []
        dead: set[int] = set()
        at, token = 0, self._longest(text, 0)
        while True:
            end = at + self.lengths[token]
            if end not in dead and (not tokens or self.may_follow(tokens[-1], token)):
                tokens.append(token)
                if end == len(text):
                    return tokens
                at, token = end, self._longest(text, end)
                continue
            while (shorter := self.shorter[token]) is None:
                dead.add(at)
                token = tokens.pop()
                at -= self.lengths[token]
            token = shorter

    def __missing__(self, text: str) -> bytes:
        found = np.array([t for piece in self.pieces.findall(text) for t in self.encode_piece(piece)], "<u4").tobytes()
        if len(text) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = found
        return found

    def _encode_plain(self, text: str) -> bytes:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        parts = _SPACES.split(text) if _CONTROL_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, parts))

    def encode(self, text: str | None) -> np.ndarray:
        """The token ids of a text."""
        if not text:
            return np.zeros(0, "<u4")
        if "<|" not in text:
            return np.frombuffer(self._encode_plain(text), "<u4")
        parts = self.specials.split(text)
        return np.frombuffer(b"".join(np.array([self.special[p]], "<u4").tobytes() if k % 2 else self._encode_plain(p)
                                      for k, p in enumerate(parts)), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The token strings joined with spaces, in UTF-8."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids.astype(np.int64) + 1] - starts
        ends = np.cumsum(lengths)
        if not len(ends):
            return b""
        return self.text[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)][:-1].tobytes()


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_ids(text: Column | str, tokenizer: str | None = None) -> Column:
    """The token ids of each text, as an array."""
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([vocabulary(path).encode(t.as_py()).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    return encoded(text)


def decoded_text(ids: Column | str, tokenizer: str | None = None) -> Column:
    """The text of each array of token ids."""
    path = tokenizer_path(tokenizer)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([vocabulary(path).decode(np.array(x.as_py() or [], np.uint32)).decode() for x in lists], pa.string())

    return decoded(ids)


def token_digests(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """For each document, the number of its tokens and digests of the ids
    (little-endian unsigned 32-bit) and of the decoded text, to compare
    tokenizations of a corpus without storing them."""
    path = tokenizer_path(tokenizer)
    schema = (f"{id_column} {docs.schema[id_column].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, "
              "decoded_sha256 string")

    def digests(batches):
        words = vocabulary(path)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column(1):
                ids = words.encode(text.as_py())
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_digests.append(hashlib.sha256(words.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_column, text_column).mapInArrow(digests, schema)


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole document encoded and decoded."""
    return token_digests(read(spark, folder, "documents"))
