"""Byte-level BPE vocabularies and the splitting of text before merging."""

from __future__ import annotations

import base64
import hashlib
import json
from dataclasses import dataclass, field

import regex
from pyspark.sql import SparkSession

# What one match becomes is merged on its own: contractions, words, numbers,
# other symbols, and white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

SPLITTER = regex.compile(SPLIT_PATTERN)
CHUNK_START = regex.compile(r" (?=\S)")


@dataclass(frozen=True)
class Vocabulary:
    """Token ids by their bytes (a lower id merges first), and ids of special strings.

    Vocabularies of one ``digest`` are equal, so that a Python worker can keep
    what it has computed with one from task to task.
    """

    digest: str
    ranks: dict[bytes, int] = field(compare=False, repr=False)
    special: dict[str, int] = field(compare=False, default_factory=dict)


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in JSON vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from code
    point 256 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Reads a ``.tiktoken`` rank file or a byte-level BPE ``.json`` file.

    Special strings come only from the JSON file.  The file is a few MB, of a
    size that no input changes; paths without a scheme are read locally, where
    the session runs, and others through Spark.
    """
    if "://" in path:
        content = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    else:
        with open(path, "rb") as file:
            content = file.read()
    digest = hashlib.sha256(content).hexdigest()
    if path.endswith(".json"):
        model = json.loads(content)
        if model["model"]["type"] != "BPE" or model["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} isn't a byte-level BPE vocabulary")
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        letters = _printable_bytes()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items()
                 if token not in special}
        return Vocabulary(digest, ranks, special)
    lines = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary(digest, {base64.b64decode(token): int(rank) for token, rank in lines})


def ordinary_parts(vocabulary: Vocabulary, text: str) -> tuple[list[str], list[int]]:
    """The parts of a text between special strings, and the ids of those strings (one fewer)."""
    if not any(s in text for s in vocabulary.special):
        return [text], []
    longest_first = sorted(vocabulary.special, key=len, reverse=True)
    parts = regex.split("(" + "|".join(map(regex.escape, longest_first)) + ")", text)
    return parts[::2], [vocabulary.special[s] for s in parts[1::2]]


class Memory:
    """Room in bytes that several tables of results share; all are emptied when it is used up."""

    def __init__(self, limit: int = 64 << 20):
        self.limit = self.left = limit
        self.tables: list[dict] = []

    def table(self, table: dict | None = None) -> dict:
        self.tables.append({} if table is None else table)
        return self.tables[-1]

    def take(self, size: int) -> None:
        """Counts an entry of about ``size`` bytes that is going to be kept."""
        self.left -= size
        if self.left < 0:
            for table in self.tables:
                table.clear()
            self.left = self.limit - size


class ChunkTable(dict):
    """Values of text chunks, computed once each and kept while there is room in ``memory``.

    A chunk starts at a space that a character other than white space follows.
    The split pattern always starts a match there and none reaches across, so
    chunks are tokenised on their own.  Keys lack that space; a key that is
    empty or starts with white space starts no chunk, and its value is None.
    """

    LONGEST = 64
    ENTRY_BYTES = 260

    def __init__(self, value, memory: Memory | None = None):
        super().__init__()
        self.value = value
        self.memory = memory or Memory(128 << 20)
        self.memory.table(self)

    def __missing__(self, key: str):
        starts = key and not key[0].isspace() or CHUNK_START.match(" " + key)
        found = self.value(" " + key) if starts else None
        if len(key) <= self.LONGEST:
            self.memory.take(self.ENTRY_BYTES)
            self[key] = found
        return found

    def of(self, text: str) -> list:
        """The values of all chunks of a text, in order."""
        first, *rest = text.split(" ")
        values = list(map(self.__getitem__, rest))
        if None in values:
            first, *rest = CHUNK_START.split(text)
            values = [self.value(" " + x) for x in rest]
        return [self.value(first), *values]
