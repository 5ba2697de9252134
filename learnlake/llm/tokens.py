"""Token ids of texts, cut into pieces that fit a model's context."""

from __future__ import annotations

from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.common import column, with_python

ID_BYTES = 4
# Words as written, and words without case and final punctuation, that each Python worker
# remembers. The first ones that it meets stay, as these are the frequent ones.
CACHED_WORDS = 100_000
CACHED_STEMS = 300_000

# Byte-level tokenizers write each byte as a visible character: printable Latin-1 ones stand
# for themselves, the others for the characters from U+0100 on, in order.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_ENCODERS: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    It serves byte-level tokenizers that drop white space and letter case before
    merging, and that keep punctuation apart from letters and digits; no token then
    spans two words, and a word's ids don't depend on the full stop or comma behind
    it. Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model.tokenize
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def ids(self, part: str) -> bytes:
        """Ids of a word or of a part that the tokenizer keeps apart, remembered."""
        encoded = self.stems.get(part)
        if encoded is None:
            if part.isalpha() and part.islower() and is_normalized("NFC", part):
                # Nothing is left to normalise or split, so only the merges are needed.
                found = [token.id for token in self.merges(part.encode("utf-8").decode("latin-1").translate(BYTE_SIGNS))]
            else:
                found = self.tokenizer.encode(part, add_special_tokens=False).ids
            encoded = np.array(found, dtype="<u4").tobytes()
            if len(self.stems) < CACHED_STEMS:
                self.stems[part] = encoded
        return encoded

    def learn(self, word: bytes) -> bytes:
        """Ids of a word that isn't remembered as it is written."""
        part = word.decode("utf-8")
        stem = part.rstrip(".,")
        # A dotted capital I becomes two characters, the second of which may join the signs behind it.
        if stem and stem[-1].isalnum() and "\u0130" not in stem:
            tail = part[len(stem):]
            # A capital sigma is lower-cased by its place in the word; leave that to the tokenizer.
            encoded = self.ids(stem.lower() if stem.isalpha() and "\u03a3" not in stem else stem)
            encoded += self.ids(tail) if tail else b""
        else:
            encoded = self.ids(part)
        if len(self.known) < CACHED_WORDS:
            self.known[word] = encoded
        return encoded

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        known, learn = self.known.get, self.learn
        return b"".join([known(word) or learn(word) for word in text.encode("utf-8").split()])


def encoder(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length`` and ``ids`` (bytes, 4 per id).

    Each document's ids end with ``end_id``; only documents longer than
    ``capacity`` are cut, every ``capacity`` ids. A null or empty text is its end id
    alone. The tokenizer file is read once here and sent to the workers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end, step = end_id.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES

    @F.pandas_udf("array<binary>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(definition.value).encode
        for texts in batches:
            ids = (encode(text or "") + end for text in texts)
            yield pd.Series([[i[at:at + step] for at in range(0, len(i), step)] for i in ids])

    pieces = with_python(docs).select(column(id_column).alias("id"), F.posexplode(cut(column(text_column))).alias("piece", "ids"))
    return pieces.select(F.col("id").alias(id_column), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                         (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"), "ids")
