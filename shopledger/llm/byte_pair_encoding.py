"""Token ids of whole texts, with words cut where no token can reach across.

If two neighbouring bytes occur side by side inside no token of the vocabulary,
every encoding has a token boundary between them. Words are cut at such places
and the fragments encoded on their own. Texts repeat their words, so a worker
keeps the encoding of recent words and fragments.

Ids turn back into the text that the tokenizer file gives for them.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from shopledger.sources.tables import table_path

#: Words, and fragments, that a worker remembers; longer ones than LONG characters are encoded each time.
REMEMBERED = 200_000
LONG = 60
#: White space as the tokenizer files define it.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class WordEncoder:
    """Encodes texts with a byte-level BPE vocabulary that marks word ends and drops white space.

    ``definition`` is the content of a ``tokenizers`` JSON file. Its normaliser,
    word splitting and merges are used as they are.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        self._tokenizer = Tokenizer.from_str(definition)
        suffix = model.get("end_of_word_suffix")
        if not suffix or self._tokenizer.decoder is not None or len(self._tokenizer.encode("a \n b", add_special_tokens=False)) != 2:
            raise ValueError("the vocabulary has to mark word ends and drop white space")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._last = BPE(model["vocab"], merges, end_of_word_suffix=suffix)
        self._inner = BPE(model["vocab"], merges)
        bare = (token.removesuffix(suffix) for token in model["vocab"])
        self._joined = {token[i : i + 2] for token in bare for i in range(len(token) - 1)}
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")" if added else "(?!)")
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def fragments(self, piece: str) -> list[str]:
        """``piece``, one character for each byte, cut between bytes that no token joins."""
        cuts = [i for i in range(1, len(piece)) if piece[i - 1 : i + 1] not in self._joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def _piece(self, piece: str) -> bytes:
        known = self._pieces.get(piece)
        if known is None:
            *inner, last = self.fragments(piece)
            tokens = [t for part in inner for t in self._inner.tokenize(part)] + self._last.tokenize(last)
            known = b"".join(t.id.to_bytes(4, "little") for t in tokens)
            if len(piece) <= LONG:
                if len(self._pieces) >= REMEMBERED:
                    self._pieces.clear()
                self._pieces[piece] = known
        return known

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encodings of words without white space; those without special tokens are split together."""
        plain = [w for w in words if not self._special.search(w)]
        pieces: dict[int, list[bytes]] = {}
        if plain:
            normal = self._tokenizer.normalizer.normalize_str(" ".join(plain))
            ends, at = [], -1
            for word in normal.split(" "):
                at += len(word) + 1
                ends.append(at)
            k = 0
            for piece, (start, _) in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                while start >= ends[k]:
                    k += 1
                pieces.setdefault(k, []).append(self._piece(piece))
        k = 0
        for word in words:
            if self._special.search(word):
                found = []
                for part in self._special.split(word):
                    if self._special.fullmatch(part):
                        found.append(self._tokenizer.token_to_id(part).to_bytes(4, "little"))
                    elif part:
                        found += self._encode_words([part])
            else:
                found = pieces.get(k, [])
                k += 1
            yield b"".join(found)

    def encode(self, text: str) -> bytes:
        """The ids, as little-endian unsigned 32-bit integers."""
        words = [w for w in _WHITE_SPACE.split(text) if w]
        known = self._words
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(dict.fromkeys(words))
            known.update(zip(new, self._encode_words(new)))
        ids = b"".join([known[w] for w in words])
        for word in new:
            if len(word) > LONG:
                del known[word]
        return ids


_encoders: dict[str, WordEncoder] = {}


def _encoder(definition: str) -> WordEncoder:
    """One encoder for each worker, which keeps what it remembers from task to task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def _encode(definition: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids = [encoder.encode(text.as_py() or "") for text in part.column("text")]
                counts = pa.array([len(i) // 4 for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return run


@lru_cache(maxsize=1)
def _tokens(definition: str) -> pa.Array:
    """The token of every id; NULL where the vocabulary has none."""
    by_id = {number: token for token, number in Tokenizer.from_str(definition).get_vocab().items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())


def decode_ids(definition: str) -> Callable[[Column | str], Column]:
    """A function from a column of ids, as ``encode_documents`` gives them, to the column of their text.

    ``definition`` is the content of the tokenizer file that the ids are from. The
    text is what that file gives for them: tokens as the vocabulary writes them,
    with spaces between. NULL stays NULL; an id without a token raises an error.
    """

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        rows = ids.to_pylist()
        tokens = _tokens(definition).take(pa.array(np.frombuffer(b"".join(row or b"" for row in rows), "<u4")))
        if tokens.null_count:
            raise ValueError("the vocabulary has no token for some of the ids")
        ends = np.cumsum([0, *(len(row or b"") // 4 for row in rows)])
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " ")
        return pc.if_else(ids.is_null(), None, texts)

    return decoded


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, decoded)`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``definition`` is the content of a tokenizer file and travels with the tasks.
    ``ids`` is binary, four little-endian bytes for each id; ``decoded`` is the
    text that ``decode_ids`` makes of them, and costs nothing where it isn't used.
    Special tokens written out in a text get their own ids. A NULL or empty text
    has no ids.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = texts.mapInArrow(_encode(definition), "doc_id bigint, n_tokens bigint, ids binary")
    return encoded.withColumn("decoded", decode_ids(definition)("ids"))


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the text they decode to."""
    encoded = encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), vocabulary())
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)
