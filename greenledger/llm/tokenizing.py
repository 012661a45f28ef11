"""Tokenization using a pretrained vocabulary file from the `tokenizers` library."""

import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from greenledger.llm.batches import Words, slice_batches_by_bytes
from greenledger.operators.arrays import map_batches

ID_BYTES = 4
# Limits for the per-task token ID cache: maximum number of words and maximum word length in characters.
REMEMBERED_WORDS = 690_000
REMEMBERED_LENGTH = 32

# Splits a word into its leading Latin-1 letters and a suffix that is empty or starts with ASCII digits or punctuation.
_STEM_AND_REST = r"(?s)^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-@\[-`{-~].*|)$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file that must be accessible from every executor.

    Set `by_word` only if the tokenizer lowercases, drops whitespace and encodes each run of letters independently.
    A text's token IDs are then the concatenated IDs of its words, so each distinct word is encoded once, which is
    much faster. With `plain_specials`, special tokens that appear in the input are encoded as ordinary text.
    """

    path: str
    by_word: bool = False
    plain_specials: bool = False

    @classmethod
    def word_bpe(
        cls, folder: str | None = None, plain_specials: bool = False
    ) -> "Vocabulary":
        """Return the lowercasing BPE vocabulary with end-of-word markers from `folder` (default: $TOKENIZER_DIR)."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        return cls(path, by_word=True, plain_specials=plain_specials)


def tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `ids`: the full text's token IDs followed by `end_id`, as little-endian uint32.

    Null text is treated as empty, so its `ids` contain only `end_id`.
    """
    input_df = docs.select(
        col(key).alias("doc_id"), col(text).cast("string").alias("text")
    )
    encode = partial(tokenize_batches, vocabulary=vocabulary, end_id=end_id)
    return map_batches(
        input_df, encode, input_df.select("doc_id").schema.add("ids", "binary")
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize Arrow batches as `tokenize` does, for steps that consume the token IDs in the same Python worker."""
    encoder = _Encoder(vocabulary)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    for batch in slice_batches_by_bytes(batches, "text"):
        ids = pc.binary_join_element_wise(encoder.encode(batch["text"]), end_bytes, b"")
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        # Each task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.encode_special_tokens = vocabulary.plain_specials
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = vocabulary.by_word
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return pa.array(
                map(self._encode_text, texts.fill_null("").to_pylist()), pa.binary()
            )
        words = Words.of(texts)
        stems, suffixes = pc.extract_regex(words.distinct, _STEM_AND_REST).flatten()
        parts = pc.utf8_lower(stems).fill_null(""), pc.coalesce(
            suffixes, words.distinct
        )
        ids = pc.binary_join_element_wise(*map(self._encode_words, parts), b"").take(
            words.codes
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()), ids), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(words)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = [
            cached or self._learn(word)
            for word, cached in zip(distinct, map(self._remembered.get, distinct))
        ]
        if len(self._remembered) >= REMEMBERED_WORDS:
            # Evict the newest cache entries, since the words seen first tend to be the most frequent.
            for _ in range(REMEMBERED_WORDS // 4):
                self._remembered.popitem()
        return pa.array(ids, pa.binary()).take(encoded.indices)

    def _learn(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():
            # Skip normalization and pre-tokenization, which leave lowercase ASCII words unchanged.
            ids = array(
                "I", [token.id for token in self._model.tokenize(word)]
            ).tobytes()
        else:
            ids = self._encode_text(word)
        if len(word) <= REMEMBERED_LENGTH and len(self._remembered) < REMEMBERED_WORDS:
            self._remembered[word] = ids
        return ids

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I",
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()
