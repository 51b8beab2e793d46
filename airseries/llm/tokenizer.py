"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from airseries.llm.words import lengths_to_bounds, byte_class, from_bytes, to_bytes

_MEMO_BYTES = 64 << 20
_PIECES_PER_CALL = 4_096

_BLANK = byte_class(rb"[ \n]")
_VISIBLE = byte_class(rb"[!-~]")
_LETTER = byte_class(rb"[A-Za-z]")
_UPPERCASE = byte_class(rb"[A-Z]")
_PUNCTUATION = byte_class(rb"[.,:;!?#$%&*]")
# UTF-8 lead bytes of the characters U+00C0 to U+07FF, none of which is whitespace.
_TWO_BYTE_LEAD = byte_class(rb"[\xc3-\xdf]")
# UTF-8 lead and continuation bytes of Latin-1 letters: U+00C0 to U+00FF, except U+00D7 and U+00F7.
_LATIN_LEAD = 0xC3
_LATIN_LETTER = byte_class(rb"[^\x97\xb7]")

# A space followed by lowercase Latin-1 letters, which common normalisers neither alter nor split.
_PLAIN_WORD_PATTERN = "^ [a-zß-öø-ÿ]+$"
_WORDS_PER_TEXT = 64

_PROBE_TEXT = (
    "It's a café au lait,  e.g. U.S.A., 1,000.5 'll...\nNew line.\n\n  End!\n x.com ,y \n"
    "Olé, süß! a:b; c?? C# US$ 2×. R&D x%% y*z"
)


class _BpeWordEncoder:
    """Byte-level BPE encoder that skips preprocessing, for models with an end-of-word suffix.

    Plain words need no preprocessing. They can be batched into one call because the suffix marks
    the word boundaries in the output ids.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str) -> None:
        self._bare = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(steps)
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def encode(self, words: pa.Array) -> pa.Array:
        data, bounds = to_bytes(words)
        split_points = np.append(bounds[:-1:_WORDS_PER_TEXT], bounds[-1])
        texts = from_bytes(data, split_points, pa.large_string()).to_pylist()
        encodings = self._bare.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return pack_token_ids(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )


class Encoder:
    """Caching encoder that matches the tokenizer's output on whole texts but runs much faster.

    Texts are split into pieces at boundaries the pre-tokenizer already uses, and the ids of each
    piece are cached up to a fixed byte limit. If a probe text shows that tokens cross those
    boundaries, each whole text is treated as one piece. If the tokenizer ignores case and line
    breaks, they are normalised first to reduce the number of distinct pieces.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = self._ids = pa.array([], pa.large_binary())
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._cut_texts, self._fold_texts = self._passes_probe(
            False
        ), self._passes_probe(True)
        self._ask_plain = self._plain_word_encoder()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids, with `end_id` after each text, and text bounds. Nulls count as empty."""
        data, text_bounds = to_bytes(texts)
        data = _normalize_bytes(data) if self._fold_texts else data
        split_points = (
            _find_split_points(data, text_bounds)
            if self._cut_texts
            else np.unique(text_bounds)
        )
        pieces = from_bytes(data, split_points, pa.large_binary()).dictionary_encode()
        ids, piece_bounds = to_bytes(
            self._recall(pieces.dictionary).take(pieces.indices)
        )
        # The growing cache is reallocated on every call, and Arrow would retain the freed blocks.
        pa.default_memory_pool().release_unused()
        bounds = piece_bounds[split_points.searchsorted(text_bounds)] // 4
        terminated_ids = np.insert(np.frombuffer(ids, "<u4"), bounds[1:], end_id)
        return terminated_ids, bounds + np.arange(len(bounds))

    def _passes_probe(self, normalize: bool) -> bool:
        """Check that splitting preserves the ids of a text with every split type and added token."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" ".join([_PROBE_TEXT, *added_tokens, *map(str.title, added_tokens)])]
        )
        data, bounds = to_bytes(probe)
        data = _normalize_bytes(data) if normalize else data
        piece_ids = self._ask(
            from_bytes(data, _find_split_points(data, bounds), pa.large_binary())
        )
        return to_bytes(piece_ids)[0] == to_bytes(self._ask(probe))[0]

    def _plain_word_encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Use `_BpeWordEncoder` if it matches the tokenizer on every plain letter, else `_ask`."""
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            encode_words = _BpeWordEncoder(self._tokenizer, suffix).encode
            probe = pa.array(
                f" {prefix}{chr(code)}" for code in range(256) for prefix in ("", "the")
            )
            probe = probe.filter(pc.match_substring_regex(probe, _PLAIN_WORD_PATTERN))
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            has_added_words = any(
                token.content.strip().isalpha() for token in added_tokens
            )
            if not has_added_words and encode_words(probe).equals(self._ask(probe)):
                return encode_words
        return self._ask

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the packed ids of distinct pieces in the cache, tokenizing any misses."""
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        uncached_texts = pieces.take(misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(
            uncached_texts, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        encoded_batches = [
            encode_fn(pieces.take(indices[start : start + _PIECES_PER_CALL]))
            for encode_fn, indices in (
                (self._ask_plain, misses[is_plain]),
                (self._ask, misses[~is_plain]),
            )
            for start in range(0, len(indices), _PIECES_PER_CALL)
        ]
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        ids = pa.concat_arrays([self._ids, *encoded_batches])
        if self._pieces.nbytes + new_pieces.nbytes + ids.nbytes <= _MEMO_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices)

    def _ask(self, pieces: pa.Array) -> pa.Array:
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return pack_token_ids(
            ids.flatten().to_numpy(), lengths_to_bounds(ids.value_lengths().to_numpy())
        )


class SharedTokenizer:
    """Broadcasts a tokenizer definition so that executors need no local copy of the file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored in the broadcast so tasks reuse its cache."""
        state = self._state.value
        if "encoder" not in state:
            # Each task has one core, so leave parallelism to Spark.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive bounds into binary values of little-endian uint32."""
    return from_bytes(ids.astype("<u4", copy=False), 4 * bounds, pa.large_binary())


def _normalize_bytes(data: bytes) -> bytes:
    """Replace newlines with spaces and lowercase word-initial A-Z unless an accent may follow."""
    normalized = np.frombuffer(bytearray(data.replace(b"\n", b" ")), np.uint8)
    capitals = np.flatnonzero(np.frombuffer(data.translate(_UPPERCASE), bool)[1:-1]) + 1
    initials = capitals[
        (normalized[capitals - 1] == ord(" ")) & (normalized[capitals + 1] < 0x80)
    ]
    normalized[initials] += ord("a") - ord("A")
    return normalized.tobytes()


def _find_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text, word-to-whitespace and letter-to-punctuation boundaries."""

    def byte_mask(table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(table), bool)

    can_end_word = byte_mask(_VISIBLE).copy()
    can_end_word[1:] |= byte_mask(_TWO_BYTE_LEAD)[:-1]
    is_letter = byte_mask(_LETTER).copy()
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) == _LATIN_LEAD) + 1
    is_letter[continuations] = np.frombuffer(_LATIN_LETTER, bool)[
        np.frombuffer(data, np.uint8)[continuations]
    ]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        can_end_word[:-1] & byte_mask(_BLANK)[1:]
        | is_letter[:-1] & byte_mask(_PUNCTUATION)[1:]
    )
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)
