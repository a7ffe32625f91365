"""Byte-pair encoding (BPE) and decoding with a vocabulary in the ``tokenizers`` library format.

Each piece of text is stored as a doubly linked list of symbols, with candidate merges in a
priority queue ordered by rank.
"""

import heapq
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.batches import Ragged, lengths_to_offsets, slices, spread, words
from hazeline.llm.frames import text_or_empty
from hazeline.llm.pieces import CODE_POINT_TO_BYTE, TextSplitter
from hazeline.session import add_package_to_worker_path
from hazeline.sources.files import FileSystemClient

# Larger slices contain more repeated words, and each distinct word is looked up once per slice.
_SLICE_BYTES = 2 * 2**20
_CACHED_IDS = 3_000_000
_DECODE_BATCH_SIZE = 256
_MERGED_SENTINEL = -1

_CODEC_IDLE_TIMEOUT_SECONDS = 10
_CODEC_POOL = {}


class Codec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        model = config["model"]
        self.ids = ids = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self._cutter = TextSplitter(config)
        self._special = {
            token: _pack_ids([id_]) for token, id_ in self._cutter.special.items()
        }
        id_to_token = {
            id_: token for token, id_ in (ids | self._cutter.special).items()
        }
        self._strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._spells_bytes = config["decoder"] is not None
        self._known = pa.array([], pa.string())
        self._known_ids = Ragged(np.zeros(0, np.int32), lengths_to_offsets([]))

    def merge(self, piece: str) -> list[int]:
        """Apply merges to a piece in rank order, leftmost first, and return its token ids.

        The heap holds every mergeable adjacent pair. An entry is skipped as stale if either symbol
        has changed since it was pushed. Runs in O(n log n) for a piece of n symbols.
        """
        chars = [*piece[:-1], piece[-1:] + self.word_end]
        symbols = [symbol for symbol in map(self.ids.get, chars) if symbol is not None]
        get_merge = self.merges.get
        num_symbols = len(symbols)
        prev_index = list(range(-1, num_symbols))
        next_index = list(range(1, num_symbols + 1))
        candidates = enumerate(map(get_merge, zip(symbols, symbols[1:])))
        heap = [(merge, left) for left, merge in candidates if merge]
        heapq.heapify(heap)
        # A single unmergeable sentinel terminates the list at both ends (indices -1 and n).
        symbols.append(_MERGED_SENTINEL)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_index[left]
            if get_merge((symbols[left], symbols[right])) is not merge:
                continue
            symbols[left], symbols[right] = merge[1], _MERGED_SENTINEL
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if right_merge := get_merge((merge[1], symbols[successor])):
                heapq.heappush(heap, (right_merge, left))
            if left_merge := get_merge((symbols[prev_index[left]], merge[1])):
                heapq.heappush(heap, (left_merge, prev_index[left]))
        return [symbol for symbol in symbols if symbol != _MERGED_SENTINEL]

    def merge_all(self, pieces: list[str]) -> dict[str, bytes]:
        """Map each piece to its token ids, packed as 32-bit integers."""
        return {piece: _pack_ids(self.merge(piece)) for piece in pieces}

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts as token ids. If whitespace is dropped, encode each distinct word once."""
        if self._cutter.drops_space:
            codes, segments = words(texts)
        else:
            codes = Ragged(np.arange(len(texts)), np.arange(len(texts) + 1))
            segments = texts
        cache_indices = self._look_up(segments.cast(pa.string()).fill_null(""))[
            codes.values
        ]
        cached_ids = self._known_ids
        lengths = cached_ids.lengths[cache_indices]
        ids = cached_ids.values[spread(cached_ids.offsets[cache_indices], lengths)]
        return Ragged(ids, lengths_to_offsets(lengths)[codes.offsets])

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to text, skipping out-of-vocabulary ids.

        With a byte-level decoder, tokens are concatenated and mapped back to bytes. Without a
        decoder, they are joined with spaces.
        """
        in_vocab = np.append(
            self._strings.is_valid().to_numpy(zero_copy_only=False), False
        )
        ids = ids.where(in_vocab[np.clip(ids.values, -1, len(self._strings))])
        offsets = pa.array(ids.offsets, pa.int32())
        tokens = pa.ListArray.from_arrays(offsets, self._strings.take(ids.values))
        if not self._spells_bytes:
            return pc.binary_join(tokens, " ")
        latin1 = (
            text.translate(CODE_POINT_TO_BYTE)
            for text in pc.binary_join(tokens, "").tolist()
        )
        decoded = [
            text.encode("latin-1", "replace").decode(errors="replace")
            for text in latin1
        ]
        return pa.array(decoded, pa.string())

    def _look_up(self, strings: pa.Array) -> np.ndarray:
        """Return each string's cache index, encoding and caching any misses first."""
        # Words seen first tend to be the most frequent, so evict the newest entries.
        is_full = len(self._known_ids.values) > _CACHED_IDS
        max_ids = _CACHED_IDS * 3 // 4 if is_full else _CACHED_IDS
        num_retained = (
            int(np.searchsorted(self._known_ids.offsets, max_ids, side="right")) - 1
        )
        cached = self._known[:num_retained]
        offsets = self._known_ids.offsets[: num_retained + 1]

        input_indices = pc.index_in(cached, strings).fill_null(-1).to_numpy()
        cache_indices = np.full(len(strings), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = strings.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = num_retained + np.arange(len(misses))

        new_ids = self._encode_each(misses.to_numpy(zero_copy_only=False))
        values = np.concatenate([self._known_ids.values[: offsets[-1]], new_ids.values])
        self._known_ids = Ragged(
            values, np.append(offsets, offsets[-1] + new_ids.offsets[1:])
        )
        self._known = pa.concat_arrays([cached, misses])
        return cache_indices

    def _encode_each(self, strings: Iterable[str]) -> Ragged:
        piece_lists = list(map(self._cutter.cut, strings))
        merged = (
            self.merge_all(list(set(chain.from_iterable(piece_lists)))) | self._special
        )
        encoded = [
            b"".join([merged[piece] for piece in pieces]) for pieces in piece_lists
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return Ragged(ids, lengths_to_offsets(list(map(len, encoded))) // ids.itemsize)


def encode_texts(
    docs: DataFrame, tokenizer_file: str, decode_again: bool = False
) -> DataFrame:
    """Encode (doc_id, text) rows as (doc_id, ids), adding ``decoded`` if ``decode_again`` is set.

    No special tokens are added, but any present in the text are encoded. Null or empty text yields
    no ids. Each input row produces one output row, including duplicates and rows with a null
    doc_id, and empty input produces empty output. Other columns are ignored. Does not shuffle.
    """

    def build_columns(
        codec: Codec, doc_ids: pa.Array, ids: Ragged
    ) -> dict[str, pa.Array]:
        decoded = {"decoded": codec.decode(ids)} if decode_again else {}
        return {"doc_id": doc_ids, "ids": ids.to_arrow(), **decoded}

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return map_token_ids(docs, tokenizer_file, build_columns, schema)


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode (doc_id, ids) to (doc_id, text). Null lists and null or unknown ids yield no text."""

    def decode_batch(
        codec: Codec, batch: pa.RecordBatch
    ) -> Iterator[dict[str, pa.Array]]:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch.slice(start, _DECODE_BATCH_SIZE)
            ids = Ragged.from_arrow(chunk["ids"], null=-1)
            yield {"doc_id": chunk["doc_id"], "text": codec.decode(ids)}

    input_df = encoded_df.select("doc_id", F.col("ids").cast("array<int>"))
    return _map_with_codec(input_df, tokenizer_file, Codec, decode_batch, "text string")


def map_token_ids(
    docs: DataFrame,
    tokenizer_file: str,
    build_columns: Callable[[Codec, pa.Array, Ragged], dict[str, pa.Array]],
    schema: str,
    codec_type: type[Codec] = Codec,
) -> DataFrame:
    """Encode texts in slices; ``build_columns`` maps each to doc_id plus the ``schema`` columns."""

    def encode_batch(
        codec: Codec, batch: pa.RecordBatch
    ) -> Iterator[dict[str, pa.Array]]:
        for chunk in slices(batch["text"], _SLICE_BYTES):
            yield build_columns(
                codec, batch["doc_id"][chunk], codec.encode(batch["text"][chunk])
            )

    input_df = docs.select("doc_id", text_or_empty("text").alias("text"))
    return _map_with_codec(input_df, tokenizer_file, codec_type, encode_batch, schema)


def _map_with_codec(
    rows: DataFrame,
    tokenizer_file: str,
    codec_type: type[Codec],
    transform: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to each Arrow batch using a pooled codec.

    The vocabulary is shipped in the task closure, so executors do not need access to its file.
    """
    add_package_to_worker_path(rows.sparkSession)
    definition = FileSystemClient(rows.sparkSession, tokenizer_file).read_text(
        tokenizer_file
    )
    _check_supported(json.loads(definition))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _acquire_codec(codec_type, definition) as codec:
            for batch in batches:
                yield from map(pa.record_batch, transform(codec, batch))

    return rows.mapInArrow(process_partition, f"doc_id {rows.dtypes[0][1]}, {schema}")


@contextmanager
def _acquire_codec(codec_type: type[Codec], definition: str) -> Iterator[Codec]:
    """Yield a pooled codec so the worker's next task can reuse its word cache.

    The pool is cleared after an idle timeout to free memory for later jobs.
    """
    key = codec_type, definition
    codec, idle_timer = _CODEC_POOL.pop(key, (None, None))
    if idle_timer:
        idle_timer.cancel()
    yield (codec := codec or codec_type(definition))
    idle_timer = Timer(_CODEC_IDLE_TIMEOUT_SECONDS, _CODEC_POOL.clear)
    idle_timer.daemon = True
    _CODEC_POOL[key] = codec, idle_timer
    idle_timer.start()
    pa.default_memory_pool().release_unused()


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in config["added_tokens"])
    ]
    if model["type"] != "BPE" or not config["pre_tokenizer"]:
        unsupported.append("anything but BPE after a pre-tokeniser")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"not supported in a tokenizer: {', '.join(unsupported)}")
