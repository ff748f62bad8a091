"""SentencePiece pieces with the byte span of the original text behind each."""

from __future__ import annotations

import hashlib
import struct
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE_MARK = "▁".encode()
#: Texts are encoded in runs of this many, as lists of ids take much more memory than arrays.
_TEXTS_AT_ONCE = 256


class CharacterMap:
    """A model's compiled map from character sequences to their normal forms.

    The map is a double-array trie over UTF-8 bytes, followed by the normal forms
    as null-terminated strings.  Every trie unit packs a label, an offset to its
    children and whether a value hangs below it.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self._forms = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._units)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and normal form of the longest mapped sequence at ``start``."""
        units, found = self._units, None
        at = (units[0] >> 10) << ((units[0] & 512) >> 6)
        for k in range(start, len(text)):
            at ^= text[k]
            unit = units[at]
            if unit & 0x800000FF != text[k]:
                break
            at ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                found = k + 1 - start, units[at] & 0x7FFFFFFF
        if found is None:
            return None
        length, form = found
        return length, self._forms[form:self._forms.index(b"\0", form)]


def _character_length(text: bytes, at: int) -> int:
    lead = text[at]
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class Normalizer:
    """Normalisation as a model's specification asks, with source alignment."""

    def __init__(self, spec: sentencepiece_model_pb2.NormalizerSpec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self._prefix = spec.add_dummy_prefix
        self._trim = spec.remove_extra_whitespaces
        self._space = SPACE_MARK if spec.escape_whitespaces else b" "

    def align(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normal form, and for each of its bytes, and its end, the source offset.

        An offset is where the source sequence starts that the byte came from.
        """
        out, source = bytearray(), []
        at, after_space = 0, self._trim
        while at < len(text):
            length, form = self._next(text, at)
            for part in _split_spaces(form):
                if part == b" ":
                    if self._trim and after_space:
                        continue
                    part, after_space = self._space, True
                else:
                    after_space = False
                if not out and self._prefix:
                    out += self._space
                    source += [at] * len(self._space)
                out += part
                source += [at] * len(part)
            at += length
        end = len(text)
        while self._trim and out.endswith(self._space):
            end = source[-len(self._space)]
            del out[-len(self._space):], source[-len(self._space):]
        return bytes(out), np.array([*source, end], np.int64)

    def _next(self, text: bytes, at: int) -> tuple[int, bytes]:
        if self.map and (found := self.map.longest(text, at)):
            return found
        length = _character_length(text, at)
        return length, text[at:at + length]

    def align_all(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Source offsets of all normal forms, ends included, and where each form's begin."""
        if self.map or self._trim or not self._prefix:
            sources = [self.align(text)[1] for text in texts]
            return np.concatenate(sources), np.cumsum([0, *map(len, sources)])
        joined = np.frombuffer(b"".join(b" " + text for text in texts), np.uint8)
        widths = np.where(joined == 32, np.int32(len(self._space)), np.int32(1))
        starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        widths[starts[:-1]] = [len(self._space) if text else 0 for text in texts]
        offsets = np.arange(-1, len(joined) - 1, dtype=np.int32) - np.repeat(starts[:-1], np.diff(starts)).astype(np.int32)
        source = np.maximum(np.repeat(offsets, widths), 0)
        ends = np.cumsum(widths, dtype=np.int64)[starts[1:] - 1]
        source = np.insert(source, ends, [len(text) for text in texts])
        return source, np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


def _split_spaces(form: bytes) -> list[bytes]:
    words = form.split(b" ")
    return [part for k, word in enumerate(words) for part in ([b" "] if k else []) + ([word] if word else [])]


class PieceCodec:
    """Encoding, decoding and alignment with one model file."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalizer = Normalizer(proto.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        self._widths = np.array([1 if p.type == kinds.BYTE else 0 if p.type in (kinds.CONTROL, kinds.UNKNOWN)
                                 else len(p.piece.encode()) for p in proto.pieces])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, with the begin and end ids."""
        return self.processor.encode(texts, add_bos=True, add_eos=True, num_threads=1)

    def spans(self, texts: list[str], encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every id's piece, for all ids of all texts in order.

        Begin and end ids are empty spans.  Pieces cover the normal form without gaps.
        One that ends inside what a single source character became ends where that
        character started.
        """
        source, bases = self.normalizer.align_all([text.encode() for text in texts])
        ids = _flat(encoded)
        widths = self._widths[ids]
        stops = np.cumsum([len(e) for e in encoded])
        for k in np.flatnonzero(ids == self.processor.unk_id()):
            text = int(np.searchsorted(stops, k, side="right"))
            pieces = self.processor.encode(texts[text], out_type=str)
            widths[k] = len(pieces[k - (stops[text] - len(encoded[text])) - 1].encode())
        ends = np.cumsum(widths)
        covered = np.diff(ends[stops - 1], prepend=0)
        if (wrong := covered != np.diff(bases) - 1).any():
            raise ValueError(f"pieces don't cover the normal form of {texts[int(np.argmax(wrong))][:80]!r}")
        ends += np.repeat(np.arange(len(texts)), [len(e) for e in encoded])
        return source[ends - widths], source[ends]


def _flat(encoded: list[list[int]]) -> np.ndarray:
    return np.frombuffer(b"".join(array("i", ids).tobytes() for ids in encoded), np.int32)


@lru_cache(maxsize=4)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


_ENCODED = "struct<ids array<int>, starts array<int>, ends array<int>>"


def _arrow_batches(work: Callable[[list[str]], pa.Array]) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield work(column)
    return run


def encode_pieces(text: str | Column, model_path: str) -> Column:
    """``struct(ids, starts, ends)`` of a text: ids with begin and end, and the byte
    span of the source text behind each.  A null text counts as empty.

    The model file is read once here and travels with the plan.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(column: pa.Array) -> pa.Array:
        codec = _codec(model)
        lengths, parts = [0], [(np.zeros(0, np.int32),) * 3]
        for start in range(0, len(column), _TEXTS_AT_ONCE):
            texts = [t or "" for t in column.slice(start, _TEXTS_AT_ONCE).to_pylist()]
            encoded = codec.encode(texts)
            lengths += map(len, encoded)
            parts.append((_flat(encoded), *(s.astype(np.int32) for s in codec.spans(texts, encoded))))
        offsets = pa.array(np.cumsum(lengths), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(v))) for v in zip(*parts, strict=True)]
        return pa.StructArray.from_arrays(lists, ["ids", "starts", "ends"])

    return F.arrow_udf(_arrow_batches(encode), _ENCODED, F.ArrowUDFType.SCALAR_ITER)(text)


def decode_pieces(ids: str | Column, model_path: str) -> Column:
    """The text that a list of ids stands for; null for null."""
    with open(model_path, "rb") as file:
        model = file.read()

    def decode(column: pa.Array) -> pa.Array:
        lists = column.to_pylist()
        texts = _codec(model).processor.decode([i or [] for i in lists], num_threads=1)
        return pa.array([None if i is None else t for i, t in zip(lists, texts, strict=True)], pa.string())

    return F.arrow_udf(_arrow_batches(decode), "string", F.ArrowUDFType.SCALAR_ITER)(ids)


def piece_digests(documents: DataFrame, model_path: str, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per document the number of ids, digests of ids and decoded text, and how many
    source bytes the pieces cover.

    Texts are encoded, aligned and decoded in one pass over each batch, so that long
    id lists stay in the task.  One row per input row; a null text counts as empty.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                texts = [t or "" for t in batch.column(1).slice(start, _TEXTS_AT_ONCE).to_pylist()]
                encoded = codec.encode(texts)
                decoded = codec.processor.decode(encoded, num_threads=1)
                starts, ends = codec.spans(texts, encoded)
                covered = np.add.reduceat(ends - starts, np.cumsum([0, *map(len, encoded[:-1])]))
                for ids, back, length in zip(encoded, decoded, covered.tolist(), strict=True):
                    rows.append((len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest(),
                                 hashlib.sha256(back.encode()).hexdigest(), length))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = pa.int64(), pa.string(), pa.string(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"])

    return documents.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        digest, f"`{id_col}` long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
