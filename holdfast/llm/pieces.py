"""SentencePiece encoding and decoding that produces the same ids as the ``sentencepiece`` library.

The library is only used to load the model. Pieces never cross word boundaries, so each batch is deduplicated to its
distinct words, which ``lattice`` segments in bulk. No shuffle is required.
"""

import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.lattice import Lattice, MergeRules
from holdfast.llm.tasks import share, with_computed_columns
from holdfast.llm.texts import (
    to_binary_array,
    chunk_slices,
    to_code_points,
    decode_utf8,
    flatten_bytes,
    flatten_lists,
    lengths,
    to_list_array,
)

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"

# Larger batches have a lower fraction of distinct words.
_BATCH_BYTES = 1 << 23
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    rules: MergeRules
    byte_ids: np.ndarray
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(
            pc.replace_substring(texts.cast(pa.large_binary()), SPACE_MARK, " ")
        )
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_space = data == ord(" ")
        is_word_start = np.append(is_space & ~np.roll(is_space, 1), True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        chunks = [slice(0), *chunk_slices(lengths(words.dictionary), _LATTICE_BYTES)]
        segmented = pa.concat_arrays(
            [self._segment(words.dictionary[chunk]) for chunk in chunks]
        )
        ids, id_offsets = flatten_lists(segmented.take(words.indices))
        id_offsets = pa.array(
            id_offsets[np.searchsorted(word_offsets, offsets)], pa.int32()
        )
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.rules.unknown)
        joined = decode_utf8(
            pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")
        )
        texts = [
            text.removeprefix(SPACE_MARK).replace(SPACE_MARK, " ") for text in joined
        ]
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)

    def _segment(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Out-of-vocabulary characters fall back to their UTF-8 byte pieces."""
        code_points, offsets = to_code_points(decode_utf8(words))
        positions, ids = Lattice(self.rules, code_points, offsets).path()
        is_unknown = ids == self.rules.unknown
        oov_code_points = code_points[positions[is_unknown]]
        counts = np.ones(len(ids), np.int64)
        counts[is_unknown] = np.digitize(oov_code_points, [0, 0x80, 0x800, 0x10000])
        ids = np.repeat(ids, counts).astype(np.int32)
        ids[np.repeat(is_unknown, counts)] = self.byte_ids[
            list(oov_code_points.tobytes().decode("utf-32-le").encode())
        ]
        return to_list_array(
            ids, lengths_to_offsets(counts)[np.searchsorted(positions, offsets)]
        )


def load_piece_model(model_file: str | None = None) -> PieceModel:
    """Load a SentencePiece model, defaulting to the 32,000-piece model in ``TOKENIZER_DIR``.

    It must be a BPE model with byte fallback, no pieces that cross word boundaries, and no normalization other than
    prepending a space. Other models are rejected because their ids would differ from the library's.
    """
    processor = SentencePieceProcessor(
        model_file or str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    vocab, surfaces, byte_ids = {}, [], {}
    for piece_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            byte_ids[byte := int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([byte]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            vocab[piece.replace(SPACE_MARK, " ")] = piece_id
            surfaces.append(piece.encode())

    if len(byte_ids) == 256 and not any(re.search("[^ ] ", piece) for piece in vocab):
        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(surfaces))]
        )
        rules = MergeRules.of(vocab, scores, processor.unk_id())
        model = PieceModel(
            rules,
            np.array([byte_ids[byte] for byte in range(256)]),
            pa.array(surfaces, pa.binary()),
        )
        # Whitespace, a capital and a ligature detect normalization; concatenated pieces detect a non-BPE algorithm.
        sample_text = "  A\tﬁ " + "".join(list(vocab)[::16])
        if model.encode(pa.array([sample_text]))[0].as_py() == processor.encode(
            sample_text
        ):
            return model
    raise ValueError(
        "Only BPE models with byte fallback and without normalization are supported."
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Null text gives null and empty text an empty array.

    With ``verify``, also decode the ids and add ``lossless``, which says whether the text round-trips. It does unless
    the text contains invalid UTF-8 or the space marker U+2581, which decodes to a space.
    """
    get_model = share(docs.sparkSession, model)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_model().encode(texts)
        return (
            [ids, pc.equal(get_model().decode(ids), texts).fill_null(True)]
            if verify
            else [ids]
        )

    schema = "token_ids array<int>" + (", lossless boolean" if verify else "")
    return with_computed_columns(docs, encode_batch, schema, chunk_size=_BATCH_BYTES)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array gives null.

    Control ids decode to an empty string, null or out-of-vocabulary ids to the model's unknown token, and byte pieces
    that form invalid UTF-8 to the replacement character.
    """
    get_model = share(encoded.sparkSession, model)
    ids = col("token_ids").cast("array<long>")
    return with_computed_columns(
        encoded, lambda token_ids: [get_model().decode(token_ids)], "text string", [ids]
    )
