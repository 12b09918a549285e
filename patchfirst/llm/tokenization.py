"""Encode documents to token ids and decode them, matching the SentencePiece library exactly.

The model file is read on the driver, from any file system Spark supports, and serialized with the
tasks. Each worker builds its lookup tables once. No shuffle is required.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.llm.expressions import text_bytes
from patchfirst.llm.frames import with_struct_fields
from patchfirst.llm.piece_model import PieceModel
from patchfirst.llm.prefix_table import Encoder
from patchfirst.llm.tasks import compute_column
from patchfirst.sources.files import Folder

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

_get_cached_model = lru_cache(1)(PieceModel)
_get_cached_encoder = lru_cache(1)(Encoder)


@dataclass(frozen=True)
class Tokenizer:
    """A SentencePiece BPE tokenizer backed by the raw bytes of its model file."""

    content: bytes = field(repr=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tokenizer":
        """Load a model file, failing fast if ``PieceModel`` does not support it."""
        folder, separator, name = path.rpartition("/")
        content = Folder(spark, folder + separator or ".").read_bytes(name)
        if content is None:
            raise FileNotFoundError(path)
        _get_cached_model(content)
        return cls(content)

    @property
    def model(self) -> PieceModel:
        return _get_cached_model(self.content)

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        return _get_cached_encoder(self.model).encode(texts.to_pylist())

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        model = self.model
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        control_idx = np.flatnonzero(model.is_control[ids])
        ids = np.delete(ids, control_idx)
        offsets = offsets - np.searchsorted(control_idx, offsets)

        surfaces = pa.ListArray.from_arrays(offsets, pa.array(model.surfaces).take(ids))
        texts = []
        for text, start in zip(
            pc.binary_join(surfaces, b"").to_pylist(), offsets.tolist()
        ):
            if text and model.adds_leading_space and model.is_normal[ids[start]]:
                text = text.removeprefix(b" ")
            texts.append(_decode_utf8(text))
        return pa.array(texts, pa.string())


def _decode_utf8(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", text.decode(errors="surrogateescape")
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, without BOS or EOS tokens. Empty or null text produces an empty array."""
    ids = compute_column(tokenizer.encode, "array<int>", text_bytes())
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Null arrays are treated as empty and control tokens are skipped. Null or out-of-vocabulary ids
    decode to the unknown token, and each invalid UTF-8 byte decodes to U+FFFD.
    """
    ids = F.coalesce("token_ids", F.array())
    return df.withColumn("decoded", compute_column(tokenizer.decode, "string", ids))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, output_col: str = "decoded"
) -> DataFrame:
    """Encode and decode in a single pass, adding ``token_ids`` and the ``output_col`` column.

    The decoded text matches the input, except that null becomes an empty string and U+2581 a space.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["token_ids", output_col]
        )

    result_type = f"struct<token_ids: array<int>, `{output_col}`: string>"
    return with_struct_fields(
        docs, compute_column(encode_and_decode, result_type, text_bytes())
    )
