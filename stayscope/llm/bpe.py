"""Byte-pair encoding (BPE) of text to token ids, and decoding back to text. Neither requires a shuffle.

The ids match those of the `tokenizers` library without added special tokens; as in that library, a literal special
token in the text maps to its id. Texts are encoded in bounded-size chunks, without truncation. This also applies to a
single long word, unless it repeats one pattern for megabytes; such a run is one chunk and must fit in task memory.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stayscope.llm.expressions import valid_text
from stayscope.llm.frames import limit_arrow_batch_size, with_fields
from stayscope.llm.kernels.arrays import byte_sizes, list_sizes, slice_by_budget
from stayscope.llm.kernels.bpe import BYTES_PER_STEP, Encoder, Vocabulary, decode_ids


def _require_decoder(vocabulary: Vocabulary) -> None:
    if not vocabulary.decodes:
        raise ValueError(
            "This tokenizer has no byte-level decoder, so its ids do not give back a text"
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add an `ids` column of token ids, which is empty for null or empty text.

    With `round_trip`, also add `decoded`, as `decode` would, but without a second Python worker per task.
    """
    fields = {"ids": "array<int>"}
    if round_trip:
        _require_decoder(vocabulary)
        fields["decoded"] = "string"

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for chunk in slice_by_budget(byte_sizes(texts), BYTES_PER_STEP):
                ids, offsets = encoder.encode(texts[chunk])
                id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
                arrays = (
                    [id_lists, decode_ids(id_lists, vocabulary)]
                    if round_trip
                    else [id_lists]
                )
                yield pa.StructArray.from_arrays(arrays, list(fields))

    return with_fields(
        limit_arrow_batch_size(docs),
        encode_udf(valid_text()),
        **{name: name for name in fields},
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and a partial character becomes U+FFFD.
    """
    _require_decoder(vocabulary)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk in slice_by_budget(list_sizes(id_lists), BYTES_PER_STEP):
                yield decode_ids(id_lists[chunk], vocabulary)

    return limit_arrow_batch_size(df).withColumn("decoded", decode_udf("ids"))
