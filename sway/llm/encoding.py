"""Encode text columns to token ids and decode them again."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sway.llm.bpe import encoder

# Characters of text that numpy works on at once; fewer save memory and take no longer.
SLICE_CHARACTERS = 1_000_000
# Characters of text encoded at once: the more new words merge together, the less each costs.
ENCODED_CHARACTERS = 4_000_000


def slices(texts: pa.Array, characters: int = SLICE_CHARACTERS) -> Iterator[list[str | None]]:
    """Consecutive parts of a batch, each of about this many characters at most unless one text is longer."""
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size > characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of a text column, without special tokens; a null or empty text has an empty list."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codes = [code for part in slices(texts, ENCODED_CHARACTERS) for code in encoder(vocabulary).encode(part)]
        offsets = np.cumsum([0, *map(len, codes)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.frombuffer(b"".join(codes), dtype="<i4"))

    # Spark evaluates it once then, however many columns follow from the ids.
    return ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Text of a column of token ids, as the vocabulary's library joins it."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return pa.array([encoder(vocabulary).decode(x.values.to_pylist() if x.is_valid else []) for x in lists], pa.string())

    return text(ids)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of their decoded text.

    Two runs, or two encoders, agree on a corpus when these rows agree.  Null and empty texts have no
    tokens; repeated rows each keep their own row.
    """

    # One function does it all, so that a task has one Python process and one encoder.
    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        own, rows = encoder(vocabulary), []
        for part in slices(texts, ENCODED_CHARACTERS):
            for code in own.encode(part):
                ids = np.frombuffer(code, "<u4").tolist()
                digest = [sha256(text.encode()).hexdigest() for text in (" ".join(map(str, ids)), own.decode(ids))]
                rows.append((len(ids), *digest))
        columns = [*zip(*rows)] or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()))], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("_of")).select("doc_id", "_of.*")
