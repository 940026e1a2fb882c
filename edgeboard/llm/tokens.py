"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Documents tokenised before their pieces are handed on.
_ROWS_AT_ONCE = 1000


@lru_cache(maxsize=2)
def _encoding(ranks_file: str, special: tuple[tuple[str, int], ...]):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=dict(special))


def piece_starts(tokens: int, longest: int) -> list[int]:
    """Starts of the pieces: all are of the longest length except, if need be, the first."""
    first = tokens % longest
    return list(range(0, tokens, longest)) if not first else [0, *range(first, tokens, longest)]


def token_pieces(
    rows: DataFrame, ranks_file: str, end_id: int, longest: int, text: str = "text", key: str = "doc_id",
    special: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows ``(key, piece, start, length, ids)``, every document followed by ``end_id``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers. A
    null text counts as empty and gives the end token alone. A text that spells out
    one of the ``special`` tokens gets its id there. ``ranks_file`` must be
    readable on every executor.
    """
    kind = rows.schema[key].dataType.simpleString()
    specials = tuple((special or {}).items())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_file, specials)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(at, _ROWS_AT_ONCE)
                row, piece, start, length, ids = [], [], [], [], []
                for k, content in enumerate(part.column(1).to_pylist()):
                    tokens = np.array([*encoding.encode(content or "", allowed_special="all"), end_id], dtype="<u4")
                    starts = piece_starts(len(tokens), longest)
                    for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(tokens)])):
                        row.append(k)
                        piece.append(n)
                        start.append(a)
                        length.append(b - a)
                        ids.append(tokens[a:b].tobytes())
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "piece", "start", "length", "ids"])

    return rows.select(F.col(key), F.col(text)).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids binary"
    )
