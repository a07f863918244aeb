"""What operators on conversations share: the order of turns, short digests of them, and digests of long sequences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD = 64
DIGEST_BYTES = 16


def plain_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` with empty strings for NULL, and the columns that put turns in order.

    Turns go by number, NULL first; equal numbers by role, then by how the text begins, then by its digest, so the
    order needs no whole texts. ``digest`` names a role and text in 16 bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.concat_ws(":", F.length(role), role, text)
    return conversations.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.substring(text, 1, HEAD).alias("head"),
        F.unhex(F.substring(F.sha2(said, 256), 1, 2 * DIGEST_BYTES)).alias("digest"),
    )


ORDER = ["turn", "role", "head", "digest"]


def in_turn_order(*columns: Column | str) -> Column:
    """An aggregate: the columns of all turns of a conversation, in order."""
    return F.array_sort(F.collect_list(F.struct(*ORDER, *columns)))


def digest_parts(parts: Iterable[tuple[object, bytes]]) -> Iterator[tuple[object, str]]:
    """``(key, SHA-256)`` of the joined parts of each key; parts of one key follow each other. Nothing is held."""
    last, state = None, None
    for key, part in parts:
        if state is None or key != last:
            if state is not None:
                yield last, state.hexdigest()
            last, state = key, hashlib.sha256()
        state.update(part)
    if state is not None:
        yield last, state.hexdigest()
