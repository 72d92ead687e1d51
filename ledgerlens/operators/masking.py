"""Copies of the stored table without personal data.

Customers, cards, devices and addresses become pseudonyms that can still be
counted and joined.  A plain hash would not do: there are few enough card
numbers to try them all.  Pseudonyms are therefore HMAC-SHA-256 codes, which
can't be made or checked without the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import STORED_COLUMNS, conform

PSEUDONYMISED = ["customer_id", "card_number", "device_fingerprint", "ip_address"]
#: HMAC pads the key to the hash's block size, and mixes it with one of two bytes.
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C
SHORTEST_KEY = 16


def _pads(store: DataFrame, key: bytes) -> tuple[Column, Column]:
    """The two padded keys as subqueries, so that plans and event logs don't show them."""
    if not SHORTEST_KEY <= len(key) <= _BLOCK:
        raise ValueError(f"the key must have {SHORTEST_KEY} to {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    row = (bytearray(b ^ _INNER for b in padded), bytearray(b ^ _OUTER for b in padded))
    pads = store.sparkSession.createDataFrame([row], "inner_pad binary, outer_pad binary")
    return pads.select("inner_pad").scalar(), pads.select("outer_pad").scalar()


def masked(store: DataFrame, key: bytes) -> DataFrame:
    """The 25 stored fields with pseudonyms for people and their cards, devices and addresses.

    Within a column, equal values get equal pseudonyms and different values
    different ones; NULL stays NULL.  The same key gives the same pseudonyms
    later.  The free ``text`` is emptied, since it can name people.
    """
    inner, outer = _pads(store, key)

    def pseudonym(name: str) -> Column:
        message = F.encode(F.concat(F.lit(f"{name}:"), F.col(name)), "UTF-8")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)

    replaced = {name: pseudonym(name) for name in PSEUDONYMISED} | {"text": F.lit(None).cast("string")}
    return conform(store).withColumns(replaced).select(*STORED_COLUMNS)
