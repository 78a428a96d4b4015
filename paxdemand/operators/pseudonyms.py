"""Bookings without personal identifiers, on which passengers can still be counted and followed."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxdemand.operators.ingest import LEG_FIELDS

_BLOCK = 64


def keyed_digest(secret: str, text: Column) -> Column:
    """HMAC with SHA-256 of ``text`` under ``secret``, in hex."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymised(valid: DataFrame, secret: str) -> DataFrame:
    """``line_id``, ``event_timestamp``, ``passengers`` with a pseudonym for ``uci``, and ``flights``.

    Equal ucis have equal pseudonyms under one secret. Without the secret, a
    pseudonym can't be made from a uci, so trying out all ucis doesn't help.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    passengers = F.transform(
        "passengers",
        lambda p: F.struct(keyed_digest(secret, p["uci"]).alias("uci"), p["category"].alias("category"), p["age"].alias("age"), p["weight"].alias("weight")),
    )
    legs = F.transform("flights", lambda x: F.struct(*[x[c].alias(c) for c in [*LEG_FIELDS, "operating_airline", "flight_number"]]))
    return valid.select("line_id", "event_timestamp", passengers.alias("passengers"), legs.alias("flights"))
