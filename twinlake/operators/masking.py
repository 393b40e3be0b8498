"""Replacements for what names a person, from a secret key.

Every replacement is computed from its value and the secret alone (HMAC-SHA256), so tables
are masked without a shared list, in any order, and again later with the same outcome.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions.kinds import quoted

TURNS = 8                  # rounds of the Feistel network over numbers
_LEFT, _RIGHT = (1 << 31) - 1, (1 << 32) - 1


def keyed_hash(message: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of a text, in hex, under a key derived from ``secret`` for ``purpose``."""
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256").ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))), 256)


def masked_number(number: Column, secret: str) -> Column:
    """Another bigint for each bigint, one to one.

    The lower 63 bits go through a keyed Feistel network and the sign is turned: numbers from
    0 on get negative replacements, so none is a number in use.
    """
    number = number.cast("long")

    def turn(halves: Column, at: Column) -> Column:
        left, right, even = halves["left"], halves["right"], at % 2 == 0
        mixed = keyed_hash(F.concat_ws(":", at, F.when(even, right).otherwise(left)), secret, "number")
        bits = F.conv(F.substring(mixed, 1, 8), 16, 10).cast("long")
        return F.struct(F.when(even, left.bitwiseXOR(bits.bitwiseAND(F.lit(_LEFT)))).otherwise(left).alias("left"),
                        F.when(even, right).otherwise(right.bitwiseXOR(bits)).alias("right"))

    halves = F.struct(F.shiftright(number, 32).bitwiseAND(F.lit(_LEFT)).alias("left"), number.bitwiseAND(F.lit(_RIGHT)).alias("right"))
    mixed = F.aggregate(F.array(*[F.lit(i) for i in range(TURNS)]), halves, turn)
    sign = F.when(number < 0, F.lit(0).cast("long")).otherwise(F.lit(-(1 << 63)))
    return sign.bitwiseOR(F.shiftleft(mixed["left"], 32)).bitwiseOR(mixed["right"])


def masked_name(name: Column, secret: str) -> Column:
    return F.concat(F.lit("person "), F.substring(keyed_hash(name, secret, "name"), 1, 32))


def masked_email(email: Column, secret: str) -> Column:
    return F.concat(F.substring(keyed_hash(email, secret, "email"), 1, 32), F.lit("@masked.invalid"))


def mask_people(df: DataFrame, secret: str, numbers=(), names=(), emails=(), emptied=()) -> DataFrame:
    """``df`` with the listed columns masked, those of ``emptied`` NULL and all others as they
    are. Columns that ``df`` lacks are passed over. NULL stays NULL; an empty text is a value."""
    if not secret:
        raise ValueError("masking needs a secret")
    rules = {c: rule for listed, rule in ((numbers, masked_number), (names, masked_name), (emails, masked_email)) for c in listed}

    def masked(f: T.StructField) -> Column:
        if f.name in emptied:
            return F.lit(None).cast(f.dataType)
        return rules[f.name](quoted(f.name), secret) if f.name in rules else quoted(f.name)

    return df.select(*[masked(f).alias(f.name) for f in df.schema.fields])
