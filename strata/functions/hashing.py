"""Hash expressions: cluster key slots (CRC-16/XMODEM) and MD5 buckets, in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRC-16/XMODEM: polynomial 0x1021, initial value 0, no reflection, no final xor.
CRC16_POLY = 0x1021
SLOTS = 16384


def _bytes(text: Column) -> Column:
    """UTF-8 bytes of ``text`` as an array of ints 0..255."""
    b = F.encode(text, "UTF-8")
    n = F.octet_length(b)
    return F.when(n == 0, F.array().cast("array<int>")).otherwise(
        F.transform(F.sequence(F.lit(1), n), lambda i: F.conv(F.hex(F.substr(b, i, F.lit(1))), 16, 10).cast("int")))


def crc16_xmodem(text: Column) -> Column:
    """CRC-16/XMODEM of the UTF-8 bytes, bit by bit with nested ``aggregate``."""
    def bit(c, _):
        shifted = F.shiftleft(c, 1)
        return F.when(c.bitwiseAND(F.lit(0x8000)) != 0, shifted.bitwiseXOR(F.lit(CRC16_POLY))) \
                .otherwise(shifted).bitwiseAND(F.lit(0xFFFF))

    def byte(crc, b):
        start = crc.bitwiseXOR(F.shiftleft(b, 8))
        return F.aggregate(F.sequence(F.lit(1), F.lit(8)), start, bit)

    return F.aggregate(_bytes(text), F.lit(0), byte)


def hash_tag(key: Column) -> Column:
    """The part of a key that is hashed: the text between its first '{' and the next '}'
    when that is non-empty, otherwise the whole key."""
    tag = F.regexp_extract(key, r"^[^{]*\{([^}]*)\}", 1)
    return F.when(tag != "", tag).otherwise(key)


def cluster_slot(key: Column) -> Column:
    """Cluster slot of a key: CRC16 of its hash tag modulo 16384."""
    return F.pmod(crc16_xmodem(hash_tag(key)), F.lit(SLOTS)).cast("int")


def md5_bucket(text: Column, n: int) -> Column:
    """The first 8 hex digits of MD5 of the UTF-8 bytes, as an unsigned integer, modulo n."""
    return F.pmod(F.conv(F.substring(F.md5(F.encode(text, "UTF-8")), 1, 8), 16, 10).cast("bigint"), F.lit(n)).cast("int")
