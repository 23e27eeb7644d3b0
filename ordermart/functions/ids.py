"""Compact, reversible encoding of string IDs for shuffles, whose codec compresses hex poorly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_id(column: str) -> Column:
    """Encode a string ID as binary, preserving equality, uniqueness and nulls.

    Lowercase hex IDs are packed two digits per byte; other strings keep their original bytes.
    A trailing marker byte identifies the encoding.
    """
    hex_bytes = f"unhex({column})"
    return F.expr(
        f"if(lower(hex({hex_bytes})) = {column}, {hex_bytes} || X'00', binary({column}) || X'01')"
    )


def unpack_id(column: str) -> Column:
    """Decode the output of `pack_id` back to the original string."""
    payload = f"substring({column}, 1, length({column}) - 1)"
    return F.expr(
        f"if(endswith({column}, X'00'), lower(hex({payload})), string({payload}))"
    )
