"""Binary id encoding that reduces shuffle size, as the usual codecs can't compress random hex."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    unhex,
    when,
)

_HEX, _TEXT = b"\x01", b"\x00"


def pack_id(name: str) -> Column:
    """Losslessly encode any string id as bytes. Lowercase hex ids shrink to about half the size."""
    text, hex_bytes = col(name), unhex(name)
    return when(_to_hex(hex_bytes) == text, concat(lit(_HEX), hex_bytes)).otherwise(
        concat(lit(_TEXT), text.cast("binary"))
    )


def unpack_id(name: str) -> Column:
    """Decode an id encoded by `pack_id`."""
    is_hex = substring(name, 1, 1) == lit(_HEX)
    payload = substr(name, lit(2))
    return when(is_hex, _to_hex(payload)).otherwise(payload.cast("string"))


def _to_hex(payload: Column) -> Column:
    return lower(F.hex(payload))
