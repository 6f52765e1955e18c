"""IPv4 addresses as dotted text and as 32-bit numbers held in BIGINT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Four dot-separated decimal numbers of 1 to 3 digits and nothing else.
_DOTTED_SHAPE = r"^[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}\z"


def ipv4_number(text: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d, or null unless the text is a readable address."""
    parts = F.split(text, "[.]", -1)
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    number = (octets[0] * F.lit(16777216) + octets[1] * F.lit(65536)
              + octets[2] * F.lit(256) + octets[3])
    return F.when(text.rlike(_DOTTED_SHAPE) & in_range, number)


def ipv4_text(number: Column) -> Column:
    """Canonical dotted form (no leading zeros) of a 32-bit number."""
    return F.concat_ws(
        ".",
        F.shiftright(number, 24).cast("string"),
        (F.shiftright(number, 16) % 256).cast("string"),
        (F.shiftright(number, 8) % 256).cast("string"),
        (number % 256).cast("string"))
