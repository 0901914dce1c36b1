"""Parse IPv4 and IPv6 address columns."""

import ipaddress

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_ADDRESS_SCHEMA = StructType(
    [
        StructField("text", StringType()),
        StructField("version", IntegerType()),
        StructField("bits", StringType()),
    ]
)


def _parse_ip_address(raw: str | None) -> tuple:
    try:
        address = ipaddress.ip_address(raw)
    except ValueError:
        return None, None, None
    if getattr(address, "scope_id", None):
        return None, None, None
    ipv4_mapped = getattr(address, "ipv4_mapped", None)
    canonical = str(address) if ipv4_mapped is None else f"::ffff:{ipv4_mapped}"
    return (
        canonical,
        address.version,
        format(int(address), f"0{address.max_prefixlen}b"),
    )


@F.pandas_udf(_ADDRESS_SCHEMA)
def parse_address(raw: pd.Series) -> pd.DataFrame:
    """Parse an IP address into its canonical ``text`` (RFC 5952), ``version`` and ``bits``.

    ``bits`` is a string of 32 or 128 binary digits, so a network prefix is a string prefix. All fields are null if the
    address is invalid or has a zone ID.
    """
    return pd.DataFrame(
        [_parse_ip_address(text) for text in raw],
        columns=_ADDRESS_SCHEMA.names,
        dtype=object,
    )
