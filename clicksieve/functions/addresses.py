"""Column expressions for IPv4 address strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.functions import ColumnOrName, to_column
from clicksieve.functions.times import floor_divide

# Network prefixes for senders that have a numeric ID instead of an IP address.
USER_NETWORK = "172.10"
BOT_NETWORK = "172.20"

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def id_to_ip(sender_id: ColumnOrName, network: str = USER_NETWORK) -> Column:
    """Map each non-negative ID to a unique address string, valid IPv4 for IDs below 65,280."""
    high = floor_divide(sender_id, 255)
    low = F.pmod(sender_id, 255)
    return F.concat(
        F.lit(f"{network}."), high.cast("string"), F.lit("."), low.cast("string")
    )


def is_ipv4(ip: ColumnOrName) -> Column:
    """Return true for a dotted-decimal IPv4 address without padding, leading zeros or a port."""
    return to_column(ip).rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z")


def subnet_24(ipv4: ColumnOrName) -> Column:
    """Return the /24 subnet of a valid IPv4 address, such as ``192.0.2.0/24``."""
    return F.concat(F.substring_index(ipv4, ".", 3), F.lit(".0/24"))
