"""Match till IP addresses to store subnets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.network import parse_address
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.expressions import with_columns_once


def parse_store_networks(stores: DataFrame) -> DataFrame:
    """Return ``version``, ``prefix`` (a bit string) and ``owner`` (the lowest store ID) for each valid CIDR block.

    Entries that aren't ``address/length`` with all host bits zero are ignored.
    """
    subnets = stores.select("store_id", F.explode("subnets").alias("cidr")).filter(
        F.col("cidr").rlike(r"\A[^/]+/[0-9]{1,3}\z")
    )
    cidr_blocks = with_columns_once(
        subnets,
        address=parse_address(F.substring_index("cidr", "/", 1)),
        length=F.substring_index("cidr", "/", -1).cast("int"),
    )
    bits = F.col("address.bits")
    prefix_length = F.col("length")
    return (
        cidr_blocks.filter(
            (prefix_length <= F.length(bits))
            & ~F.substr(bits, prefix_length + 1).contains("1")
        )
        .groupBy(
            F.col("address.version").alias("version"),
            F.left(bits, prefix_length).alias("prefix"),
        )
        .agg(F.min("store_id").alias("owner"))
    )


def audit_devices(lane_events: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the canonical form, matching store and audit status of each IP address reported by a lane.

    Uses longest prefix matching. To avoid a cross join, each address is truncated to every prefix length in use (at
    most 129) and equi-joined to the store subnets.
    """
    networks = parse_store_networks(stores)
    lengths = networks.agg(F.collect_set(F.length("prefix"))).scalar()
    devices = with_columns_once(
        lane_events.select("store_id", "lane", "raw_ip").distinct(),
        address=parse_address("raw_ip"),
    )
    prefixes = devices.select(
        "store_id",
        "lane",
        "raw_ip",
        "address.*",
        F.explode_outer(lengths).alias("length"),
    )
    candidates = lookup_join(
        prefixes.withColumn("prefix", F.left("bits", "length")),
        networks,
        ["version", "prefix"],
    )
    match_sort_key = F.when(
        F.col("owner").isNotNull(), F.struct(-F.length("prefix"), "owner")
    )
    status = (
        F.when(F.col("ip").isNull(), "bad_ip")
        .when(F.col("seen_store").isNull(), "unknown_network")
        .when(F.col("seen_store") == F.col("store_id"), "ok")
        .otherwise("wrong_store")
    )
    return (
        candidates.groupBy(
            "store_id",
            "lane",
            "raw_ip",
            F.col("text").alias("ip"),
            F.col("version").alias("ip_version"),
        )
        .agg(F.min(match_sort_key)["owner"].alias("seen_store"))
        .withColumn("status", status)
    )
