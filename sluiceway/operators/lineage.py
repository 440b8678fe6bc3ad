"""Table lineage graph, with an edge from each table a job reads to each table it writes.

All public functions take ``accesses``: one row per string ``job`` and bigint ``node``, with the
flags ``reads`` and ``writes``. A job that both reads and writes many tables is kept as a single
*hub* instead of being expanded into an edge for every input-output pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators import graphs
from sluiceway.operators.joins import SkewedJoinSide, skew_join
from sluiceway.session import cut_and_measure, cut_lineage

# A job with at most this many inputs or outputs produces at most this many edges per access.
NARROW_SIDE = 8


def find_lineage_components(accesses: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's smallest node (``family``) and ``size``."""
    accesses = cut_lineage(accesses)
    # All tables of a job that reads and writes are connected, so a star around one is enough.
    star_centres = (
        accesses.groupBy("job")
        .agg(
            F.min(F.when(F.col("writes"), F.col("node"))).alias("dst"),
            F.bool_or("reads").alias("fed"),
        )
        .filter(F.col("fed") & F.col("dst").isNotNull())
    )
    io_accesses = accesses.filter(F.col("reads") | F.col("writes"))
    star_edges = (
        skew_join(io_accesses, star_centres, ["job"], "left")
        .filter("fed")
        .select("node", "dst")
    )
    self_loops = accesses.select("node", F.col("node").alias("dst"))
    edges = cut_lineage(
        star_edges.union(self_loops).distinct().withColumnRenamed("node", "src")
    )
    labels = graphs.connected_components(edges)
    sizes = labels.groupBy("component").agg(
        F.min("node").alias("family"), F.count("*").alias("size")
    )
    return skew_join(labels, sizes, ["component"], "left").select(
        "node", "family", "size"
    )


def compute_lineage_depths(accesses: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its nearest source (``origin``) and ``distance`` in hops.

    A source has downstream tables but no upstream ones. Both columns are null for nodes that are
    unreachable from any source.
    """
    links, hubs = _split_edges_and_hubs(accesses)
    tables = cut_lineage(_get_linked_tables(links, hubs))
    edges = links.withColumn("cost", F.lit(1))
    if hubs is not None:
        hub_id = _hash_hub_id(hubs, tables)
        edges = edges.union(hubs.filter("reads").select("node", hub_id, F.lit(0)))
        edges = edges.union(hubs.filter("writes").select(hub_id, "node", F.lit(1)))
    sources = tables.filter(~F.col("fed")).select("node", F.col("node").alias("origin"))
    return tables.select("node").join(
        graphs.find_nearest_origins(edges, sources), "node", "left"
    )


def ranks(accesses: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the upstream PageRank ``score`` and out-degree (``feeds``) of each linked ``node``."""
    links, hubs = _split_edges_and_hubs(accesses)
    routes = _routes(links, hubs)
    downstream = _FlowPropagator(routes, "src", "dst")
    upstream = _FlowPropagator([route[::-1] for route in routes], "dst", "src")
    unit_amounts = cut_lineage(
        _get_linked_tables(links, hubs).select("node", F.lit(1).alias("amount"))
    )
    degrees = cut_lineage(
        downstream.carry(unit_amounts)
        .withColumnRenamed("amount", "fan_out")
        .unionByName(upstream.carry(unit_amounts), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.zeroifnull(F.sum("fan_out")).alias("fan_out"),
            F.zeroifnull(F.sum("amount")).alias("feeds"),
        )
    )
    scores = graphs.page_rank(degrees, upstream.carry, iterations, damping)
    return scores.join(degrees.select("node", "feeds"), "node")


def _split_edges_and_hubs(accesses: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the distinct ``(src, dst)`` edges of non-hub jobs, and the hubs' accesses if any."""
    accesses = cut_lineage(accesses)
    hub_jobs = (
        accesses.groupBy("job")
        .agg(F.count_if("reads").alias("inputs"), F.count_if("writes").alias("outputs"))
        .filter(F.least("inputs", "outputs") > NARROW_SIDE)
    )
    hub_jobs, metrics = cut_and_measure(hub_jobs.select("job"), jobs=F.count("*"))
    hubs = None
    if metrics["jobs"]:
        hubs = cut_lineage(skew_join(accesses, hub_jobs, ["job"], "left_semi"))
        accesses = skew_join(accesses, hub_jobs, ["job"], "left_anti")
    inputs = accesses.filter("reads").select("job", F.col("node").alias("src"))
    outputs = accesses.filter("writes").select("job", F.col("node").alias("dst"))
    links = skew_join(inputs, outputs, ["job"]).filter(F.col("src") != F.col("dst"))
    return cut_lineage(links.select("src", "dst").distinct()), hubs


def _get_linked_tables(links: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Return every ``node`` that has an edge, and whether it has an incoming one (``fed``)."""
    endpoints = links.select(F.col("src").alias("node"), F.lit(False).alias("fed"))
    endpoints = endpoints.union(links.select("dst", F.lit(True)))
    if hubs is not None:
        endpoints = endpoints.union(
            hubs.filter(F.col("reads") | F.col("writes")).select("node", "writes")
        )
    return endpoints.groupBy("node").agg(F.max("fed").alias("fed"))


def _hash_hub_id(hubs: DataFrame, tables: DataFrame) -> Column:
    """Hash ``job`` to a node id that is verified not to collide with any table or other hub."""
    jobs = hubs.select("job").distinct()
    for seed in count():
        hub_id = F.xxhash64("job", F.lit(seed))
        id_counts = (
            tables.select("node").union(jobs.select(hub_id)).groupBy("node").count()
        )
        if id_counts.filter(F.col("count") > 1).isEmpty():
            return hub_id


def _routes(links: DataFrame, hubs: DataFrame | None) -> list[list[DataFrame]]:
    """Build chains of ``(src, dst, weight)`` tables that together cover every edge exactly once.

    Direct edges form a single-hop route. Tables read, or written, by the same set of hubs form an
    equivalence class. The hub route goes from a table to its class, then to the classes that share
    a hub with it, and finally to their tables.
    """
    unit_weight = F.lit(1).alias("weight")
    if hubs is None:
        return [[links.select("src", "dst", unit_weight)]]
    src_classes = _group_tables_by_hubs(hubs, "reads", "src")
    dst_classes = _group_tables_by_hubs(hubs, "writes", "dst")

    def get_job_classes(classes: DataFrame, flag_column: str, end: str) -> DataFrame:
        representatives = classes.filter(F.col(end) == F.col(f"{end}_class")).select(
            F.col(end).alias("node")
        )
        class_accesses = skew_join(
            hubs.filter(flag_column), representatives, ["node"], "left_semi"
        )
        return cut_lineage(
            class_accesses.select("job", F.col("node").alias(f"{end}_class"))
        )

    # On each side a job has at most one class per table, and just one if no other hub overlaps it.
    class_keys = ["src_class", "dst_class"]
    job_classes = get_job_classes(src_classes, "reads", "src"), get_job_classes(
        dst_classes, "writes", "dst"
    )
    class_edges = cut_lineage(
        skew_join(*job_classes, ["job"]).select(*class_keys).distinct()
    )

    # The hub route can introduce self-loops, so cancel them with negative-weight edges.
    self_loops = src_classes.select("src", F.col("src").alias("dst"), F.lit(-1))
    edges = skew_join(
        links.select("src", "dst", unit_weight).union(self_loops),
        src_classes,
        ["src"],
        "left",
    )
    edges = cut_lineage(
        skew_join(edges, dst_classes, ["dst"], "left", sample_from=links)
    )
    flagged_edges = skew_join(
        edges, class_edges.withColumn("through_hub", F.lit(True)), class_keys, "left"
    )
    direct_edges = flagged_edges.filter(
        F.col("through_hub").isNull() == (F.col("weight") > 0)
    )
    hub_route = [
        src_classes.select("src", F.col("src_class").alias("dst"), unit_weight),
        class_edges.toDF("src", "dst").select("*", unit_weight),
        dst_classes.select(F.col("dst_class").alias("src"), "dst", unit_weight),
    ]
    return [[cut_lineage(direct_edges.select("src", "dst", "weight"))], hub_route]


class _FlowPropagator:
    """Propagates amounts along routes, from each hop's ``start`` column to its ``end`` column."""

    def __init__(self, routes: list[list[DataFrame]], start: str, end: str) -> None:
        renames = {start: "node", end: "receiver"}
        self._routes = [
            [SkewedJoinSide(hop.withColumnsRenamed(renames), ["node"]) for hop in route]
            for route in routes
        ]

    def carry(self, amounts: DataFrame) -> DataFrame:
        """Return rows of ``node`` and ``amount`` that sum to the total each node receives."""
        return reduce(
            DataFrame.union, (self._along(route, amounts) for route in self._routes)
        )

    @staticmethod
    def _along(route: list[SkewedJoinSide], amounts: DataFrame) -> DataFrame:
        for hop in route:
            if hop is not route[0]:
                amounts = amounts.groupBy("node").agg(F.sum("amount").alias("amount"))
            matched = hop.join(amounts, "left").filter(F.col("amount").isNotNull())
            amounts = matched.selectExpr(
                "receiver AS node", "amount * weight AS amount"
            )
        return amounts


def _group_tables_by_hubs(hubs: DataFrame, flag_column: str, end: str) -> DataFrame:
    """Map each hub input (or output) to the smallest table read (or written) by the same hubs.

    Hub sets are compared by a 128-bit digest, so they are never collected into a list.
    """
    digest_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "job")).alias(half)
        for half in ("high", "low")
    ]
    tables = cut_lineage(
        hubs.filter(flag_column).groupBy(F.col("node").alias(end)).agg(*digest_halves)
    )
    representatives = tables.groupBy("high", "low").agg(
        F.min(end).alias(f"{end}_class")
    )
    return cut_lineage(
        skew_join(tables, representatives, ["high", "low"], "left").drop("high", "low")
    )
