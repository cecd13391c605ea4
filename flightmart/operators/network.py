"""Route-network analyses: shortest hop counts, airport rank and connected groups.

The network's nodes are the airports of ``airports_data`` and its edges are
derived from ``flights`` with a partial aggregation, so the graph is at most
airports x airports whatever the number of flights. The iterative
algorithms run as DataFrame joins and aggregations; every few rounds the
state is checkpointed to the session's shared checkpoint folder, which cuts
the lineage and lets a lost executor recompute only the last rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.session import shared_dir

DAMPING = 0.85            # probability of following a route in the random walk
RANK_TOLERANCE = 1e-12    # stop when no rank moves by more than this share of itself in a block
RANK_BLOCK = 5            # rounds between checkpoints, convergence checks and extrapolation
MAX_RANK_ROUNDS = 500


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def route_edges(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Directed edges ``src, dst, weight`` between different known airports."""
    codes = airports.select("airport_code").distinct()
    e = flights.where(F.col("departure_airport") != F.col("arrival_airport")).groupBy(
        F.col("departure_airport").alias("src"), F.col("arrival_airport").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    e = e.join(codes.withColumnRenamed("airport_code", "src"), "src", "left_semi")
    return e.join(codes.withColumnRenamed("airport_code", "dst"), "dst", "left_semi").select("src", "dst", "weight")


def route_hops(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Fewest flights from each airport to each reachable other airport.

    Breadth-first search for all sources at once: each round extends the
    newest (source, airport) pairs by one edge and keeps the pairs not seen
    before, until no new pair appears.
    """
    edges = _checkpoint(route_edges(flights, airports).select("src", "dst"))
    frontier = edges.select(F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"),
                            F.lit(1).alias("hops"))
    seen = _checkpoint(frontier)
    frontier = seen
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(edges, frontier.to_airport == edges.src)
                .select("from_airport", F.col("dst").alias("to_airport"))
                .where(F.col("from_airport") != F.col("to_airport")).distinct())
        new = _checkpoint(step.join(seen, ["from_airport", "to_airport"], "left_anti")
                          .withColumn("hops", F.lit(hops)))
        if new.isEmpty():
            return seen.select("from_airport", "to_airport", F.col("hops").cast("int"))
        # A union of checkpointed rounds: its lineage is one short step per round.
        seen = seen.unionByName(new)
        frontier = new


def airport_rank(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Random-walk rank of every airport, weighted by flight counts (ranks sum to 1).

    The rank solves ``r = s + d * r P`` where ``s`` (teleport plus the mass
    of airports without departures, spread evenly) is the same for every
    airport. So ``r`` is proportional to the solution of ``u = 1 + d * u P``,
    which needs no global sum per round: each round is one broadcast join
    with the transition shares and one aggregation by airport. The ranks
    are ``u`` scaled to sum to 1 at the end.

    Every few rounds the state is checkpointed and the shrink factor of the
    last two rounds measured; once it is steady, the slowest mode is
    stepped over by its geometric tail, which cuts the rounds needed about
    fourfold on route networks.
    """
    nodes = _checkpoint(airports.select("airport_code").distinct())
    edges = route_edges(flights, airports)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    share = _checkpoint(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    base = nodes.select("airport_code", F.lit(0.0).alias("flow"))
    u = nodes.select("airport_code", F.lit(1.0).alias("u"))
    rounds, ratio = 0, None
    while rounds < MAX_RANK_ROUNDS:
        trail = [u]
        for _ in range(RANK_BLOCK):
            flow = u.join(share, u.airport_code == share.src).select(
                F.col("dst").alias("airport_code"), (F.col("u") * F.col("p")).alias("flow"))
            u = base.unionByName(flow).groupBy("airport_code").agg(
                (F.lit(1.0) + F.lit(DAMPING) * F.sum("flow")).alias("u"))
            trail = (trail + [u])[-3:]
        rounds += RANK_BLOCK
        a, b, c = (t.withColumnRenamed("u", n) for t, n in zip(trail, "abc"))
        step = _checkpoint(a.join(b, "airport_code").join(c, "airport_code"))
        moved, last, before = step.agg(
            F.max(F.abs(F.col("c") - F.col("b")) / F.col("c")),
            F.max(F.abs(F.col("c") - F.col("b"))),
            F.max(F.abs(F.col("b") - F.col("a")))).first()
        if moved is not None and moved < RANK_TOLERANCE:
            u = step.select("airport_code", F.col("c").alias("u"))
            break
        # When the last rounds shrink by a steady factor, one mode dominates
        # what is left; stepping by its geometric tail removes it. This only
        # moves the starting point of later rounds (the fixed point is
        # unique), so the result is the same with or without it.
        now = last / before if before else None
        steady = now is not None and ratio is not None and now < 1 and abs(now - ratio) < 1e-3 * now
        jump = now / (1.0 - now) if steady else 0.0
        u = step.select("airport_code", (F.col("c") + (F.col("c") - F.col("b")) * F.lit(jump)).alias("u"))
        ratio = None if steady else now
    else:
        raise RuntimeError(f"the rank did not settle within {MAX_RANK_ROUNDS} rounds")
    total = u.agg(F.sum("u")).first()[0]
    return u.select("airport_code", (F.col("u") / F.lit(total)).alias("rank"))


def connected_airport_groups(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Connected groups of airports linked by flights in either direction.

    Label propagation: every airport starts with its own code and repeatedly
    takes the smallest label among itself and its neighbours until no label
    changes. ``group_id`` is the smallest code in the group.
    """
    e = route_edges(flights, airports).select("src", "dst")
    links = _checkpoint(e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
                                          .distinct())
    labels = _checkpoint(airports.select("airport_code").distinct().withColumn("group_id", F.col("airport_code")))
    while True:
        offered = labels.join(links, labels.airport_code == links.src).select(
            F.col("dst").alias("airport_code"), F.col("group_id").alias("offer"))
        nxt = (labels.join(offered.groupBy("airport_code").agg(F.min("offer").alias("offer")), "airport_code", "left")
               .select("airport_code", F.least("group_id", F.coalesce("offer", "group_id")).alias("group_id"),
                       F.col("group_id").alias("before")))
        nxt = _checkpoint(nxt)
        if nxt.where(F.col("group_id") != F.col("before")).isEmpty():
            labels = nxt.select("airport_code", "group_id")
            break
        labels = nxt.select("airport_code", "group_id")
    size = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(size, "group_id").select("airport_code", "group_id", "group_size")
