"""Community detection and k-core decomposition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithlex.operators.friends.network import Network
from kithlex.operators.graph.chains import contract_chains
from kithlex.operators.skew import skew_join
from kithlex.settings import BROADCAST_ROWS
from kithlex.storage.scratch import IterationState

LABEL_PROPAGATION_ROUNDS = 10

# Number of iterations to run in one Spark job before materializing the state.
ITERATIONS_PER_JOB = 5

# Users with at most this core number form the periphery: chains, trees and sparse cycles.
MAX_PERIPHERY_CORE = 3

_CORE_DECREASED = "core_number != before"

# Number of messages that users with a decreased core number will send: one per friend in `tally`.
_N_MESSAGES = (
    f"nvl(sum(if({_CORE_DECREASED}, aggregate(tally.n, 0L, (a, b) -> a + b), 0)), 0)"
)


def detect_communities(
    network: Network,
    n_iterations: int = LABEL_PROPAGATION_ROUNDS,
    min_partitions: int | None = None,
) -> DataFrame:
    """Return `user_id`, `community_id` and `community_size` using synchronous label propagation.

    Each user starts with their own id as the label. In each iteration, every user adopts the most
    frequent label among themselves and their friends, with ties going to the smallest label.
    `min_partitions` is passed to `Network.by_receiver` to parallelize the aggregation.
    """
    labels = network.degrees.selectExpr("user_id", "user_id AS community_id")
    state = IterationState()
    for iteration in range(1, n_iterations + 1):
        labels = (
            network.send(labels)
            .transform(network.by_receiver, min_partitions)
            .groupBy("user_id", "community_id")
            .agg(F.count("*").alias("n"))
            .groupBy("user_id")
            .agg(
                F.expr("min_by(community_id, struct(-n, community_id)) AS community_id")
            )
        )
        if iteration % ITERATIONS_PER_JOB == 0 or iteration == n_iterations:
            labels, _ = state.advance(labels)
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    labels_with_sizes = skew_join(labels, sizes, ["community_id"])
    return labels_with_sizes.select("user_id", "community_id", "community_size")


def compute_core_numbers(network: Network) -> DataFrame:
    """Return `user_id`, `n_friends` and `core_number` using k-core decomposition.

    The core number is the largest k for which the user belongs to a subgraph of minimum degree k.
    Estimates start at the degree. Each iteration reduces a user's estimate to the h-index of their
    friends' estimates: the largest k such that k friends have an estimate of at least k. The
    values are exact once an iteration changes nothing. Each user keeps a histogram of their
    friends' estimates, so after the first iteration only changed estimates are sent to friends.

    All users in a chain have the same core number, so each chain is contracted to a single user.
    A decrease cannot affect users whose estimate was higher, so once changes are confined to the
    periphery, only the periphery is processed. Most iterations update very few users, and process
    only those users and their friends.
    """
    contracted, representatives = contract_chains(network)
    cores = contracted.degrees.toDF("user_id", "core_number")
    cores = _converge_core_numbers(contracted, cores, contracted.max_degree).toDF(
        "stand_in", "core_number"
    )
    users = network.degrees.join(representatives, "user_id", "left")
    users = users.withColumn("stand_in", F.coalesce("stand_in", "user_id"))
    return skew_join(users, cores, ["stand_in"], "left").selectExpr(
        "user_id", "n_friends", "coalesce(core_number, 2) AS core_number"
    )


def _converge_core_numbers(
    network: Network, cores: DataFrame, max_active_core: int
) -> DataFrame:
    """Iterate until the core numbers converge. Values above `max_active_core` are already final."""
    max_changed_core = F.expr("max(if(core_number < before, before, 0))")
    # Treat each initial estimate as a change from 0, so every user sends in the first iteration.
    estimates = cores.selectExpr(
        "*", "0L AS before", "array(struct(0L AS level, 0L AS n)) AS tally"
    )
    state = IterationState()
    metrics = {"n_messages": network.n_arcs}
    broadcast_limit = min(BROADCAST_ROWS.get(network.spark), network.n_users // 2)
    while True:
        if metrics["n_messages"] < broadcast_limit:
            estimates = _update_cores_incrementally(
                network, estimates, max_active_core, broadcast_limit
            )
        else:
            for _ in range(ITERATIONS_PER_JOB):
                estimates = _run_core_iteration(
                    network, network.send(estimates, _CORE_DECREASED), max_active_core
                )
        estimates, metrics = state.advance(
            estimates, highest=max_changed_core, n_messages=F.expr(_N_MESSAGES)
        )
        cores = estimates.select("user_id", "core_number")
        if not metrics["highest"]:
            return cores
        if metrics["highest"] <= MAX_PERIPHERY_CORE < max_active_core:
            return _converge_periphery(network, cores)


def _update_cores_incrementally(
    network: Network, estimates: DataFrame, max_active_core: int, broadcast_limit: int
) -> DataFrame:
    """Update core numbers only for users affected by a change.

    Stops on convergence, or when the message or active user count reaches `broadcast_limit`.
    The histograms of inactive users are scanned in each iteration, but not shuffled or written.
    """
    active_users = estimates.where(_CORE_DECREASED)
    state = IterationState()
    inactive_users = estimates.where(f"NOT {_CORE_DECREASED}")
    while True:
        changed_users = F.broadcast(active_users.where(_CORE_DECREASED).drop("tally"))
        updates = network.arcs.join(changed_users, "user_id").selectExpr(
            "false AS own", "friend_id AS user_id", "core_number", "before"
        )
        newly_active_users = inactive_users.join(
            F.broadcast(updates.select("user_id")), "user_id", "left_semi"
        )
        self_messages = active_users.unionByName(newly_active_users).withColumn(
            "own", F.lit(True)
        )
        active_users, metrics = state.advance(
            _run_core_iteration(
                network,
                self_messages.unionByName(updates, allowMissingColumns=True),
                max_active_core,
            ),
            n_messages=F.expr(_N_MESSAGES),
            n_users=F.count("*"),
        )
        inactive_users = estimates.join(
            F.broadcast(active_users.select("user_id")), "user_id", "left_anti"
        )
        if not metrics["n_messages"] or max(metrics.values()) >= broadcast_limit:
            return inactive_users.unionByName(active_users)


def _converge_periphery(network: Network, cores: DataFrame) -> DataFrame:
    in_periphery = F.col("core_number") <= MAX_PERIPHERY_CORE
    periphery = Network.from_links(network.arcs_of(cores.where(in_periphery)))
    converged_cores = _converge_core_numbers(periphery, cores, MAX_PERIPHERY_CORE)
    return cores.where(~in_periphery).unionByName(converged_cores.where(in_periphery))


def _run_core_iteration(
    network: Network, messages: DataFrame, max_active_core: int
) -> DataFrame:
    """Run one k-core iteration.

    A user's `tally` is a histogram with the number of friends (`n`) at each estimate (`level`).
    The window and histogram have one entry per distinct level: at most 2 * sqrt(m) for m edges.
    """
    histogram_delta = "array(struct(core_number AS level, 1L AS n), struct(before AS level, -1L AS n))"
    support_window = Window.partitionBy("user_id").orderBy(F.desc("level"))
    return (
        messages.withColumn("tally", F.when(F.col("own"), F.col("tally")))
        .transform(network.by_receiver)
        .selectExpr(
            "user_id",
            "own",
            "core_number",
            f"inline(coalesce(tally, {histogram_delta}))",
        )
        .groupBy("user_id", "level")
        .agg(F.sum("n").alias("n"), F.expr("max(if(own, core_number, 0)) AS before"))
        .withColumn("support", F.sum("n").over(support_window))
        .groupBy("user_id")
        .agg(
            F.expr("max(least(level, support)) AS core_number"),
            F.max("before").alias("before"),
            F.expr("collect_list(struct(level, n)) FILTER (WHERE n > 0) AS tally"),
        )
        .withColumn(
            "core_number",
            F.expr(f"if(before > {max_active_core}, before, core_number)"),
        )
    )
