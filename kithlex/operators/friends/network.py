"""Undirected friendship graph with skew handling for hubs (high-degree users)."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS, explode_both_directions
from kithlex.operators.friends.links import friendships
from kithlex.operators.partners import Lists
from kithlex.operators.ranking import concat_sorted_ids, concat_sorted_ids_parallel
from kithlex.operators.skew import HotKeys, spread
from kithlex.settings import HOT_KEY_ROWS, SHORT_LIST_SIZE
from kithlex.storage.scratch import materialize, materialize_with_metrics

WeightFunction = Callable[[Column], Column]


def unit_weight(_n_friends: Column) -> Column:
    """Return a weight of 1 for every mutual friend, regardless of degree."""
    return F.lit(1).cast("long")


class Network:
    """A materialized friendship graph with lazily computed derived tables.

    Attributes:
        edges: one row per friendship, with `user_a` < `user_b`.
        arcs: directed edges (`user_id`, `friend_id`), one per direction of each friendship.
        degrees: `user_id` and `n_friends` for each user with at least one friend.
        hubs: hot keys for users with too many friends to process in a single task.
    """

    def __init__(self, edges: DataFrame):
        self.spark = edges.sparkSession
        self.edges = materialize(edges.select(PAIR_COLUMNS))
        self.arcs = self.edges.select(
            explode_both_directions(*PAIR_COLUMNS, names=("user_id", "friend_id"))
        )
        self.degrees, metrics = materialize_with_metrics(
            self.arcs.groupBy("user_id").agg(F.count("*").alias("n_friends")),
            n_users=F.count("*"),
            n_arcs=F.sum("n_friends"),
            max_degree=F.max("n_friends"),
        )
        self.n_users: int = metrics["n_users"]
        self.n_arcs: int = metrics["n_arcs"] or 0
        self.max_degree: int = metrics["max_degree"] or 0
        self.hubs = HotKeys()
        if self.max_degree > HOT_KEY_ROWS.get(self.spark):
            self.hubs = HotKeys.find(self.degrees, ["user_id"], load="n_friends")

    @classmethod
    def from_links(cls, links: DataFrame) -> "Network":
        """Build a network by cleaning a raw edge table with `user_id` and `friend_id`."""
        return cls(friendships(links))

    @classmethod
    def around(cls, edges: DataFrame, users: DataFrame) -> "Network":
        """Build the subgraph of edges incident to `users` or their friends.

        Recommendations for `users` depend only on this subgraph. `edges` may contain duplicates
        and is scanned several times.
        """
        neighborhood = materialize(get_users_and_friends(edges, users))
        return cls.from_links(_get_outgoing_arcs(edges, neighborhood))

    @cached_property
    def edges_with_degrees(self) -> DataFrame:
        """`edges` with the degree of each endpoint as `degree_a` and `degree_b`."""
        edges = self.hubs.join(
            self.edges, self.degrees.toDF("user_a", "degree_a"), ["user_a"]
        )
        return self.hubs.join(
            edges, self.degrees.toDF("user_b", "degree_b"), ["user_b"]
        )

    def arcs_of(self, users: DataFrame) -> DataFrame:
        """Join `users` to their outgoing `arcs` on `user_id`, keeping all columns."""
        return self.hubs.join(self.arcs, users, ["user_id"])

    def split_arcs(self, degree_threshold: int) -> tuple[DataFrame, DataFrame | None]:
        """Split arcs into those of users with at most `degree_threshold` friends and the rest.

        The second DataFrame includes `n_friends`, and is None if no user exceeds the threshold.
        """
        if self.max_degree <= degree_threshold:
            return self.arcs, None
        high_degree_users = self.degrees.where(f"n_friends > {degree_threshold}")
        low_degree_arcs = self.hubs.join(
            self.arcs, high_degree_users, ["user_id"], "left_anti"
        )
        return low_degree_arcs, self.arcs_of(high_degree_users)

    def friend_lists(
        self, weight: WeightFunction = unit_weight, short_size: int | None = None
    ) -> Lists:
        """Build adjacency lists weighted by degree, excluding existing friends as candidates."""
        low_degree_arcs, high_degree_arcs = self.split_arcs(
            short_size or SHORT_LIST_SIZE.get(self.spark)
        )
        if high_degree_arcs is not None:
            high_degree_arcs = high_degree_arcs.withColumn("list_id", F.col("user_id"))
        return build_lists_from_arcs(
            low_degree_arcs, high_degree_arcs, weight, max_load=self.n_arcs
        )

    def friends_as_text(self) -> DataFrame:
        """Return `user_id` and `friends`, a comma-separated string of ascending friend ids."""
        low_degree_arcs, high_degree_arcs = self.split_arcs(
            HOT_KEY_ROWS.get(self.spark)
        )
        formatted = low_degree_arcs.groupBy("user_id").agg(
            concat_sorted_ids("friend_id").alias("friends")
        )
        if high_degree_arcs is None:
            return formatted
        return formatted.unionByName(
            concat_sorted_ids_parallel(
                high_degree_arcs, ["user_id"], "friend_id", "friends"
            )
        )

    def send(self, values: DataFrame, to_friends_if: str = "true") -> DataFrame:
        """Send each row of `values` as a message to its `user_id` and all of that user's friends.

        In the result, `user_id` is the receiver and `own` flags the self-message, which lets an
        iteration carry its state forward without scanning it twice. Rows that fail the SQL
        predicate `to_friends_if` produce only the self-message.
        """
        receivers_expr = (
            f"if({to_friends_if}, audience, array_intersect(audience, array(user_id)))"
        )
        payload_columns = [name for name in values.columns if name != "user_id"]
        # Force a sort-merge join: Spark cannot size vectors or sketches and might broadcast them.
        return (
            self.hubs.join(self._audiences, values.hint("merge"), ["user_id"])
            .selectExpr(
                f"explode({receivers_expr}) AS receiver", "user_id", *payload_columns
            )
            .selectExpr(
                "receiver = user_id AS own", "receiver AS user_id", *payload_columns
            )
        )

    def by_receiver(
        self, messages: DataFrame, min_partitions: int | None = None
    ) -> DataFrame:
        """Repartition the output of `send` by `user_id` so successive aggregations share a shuffle.

        If the network has hubs, return the messages unchanged. Each aggregation then keeps its
        own shuffle, along with the partial aggregation that reduces a hub's rows.
        The shared shuffle has at least `min_partitions` partitions; by default Spark decides.
        """
        if self.hubs:
            return messages
        if min_partitions is None:
            return messages.repartition("user_id")
        return spread(messages, "user_id", at_least=min_partitions)

    @cached_property
    def _audiences(self) -> DataFrame:
        """Each user's receivers (the user and their friends), chunked into bounded arrays."""
        chunk_size = SHORT_LIST_SIZE.get(self.spark)
        low_degree_arcs, high_degree_arcs = self.split_arcs(chunk_size)
        self_loops = self.degrees.selectExpr("user_id", "user_id AS friend_id")
        arcs = low_degree_arcs.unionByName(self_loops).withColumn("chunk", F.lit(0))
        if high_degree_arcs is not None:
            chunk_expr = (
                f"int(pmod(hash(friend_id), ceil(n_friends / {chunk_size}))) AS chunk"
            )
            arcs = arcs.unionByName(
                high_degree_arcs.selectExpr("user_id", "friend_id", chunk_expr)
            )
        chunks = spread(arcs, "user_id", "chunk").groupBy("user_id", "chunk")
        return materialize(
            chunks.agg(F.collect_list("friend_id").alias("audience")).drop("chunk")
        )


def get_users_and_friends(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct `user_id` values of `users` and their friends in `edges`."""
    return (
        users.select("user_id")
        .union(_get_outgoing_arcs(edges, users).select("friend_id"))
        .distinct()
    )


def _get_outgoing_arcs(edges: DataFrame, users: DataFrame) -> DataFrame:
    arcs = edges.select(
        explode_both_directions(*PAIR_COLUMNS, names=("user_id", "friend_id"))
    )
    return arcs.join(users, "user_id", "left_semi")


def build_lists_from_arcs(
    low_degree_arcs: DataFrame,
    high_degree_arcs: DataFrame | None,
    weight: WeightFunction,
    max_load: int,
) -> Lists:
    """Build friend lists from `Network.split_arcs` output. `high_degree_arcs` needs a `list_id`."""
    adjacency_lists = (
        spread(low_degree_arcs, "user_id")
        .groupBy("user_id")
        .agg(F.collect_list("friend_id"))
    )
    exclusions = materialize(adjacency_lists.toDF("member", "partners"))
    short_lists = exclusions.where("size(partners) > 1").select(
        F.col("partners").alias("members"), weight(F.size("partners")).alias("weight")
    )
    if high_degree_arcs is None:
        return Lists(short_lists, None, exclusions, max_load)
    long_lists = high_degree_arcs.select(
        "list_id",
        F.col("n_friends").alias("list_size"),
        weight(F.col("n_friends")).alias("weight"),
        F.col("friend_id").alias("member"),
        F.lit(1).cast("long").alias("copies"),
    )
    high_degree_exclusions = high_degree_arcs.selectExpr(
        "user_id AS member", "array(friend_id) AS partners"
    )
    return Lists(
        short_lists,
        long_lists,
        exclusions.unionByName(high_degree_exclusions),
        max_load,
    )
