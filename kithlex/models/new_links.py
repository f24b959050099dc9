"""Link prediction for friend-of-friend pairs, trained on the network's own history."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.ids import PAIR_COLUMNS
from kithlex.operators.friends.links import get_dated_friendships, split_at_cutoff
from kithlex.operators.friends.network import Network
from kithlex.operators.friends.pairs import find_candidate_pairs
from kithlex.storage.scratch import materialize

# Friendships formed in this window before the cutoff provide the positive training labels.
LABEL_WINDOW = timedelta(days=184)

FEATURES = (
    "ln(mutual_count)",
    "ln(adamic_adar)",
    "ln(resource_share)",
    "ln(smallest_list)",
    "ln(least(degree_a, degree_b))",
    "ln(greatest(degree_a, degree_b))",
    "mutual_count / (degree_a + degree_b - mutual_count)",
    "mutual_count / least(degree_a, degree_b)",
)


def _build_labeled_pairs(dated_edges: DataFrame, as_of: datetime) -> DataFrame:
    """Build features for the candidate pairs at `as_of`.

    The `became_friends` label is true if the pair is linked later in `dated_edges`.
    """
    existing_edges, new_edges = split_at_cutoff(dated_edges, as_of)
    return (
        find_candidate_pairs(Network(existing_edges))
        .join(
            new_edges.selectExpr(*PAIR_COLUMNS, "true AS became_friends"),
            PAIR_COLUMNS,
            "left",
        )
        .selectExpr(
            *PAIR_COLUMNS,
            "mutual_count",
            "became_friends IS NOT NULL AS became_friends",
            f"array({', '.join(FEATURES)}) AS features",
        )
        .withColumn("features", array_to_vector(F.col("features")))
    )


def train(dated_edges: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit and save a model using only data from before the cutoff.

    Features come from a snapshot of the network `LABEL_WINDOW` before the cutoff. Labels indicate
    which candidate pairs had become friends by the cutoff.
    """
    history, _ = split_at_cutoff(dated_edges, cutoff)
    examples = _build_labeled_pairs(history, cutoff - LABEL_WINDOW).selectExpr(
        "features", "double(became_friends) AS label"
    )
    # Add one all-zero example per class so the fit is defined for a network with no history.
    dummy_examples = dated_edges.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), len(FEATURES))).alias("features"),
        F.col("id").cast("double").alias("label"),
    )
    estimator = LogisticRegression(regParam=1e-5, maxIter=30, tol=1e-5)
    estimator.fit(materialize(examples.unionByName(dummy_examples))).save(model_path)


def score(dated_edges: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Return candidate pairs at the cutoff, with `became_friends` and the saved model's `score`."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _build_labeled_pairs(dated_edges, cutoff)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *PAIR_COLUMNS, "mutual_count", "became_friends", probability.alias("score")
    )


def predict_links(links: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Train a model on an edge table, then score its candidate pairs."""
    dated_edges = materialize(get_dated_friendships(links))
    train(dated_edges, cutoff, model_path)
    return score(dated_edges, cutoff, model_path)
