"""Topic modeling on per-dataset word counts.

The model is a mixture of multinomials, fitted by expectation maximization (EM) in full passes over
the counts. Both parameter sets are DataFrames: each dataset's topic proportions (`shares`) and each
word's expected count per topic (`uses`). Word probabilities are leave-one-out estimates from the
other datasets, so a dataset's own rare words cannot lock it into its initial assignment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer
from kithlex.operators.ranking import add_running_totals, top_k
from kithlex.operators.skew import HotKeys, split_lookup_join, spread, union_all
from kithlex.operators.words.datasets import count_words_by_dataset
from kithlex.storage.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

NUM_TOPICS = 8
TOP_WORDS_PER_TOPIC = 10
PASSES = 8

# Maximum document frequency. Words in more than this fraction of datasets, or in only one, do not
# discriminate between topics.
MAX_DATASET_SHARE = 0.5

# Additive smoothing: the pseudocount of each word in a topic of average size.
SMOOTHING = 0.25

# Words in a dataset are not independent, so n words have an effective sample size of
# EVIDENCE * sqrt(n).
EVIDENCE = 3

# Weight of the corpus-wide topic proportions added to a dataset's shares before its words are
# attributed to topics.
OPENNESS = 0.2

# Approximate number of word counts that one task collects into arrays.
_MAX_COLLECTED_COUNTS = 4_000_000

# Approximate maximum number of word counts per task in a pass. Each task emits partial sums for
# most words, so smaller tasks would shuffle more data.
_MAX_COUNTS_PER_PASS = 20_000_000


def infer_dataset_topics(
    lines: DataFrame, n_topics: int = NUM_TOPICS, seed: int = 1
) -> DataFrame:
    """Return `dataset`, the 1-based `topic_id`, `topic_share` and the topic's `leading_words`.

    A share is the fraction of the dataset's words attributed to the topic. Every dataset has one
    row per topic, and its shares sum to 1. Datasets with no in-vocabulary words get uniform shares.
    Topics that are not needed to explain the corpus end up with shares near 0.
    """
    datasets, metrics = materialize_with_metrics(
        lines.select("dataset").distinct(), n=F.count("*")
    )
    model = _TopicMixtureModel(
        materialize(count_words_by_dataset(lines, Tokenizer.FOLDED)), metrics["n"]
    )
    shares, word_topic_counts = model.fit(n_topics, seed)
    uniform_shares = f"array_repeat({1 / n_topics}D, {n_topics})"
    return (
        datasets.join(shares, "dataset", "left")
        .selectExpr(
            "dataset",
            f"posexplode(coalesce(shares, {uniform_shares})) AS (topic, topic_share)",
        )
        # Safe to broadcast: there is only one row per topic.
        .join(F.broadcast(_get_top_words_per_topic(word_topic_counts)), "topic", "left")
        .selectExpr("dataset", "topic + 1L AS topic_id", "topic_share", "leading_words")
        .fillna("", ["leading_words"])
    )


class _TopicMixtureModel:
    """Multinomial mixture model fitted by EM over the counts of in-vocabulary words.

    Frequent words account for nearly all counts. These are cached as one row per dataset and are
    not reshuffled: each pass joins in the dataset's shares and broadcasts the word-topic counts.
    Only the counts of the remaining rare words are shuffled.
    """

    def __init__(self, counts: DataFrame, n_datasets: int):
        is_informative = F.col("count").between(2, MAX_DATASET_SHARE * n_datasets)
        vocabulary, metrics = materialize_with_metrics(
            counts.groupBy("word").count().where(is_informative),
            n=F.count("*"),
            total=F.sum("count"),
        )
        self._n_words = metrics["n"]
        self._words = materialize(
            add_running_totals(vocabulary, [], [F.desc("count"), "word"], code="1")
        )
        frequent, *rare = (
            part.select("dataset", "code", "n")
            for part in split_lookup_join(counts, self._words, "word", "count")
        )
        n_counts = metrics["total"] or 0
        parallelism = counts.sparkSession.sparkContext.defaultParallelism
        self._frequent = (
            spread(frequent, "dataset", at_least=n_counts // _MAX_COLLECTED_COUNTS)
            .groupBy("dataset")
            .agg(F.expr("collect_list(struct(int(code) AS code, n)) AS counts"))
            .select("dataset", "counts.code", "counts.n")
            .repartition(
                parallelism * (n_counts // (parallelism * _MAX_COUNTS_PER_PASS) + 1),
                "dataset",
            )
        )
        self._rare = materialize(rare[0]) if rare else None
        self._large = HotKeys.find(self._rare, ["dataset"]) if rare else HotKeys()

    def fit(self, n_topics: int, seed: int) -> tuple[DataFrame, DataFrame]:
        """Fit the model and return `shares` per `dataset` and `uses` per `word`."""
        # Unlike a scratch table, a populated cache preserves its partitioning for the joins.
        self._frequent.persist().count()
        try:
            return self._fit(range(n_topics), seed)
        finally:
            self._frequent.unpersist()

    def _fit(self, topics: range, seed: int) -> tuple[DataFrame, DataFrame]:
        initial_logits = F.array(
            *(F.xxhash64("dataset", F.lit(seed), F.lit(t)) / 2.0**60 for t in topics)
        )
        counts = self._frequent.selectExpr("dataset", "explode(n) AS n")
        if self._rare is not None:
            counts = counts.unionByName(self._rare.drop("code"))
        lengths = counts.groupBy("dataset").agg(F.sum("n").alias("length"))
        dataset_state = IterationState()
        word_state = IterationState()
        shares, _ = dataset_state.advance(
            lengths.withColumn("shares", _softmax(initial_logits))
        )
        for _ in range(PASSES):
            word_probs, _ = self._evidence(shares, topics, word_state)
            log_likelihoods = (
                F.sum(F.col("n") * F.ln(f"chance_{topic}")) for topic in topics
            )
            tempered_logits = F.array(
                *(EVIDENCE * ll / F.sqrt("length") for ll in log_likelihoods)
            )
            dataset_logits = word_probs.groupBy("dataset", "length").agg(
                tempered_logits.alias("shares")
            )
            shares, _ = dataset_state.advance(
                dataset_logits.withColumn("shares", _softmax(F.col("shares")))
            )

        word_probs, word_topic_counts = self._evidence(shares, topics, word_state)
        topic_weights = {
            f"claim_{t}": F.expr(f"chance_{t} * (share_{t} + {OPENNESS}D * size_{t})")
            for t in topics
        }
        weighted = word_probs.withColumns(topic_weights).withColumn(
            "claims", F.expr(" + ".join(topic_weights))
        )
        share_exprs = (
            F.expr(f"sum(n * {weight_col} / claims / length)")
            for weight_col in topic_weights
        )
        shares = weighted.groupBy("dataset").agg(F.array(*share_exprs).alias("shares"))
        counts_by_topic = F.array(*(f"uses_{topic}" for topic in topics)).alias("uses")
        return materialize(shares), word_topic_counts.join(self._words, "code").select(
            "word", counts_by_topic
        )

    def _weighted(self, shares: DataFrame, topics: range) -> list[DataFrame]:
        """Join the frequent and any rare word counts to their dataset's `length` and `share_*`."""
        share_exprs = (f"shares[{topic}] AS share_{topic}" for topic in topics)
        shares = shares.selectExpr("dataset", "length", *share_exprs).hint(
            "shuffle_hash"
        )
        frequent = self._frequent.join(shares, "dataset")
        parts = [frequent.select(*shares.columns, F.inline(F.arrays_zip("code", "n")))]
        if self._rare is not None:
            parts.append(self._large.join(self._rare, shares, ["dataset"]))
        return parts

    def _evidence(
        self, shares: DataFrame, topics: range, state: IterationState
    ) -> tuple[DataFrame, DataFrame]:
        """Estimate leave-one-out word probabilities for each topic.

        Returns the word counts with topic proportions (`size_*`) and word probabilities
        (`chance_*`), and a second DataFrame of expected word-topic counts (`uses_*`).
        """
        frequent, *rare = self._weighted(shares, topics)
        sum_exprs = [
            F.expr(f"sum(n * share_{topic}) AS uses_{topic}") for topic in topics
        ]
        word_topic_counts, topic_totals = state.advance(
            union_all(
                part.groupBy("code").agg(
                    *sum_exprs, F.lit(part is frequent).alias("is_frequent")
                )
                for part in (frequent, *rare)
            ),
            **{
                f"total_{topic}": F.expr(f"1 + nvl(sum(uses_{topic}), 0)")
                for topic in topics
            },
        )
        topic_exprs = []
        for topic in topics:
            proportion = topic_totals[f"total_{topic}"] / sum(topic_totals.values())
            pseudocount = SMOOTHING * len(topics) * proportion
            smoothed_total = (
                topic_totals[f"total_{topic}"] + pseudocount * self._n_words
            )
            topic_exprs += [
                f"{proportion}D AS size_{topic}",
                f"(greatest(uses_{topic} - n * share_{topic}, 0) + {pseudocount}D)"
                f" / ({smoothed_total}D - length * share_{topic}) AS chance_{topic}",
            ]
        parts = [
            frequent.join(F.broadcast(word_topic_counts.where("is_frequent")), "code")
        ]
        parts += [
            part.join(word_topic_counts.where("NOT is_frequent"), "code")
            for part in rare
        ]
        return (
            union_all(part.selectExpr("*", *topic_exprs) for part in parts),
            word_topic_counts,
        )


def _softmax(logits: Column) -> Column:
    exp_logits = F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits)))
    return F.aggregate(
        exp_logits,
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda total: F.transform(exp_logits, lambda x: x / total),
    )


def _get_top_words_per_topic(word_topic_counts: DataFrame) -> DataFrame:
    """Return the `leading_words` of each `topic`, ranked by frequency and exclusivity to it."""
    words = word_topic_counts.selectExpr(
        "word",
        "aggregate(uses, 0D, (a, b) -> a + b) AS total",
        "posexplode(uses) AS (topic, n)",
    )
    order = [F.expr("n * n / total").desc(), "word"]
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    top_words = top_k(words, ["topic"], order, TOP_WORDS_PER_TOPIC, "position").groupBy(
        "topic"
    )
    return top_words.agg(F.array_join(sorted_words, ",").alias("leading_words"))
