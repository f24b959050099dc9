"""Genre classification of files based on their word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithlex.functions.tokens import Tokenizer
from kithlex.operators.skew import lookup_join
from kithlex.operators.words.datasets import count_words_by_dataset
from kithlex.storage.scratch import materialize, materialize_with_metrics

# Additive smoothing: the pseudocount added to every word in every genre.
SMOOTHING = 0.25

# Default minimum number of files a word must occur in to be included in the vocabulary.
MIN_DATASETS = 3

# The totals for all genres are attached to every file's row, so the genre count is capped.
MAX_GENRES = 10_000


def predict_genres(
    lines: DataFrame, labels: DataFrame, min_datasets: int = MIN_DATASETS
) -> DataFrame:
    """Return `dataset`, `genre` (if labelled) and `predicted_genre` for each dataset in `lines`.

    The model is multinomial naive Bayes. Its counts are additive, so each labelled file's own
    contribution is subtracted and the file is classified using only the other files. The
    fraction of correct predictions is therefore the leave-one-out accuracy, and a mismatch
    suggests a mislabelled file.
    """
    datasets = lines.select("dataset").distinct().join(labels, "dataset", "left")
    datasets = materialize(datasets.select("dataset", "genre"))
    dataset_labels = datasets.groupBy("dataset").agg(
        F.collect_list(F.struct("genre")).alias("labels")
    )
    word_counts = materialize(
        count_words_by_dataset(lines, Tokenizer.FOLDED, dataset_labels)
    )
    vocabulary, metrics = materialize_with_metrics(
        word_counts.groupBy("word").count().where(f"count >= {min_datasets}"),
        size=F.count("*"),
    )
    features = lookup_join(word_counts, vocabulary, "word", "count")
    features = materialize(features.select("dataset", "word", "n", F.inline("labels")))

    lengths = features.groupBy("dataset").agg(F.sum("n").alias("length"))
    datasets = materialize(
        datasets.join(lengths, "dataset", "left").fillna(0, ["length"])
    )
    genres, n_genres = _genre_totals(datasets)
    if n_genres > MAX_GENRES:
        raise ValueError(
            f"{n_genres} genres are more than the {MAX_GENRES} that are supported"
        )

    genre_word_counts = materialize(
        features.where("genre IS NOT NULL")
        .groupBy("word", F.col("genre").alias("guess"))
        .agg(F.sum("n").alias("uses"))
        .join(vocabulary, "word")
    )
    # Words that never occur in a genre contribute zero, so only matches need to be joined.
    likelihood_terms = (
        lookup_join(features, genre_word_counts, "word", "count")
        .groupBy("dataset", "guess")
        .agg(
            F.expr(
                f"sum(n * log1p((uses - if(genre = guess, n, 0)) / {SMOOTHING}D)) AS fit"
            )
        )
    )
    total_pseudocount = SMOOTHING * max(metrics["size"], 1)
    all_genres = genres.agg(
        F.collect_list(F.struct("guess", "n_files", "n_words"))
    ).scalar()
    return (
        datasets.withColumn("genres", all_genres)
        .selectExpr("dataset", "genre", "length", "inline_outer(genres)")
        .join(likelihood_terms, ["dataset", "guess"], "left")
        .selectExpr(
            "*",
            "n_files - if(genre = guess, 1, 0) AS other_files",
            "n_words - if(genre = guess, length, 0) AS other_words",
        )
        .selectExpr(
            "*",
            f"length * ln(other_words + {total_pseudocount}D) - coalesce(fit, 0) - ln(other_files) AS surprise",
        )
        .groupBy("dataset", "genre")
        .agg(
            F.expr(
                "min_by(guess, struct(other_files = 0, surprise, guess)) AS predicted_genre"
            )
        )
    )


def _genre_totals(datasets: DataFrame) -> tuple[DataFrame, int]:
    totals, metrics = materialize_with_metrics(
        datasets.where("genre IS NOT NULL")
        .groupBy(F.col("genre").alias("guess"))
        .agg(F.count("*").alias("n_files"), F.sum("length").alias("n_words")),
        n_genres=F.count("*"),
    )
    return totals, metrics["n_genres"]
