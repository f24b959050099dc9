"""Language identification using bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share hash functions
and are interleaved by slot, so one lookup returns a bitmask of all languages containing an n-gram.
A text is assigned the language with the highest match rate after correcting for false positives.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kithlex.llm import documents
from kithlex.llm.arrays import Ragged, mix64, sliding_uint64, tally
from kithlex.llm.tasks import (
    make_sliced_udf,
    map_partitions,
    rebatch,
    materialize,
    slice_by_bytes,
)

UNDETERMINED = "und"

# N-gram lengths in UTF-8 bytes.
ORDERS = (2, 4, 6)

# Languages with the same script share most byte bigrams. Only longer n-grams distinguish the
# training languages from unseen ones.
DISCRIMINATIVE_ORDERS = (4, 6)

# The broadcast filter uses one bit per slot per language, for a maximum of 128 MB.
SLOT_BITS = 22
MAX_LANGUAGES = 256

# Distinct n-grams and their counts.
NgramCounts = tuple[np.ndarray, np.ndarray]

_BITMAP_SCHEMA = "lang string, bits binary"
_TRAINING_BATCH_BYTES = 3 << 20
_STRETCH_BYTES = 1 << 19
_MAX_BUFFERED_NGRAMS = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters. `masks[group, slot]` packs a slot's bits for eight `languages`."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def from_bitmaps(cls, bitmaps: dict[str, bytes]) -> "LanguageFilter":
        """Interleave per-language Bloom filters into one bit-sliced filter."""
        languages = sorted(bitmaps)
        masks = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
        rates = np.zeros(len(languages))
        for index, language in enumerate(languages):
            bits = np.unpackbits(np.frombuffer(bitmaps[language], np.uint8))
            masks[index // 8] |= bits << (index % 8)
            rates[index] = bits.mean() ** 2
        return cls(languages, masks, rates)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LanguageFilter":
        """Load a filter saved to `path` by `write`."""
        return cls.from_bitmaps(
            dict(spark.read.schema(_BITMAP_SCHEMA).parquet(path).collect())
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the filter to a new directory as a Parquet table with one row per language."""
        bitmaps = [
            (language, np.packbits(self.masks[index // 8] >> (index % 8) & 1).tobytes())
            for index, language in enumerate(self.languages)
        ]
        spark.createDataFrame(bitmaps, _BITMAP_SCHEMA).write.parquet(path)

    def shares(self, texts: pa.Array, orders: Sequence[int] = ORDERS) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that match each language."""
        histograms = np.zeros((len(self.masks), len(texts) * 256), np.int64)
        for ngrams_per_text, grams in _iter_ngrams(_lowercase_and_pad(texts), orders):
            first_slots, second_slots = _hash_to_slots(grams)
            row_offsets = np.repeat(np.arange(len(texts)) * 256, ngrams_per_text)
            for masks, histogram in zip(self.masks, histograms):
                match_masks = masks.take(first_slots) & masks.take(second_slots)
                histogram += np.bincount(
                    row_offsets + match_masks, minlength=len(histogram)
                )
        histograms = histograms.reshape(len(self.masks), len(texts), 256)
        hits = np.hstack(histograms @ _BITS_OF_BYTE)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(histograms[0].sum(axis=1, keepdims=True), 1)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)

    def predict(
        self, texts: pa.Array, orders: Sequence[int] = ORDERS
    ) -> pa.StructArray:
        """Predict each text's language and score. Texts too short for `orders` use all `ORDERS`."""
        best = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letters = has_letters.to_numpy(zero_copy_only=False)
        if self.languages:
            match_rates = self.shares(texts, orders)
            too_short = has_letters & (
                Ragged.from_arrow(texts).lengths + 2 < min(orders)
            )
            if too_short.any():
                match_rates[too_short] = self.shares(texts.filter(too_short))
            match_rates = match_rates[has_letters].clip(0, 1)
            best[has_letters], scores[has_letters] = match_rates.argmax(
                axis=1
            ), match_rates.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best)
        return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def fit(
    labelled_df: DataFrame, min_share: float = 1e-6, min_ratio: float = 0.3
) -> LanguageFilter:
    """Train a filter on the full `text` and `lang` columns, skipping rows where either is null.

    An n-gram is retained for a language if its relative frequency is at least `min_share`, which
    bounds the number of n-grams, and at least `min_ratio` times its relative frequency in any
    other language, which filters out quotations and label noise. Rows are not deduplicated.
    """
    train_df = labelled_df.select(
        F.col("lang").cast("string"), documents.text()
    ).dropna()
    partial_counts = map_partitions(
        train_df, _count_ngrams, "lang string, gram long, n long"
    )
    counts, _ = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals, metrics = materialize(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), n=F.count("*")
    )
    if metrics["n"] > MAX_LANGUAGES:
        raise ValueError(f"{metrics['n']} languages are more than {MAX_LANGUAGES}")
    selected_ngrams = (
        counts.join(F.broadcast(totals), "lang")
        .withColumn("share", F.col("n") / F.col("total"))
        .where(F.col("share") >= min_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
        .where(F.col("share") >= min_ratio * F.col("top_share"))
    )
    bitmaps = selected_ngrams.groupBy("lang").applyInArrow(
        _build_bitmap, _BITMAP_SCHEMA
    )
    return LanguageFilter.from_bitmaps(dict(bitmaps.collect()))


def identify_language(
    text: Column, model: LanguageFilter, orders: Sequence[int] = ORDERS
) -> Column:
    """Return a struct of the predicted `lang` and its `score`, the full text's n-gram match rate.

    Returns `und` and 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically, and identical texts produce identical results.
    """
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return_type = "struct<lang: string, score: double>"
    predict_udf = make_sliced_udf(
        lambda texts: broadcast_model.value.predict(texts, orders), return_type
    )
    return predict_udf(F.make_valid_utf8(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageFilter, min_score: float = 0.15
) -> DataFrame:
    """Return the unmodified rows whose `text` has a language score of at least `min_score`.

    The score excludes byte bigrams, which also match unseen languages with the same script. Texts
    that are null or have no letters are dropped. A model with no languages keeps all other rows.
    """
    if not model.languages:
        return docs.where(documents.text().rlike(r"\p{L}"))
    prediction = identify_language(documents.text(), model, DISCRIMINATIVE_ORDERS)
    return docs.where(
        F.when(prediction["lang"] != UNDETERMINED, prediction["score"]) >= min_score
    )


def _lowercase_and_pad(texts: pa.Array) -> Ragged:
    """Lowercase each text and pad both ends with a space so they act as word boundaries."""
    lowered = Ragged.from_arrow(pc.utf8_lower(texts))
    data = np.insert(lowered.values, np.repeat(lowered.offsets, 2)[1:-1], 0x20)
    return Ragged.from_lengths(np.maximum(data, 0x20), lowered.lengths + 2)


def _iter_ngrams(
    padded: Ragged, orders: Sequence[int] = ORDERS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-text n-gram counts and the n-grams, with bytes and order packed into an integer.

    N-grams are batched by order and by the byte chunk they start in, so a very long text is never
    expanded into integers in memory all at once.
    """
    for start in range(0, len(padded.values), _STRETCH_BYTES):
        windows = sliding_uint64(
            padded.stretch(start, _STRETCH_BYTES + max(orders) - 1).values
        ).copy()
        for order in orders:
            chunk = padded.stretch(start, _STRETCH_BYTES + order - 1)
            grams = (
                windows[: len(chunk.values)][chunk.fits(order)] << (64 - 8 * order)
                | order
            )
            yield np.maximum(chunk.lengths - order + 1, 0), grams


def _hash_to_slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(grams)
    first_slots = hashes >> (64 - SLOT_BITS)
    second_slots = hashes & ((1 << SLOT_BITS) - 1)
    return first_slots.view(np.int64), second_slots.view(np.int64)


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts, flushing when the buffer fills and at the end."""
    buffer: dict[str, NgramCounts] = {}
    for batch in rebatch(batches, "text", _TRAINING_BATCH_BYTES):
        batch = batch.filter(pc.not_equal(batch["text"], ""))
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            chunks = (
                _lowercase_and_pad(texts[row_slice])
                for row_slice in slice_by_bytes(texts)
            )
            partial_counts = [
                tally(grams) for chunk in chunks for _, grams in _iter_ngrams(chunk)
            ]
            partial_counts += [buffer[language]] if language in buffer else []
            buffer[language] = tally(*map(np.concatenate, zip(*partial_counts)))
        if sum(len(grams) for grams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
            yield from _flush_counts(buffer)
    yield from _flush_counts(buffer)


def _flush_counts(buffer: dict[str, NgramCounts]) -> Iterator[pa.RecordBatch]:
    while buffer:
        language, (grams, counts) = buffer.popitem()
        labels = pa.repeat(language, len(grams))
        yield pa.record_batch(
            {"lang": labels, "gram": grams.view(np.int64), "n": counts}
        )


def _build_bitmap(grams: pa.Table) -> pa.Table:
    bits = np.zeros(1 << SLOT_BITS, bool)
    for slots in _hash_to_slots(grams["gram"].to_numpy().view(np.uint64)):
        bits[slots] = True
    return pa.table(
        {"lang": [grams["lang"][0].as_py()], "bits": [np.packbits(bits).tobytes()]}
    )
