"""Reference implementations of queries on lines, documents and raw files."""

import math
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

from tests import plain
from tests.support import read_table_rows


def _load_words_by_dataset(data_dir):
    """Return each dataset's words in reading order."""
    words_by_dataset = defaultdict(list)
    for dataset, _, line, _ in sorted(
        read_table_rows(data_dir, "book_lines"), key=lambda row: row[1]
    ):
        words_by_dataset[dataset] += plain.ascii_words(line)
    return words_by_dataset


def _rank_words(scores, limit=None):
    return enumerate(
        sorted(scores, key=lambda word: (-scores[word], word.encode()))[:limit], 1
    )


def document_word_count(data_dir):
    counts, doc_freq = Counter(), Counter()
    for _, text, *_ in read_table_rows(data_dir, "documents"):
        lines = (text or "").encode().splitlines()
        words = [word for line in lines for word in line.decode().split(" ")]
        counts.update(words)
        doc_freq.update(set(words))
    return [(word, n, doc_freq[word]) for word, n in counts.items()]


def tokenizer_disagreement(data_dir):
    lines = [
        row[2] for row in read_table_rows(data_dir, "book_lines") if row[2] is not None
    ]
    tokenizers = (lambda line: line.split(" "), plain.ascii_words, str.split)
    counts = [
        Counter(word for line in lines for word in tokenize(line))
        for tokenize in tokenizers
    ]
    rows = (
        (word, *(counter[word] for counter in counts)) for word in set().union(*counts)
    )
    return [row for row in rows if len(set(row[1:])) > 1]


def top_words_by_dataset(data_dir):
    for dataset, words in _load_words_by_dataset(data_dir).items():
        counts = Counter(words)
        for rank, word in _rank_words(counts, 10):
            yield dataset, rank, word, counts[word], counts[word] / len(words)


def distinctive_words(data_dir):
    term_freqs = {
        dataset: Counter(words)
        for dataset, words in _load_words_by_dataset(data_dir).items()
        if words
    }
    doc_freq = Counter(word for counts in term_freqs.values() for word in counts)
    for dataset, counts in term_freqs.items():
        tfidf = {
            word: n * math.log(len(term_freqs) / doc_freq[word])
            for word, n in counts.items()
        }
        for rank, word in _rank_words(
            {word: round(score, 6) for word, score in tfidf.items()}, 10
        ):
            yield dataset, rank, word, counts[word], doc_freq[word], tfidf[word]


def word_frequency_ranks(data_dir):
    counts = Counter(
        word for words in _load_words_by_dataset(data_dir).values() for word in words
    )
    ranked = list(_rank_words(counts))
    total = counts.total()
    cumulative = accumulate(counts[word] for _, word in ranked)
    return [
        (word, counts[word], rank, n / total)
        for (rank, word), n in zip(ranked, cumulative)
    ]


def dataset_sizes(data_dir):
    rows = read_table_rows(data_dir, "book_lines")
    for dataset, words in _load_words_by_dataset(data_dir).items():
        sizes = [
            len(row[2].encode())
            for row in rows
            if row[0] == dataset and row[2] is not None
        ]
        counts = list(Counter(words).values())
        yield dataset, len(sizes), sum(sizes), len(words), len(counts), counts.count(1)


def bigram_counts(data_dir):
    counts = Counter(
        bigram
        for words in _load_words_by_dataset(data_dir).values()
        for bigram in pairwise(words)
    )
    return [(*bigram, n) for bigram, n in counts.items()]


def related_words(data_dir):
    cooccurrences = defaultdict(Counter)
    for _, _, line, _ in read_table_rows(data_dir, "book_lines"):
        words = set(plain.ascii_words(line))
        for word in words:
            cooccurrences[word].update(words - {word})
    for word, counts in cooccurrences.items():
        yield from (
            (word, rank, other, counts[other])
            for rank, other in _rank_words(counts, 10)
        )


def corpus_folder_counts(data_dir):
    return plain.engine_counts(
        plain.get_latest_files(read_table_rows(data_dir, "book_files")).items()
    )


def stream_daily_top_words(data_dir):
    daily_counts = defaultdict(Counter)
    for _, _, line, loaded_ts in read_table_rows(data_dir, "book_lines"):
        if loaded_ts:
            daily_counts[loaded_ts.date()].update(plain.ascii_words(line))
    for day, counts in daily_counts.items():
        yield from (
            (day, rank, word, counts[word]) for rank, word in _rank_words(counts, 20)
        )
