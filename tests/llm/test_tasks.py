"""Tests that rebatching within a task is independent of the input batch boundaries."""

from itertools import islice, repeat

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithlex.llm.tasks import rebatch

TEXTS = st.lists(st.none() | st.text(max_size=40), max_size=8)


def batch_of(texts):
    return pa.record_batch({"text": pa.array(texts, pa.string())})


def run_rebatch(input_batches, max_bytes):
    return [
        batch["text"].to_pylist()
        for batch in rebatch(map(batch_of, input_batches), "text", max_bytes)
    ]


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=6), st.integers(1, 200))
def test_rebatch_is_independent_of_input_batch_boundaries(input_batches, max_bytes):
    texts = [text for input_batch in input_batches for text in input_batch]
    batches = run_rebatch(input_batches, max_bytes)
    assert batches == run_rebatch([texts], max_bytes)
    assert [text for batch in batches for text in batch] == texts
    for batch in batches:
        assert (
            len(batch) == 1
            or batch
            and len("".join(filter(None, batch)).encode()) <= max_bytes
        )


def test_rebatch_does_not_buffer_empty_texts_indefinitely():
    batches = rebatch(repeat(batch_of(["", None])), "text", 80)
    assert [len(batch) for batch in islice(batches, 3)] == [10, 10, 10]
