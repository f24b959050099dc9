"""Edge-case rows for every table. All data, including the malformed text, is synthetic."""

from datetime import UTC, datetime

from tests.support import at

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")
MINUTES_PER_DAY = 24 * 60

# IDs that do not appear in the sample tables.
A, B, C, D, E = range(10**15, 10**15 + 5)


def _with_ids(rows):
    return [(10**12 + index, *row) for index, row in enumerate(rows)]


def _make_event(user_id, friend_id, event_type, minute, delay=0):
    return (user_id, friend_id, event_type, at(minute), at(minute + delay))


_ADJACENCY = [
    f"{A}\t{B},{B},{B},{C}",
    f"{A}\t{D},{E}",
    f"{A}\t{D},{E}",
    f"{C}\t{C},{C},{D}",
    f" +000{E} \t {LOWEST} ,{HIGHEST},-0\tignored,x",
    f"{HIGHEST + 1}\t1",
    f"{B}\t{LOWEST - 1}",
    f"\ufeff{B}\t{A},{E}",
    f"{B}\t1\x0b",
    f"{B}\t1\u2028",
    f"{B}\t1,,2",
    f"{B}\t1 2",
    f"{B}\t+",
    f"{B}\t1e3",
    f"{B}\t1.",
    "1,2\t3",
    "\t",
    " ",
    "",
    None,
]

_LINES = [
    "\ufeffmarked start",
    "",
    None,
    "  two  spaces  ",
    "tab\tfeed\x0cvertical\x0bno\xa0break zero\u200bwidth next\x85line unit\x1fsep",
    " \t ",
    '"quoted" back\\slash null \\N nul\x00byte',
    "caf\xe9 cafe\u0301 CAF\xc9 \uff5e \U0001f600 \U0001d400b it's snake_case 42nd",
    "same same same",
    " ".join(f"w{i % 40}" for i in range(90)),
]

_FILES = [
    ("a/odd.txt", at(5), b"first edition\nhas three\nlines\n"),
    (
        "b/odd.txt",
        at(9),
        b"\xef\xbb\xbfcaf\xc3\xa9 caf\xc3\xa9\r\ncaf\xe9  a\tb\r\rlast ",
    ),
    ("a/odd.txt", at(7), b"older but loaded later"),
    ("a/odd.txt", at(99), None),
    ("a/tied.txt", at(1), b"lower id"),
    (
        "a/tied.txt",
        at(1),
        b"\xc0\xaf \xed\xa0\x80 \xf4\x90\x80\x80 \x85\n\ncut \xe2\x82",
    ),
    ("a/emptied.txt", at(1), b"soon gone"),
    ("a/emptied.txt", at(2), b""),
    ("a/mark.txt", at(1), b"\xef\xbb\xbf"),
    ("a/newline.txt", at(1), b"\n"),
    ("no-slash", at(1), b"\xef\xbb\xbf\xef\xbb\xbftwo marks"),
    ("ends/in/slash/", at(1), b"nameless\r"),
    ("a/never.txt", at(1), None),
]

_EVENTS = _with_ids(
    [
        # Requests accepted after exactly 24 hours, just over 24 hours, and at the same timestamp.
        _make_event(A, B, "request", 0),
        _make_event(B, A, "add", MINUTES_PER_DAY),
        _make_event(A, C, "request", 0),
        _make_event(C, A, "add", MINUTES_PER_DAY + 1e-6),
        _make_event(A, D, "request", 5, delay=20 * MINUTES_PER_DAY),
        _make_event(A, D, "request", 4),
        _make_event(D, A, "add", 5),
        _make_event(D, A, "add", 6),
        # An older add arriving after a remove, then an add and a remove with the same timestamp.
        _make_event(B, C, "remove", 50),
        _make_event(C, B, "add", 40, delay=25 * MINUTES_PER_DAY),
        _make_event(D, E, "remove", 70),
        _make_event(E, D, "add", 70),
        # Event gaps at and just over 30 minutes; arrival delays at and just over one hour.
        _make_event(E, A, "dismiss", 1000),
        _make_event(E, None, None, 1030),
        _make_event(E, B, "poke", 1060.001, delay=60),
        _make_event(E, B, "ADD", 1070, delay=60.001),
        _make_event(E, C, "dismiss", 90 * MINUTES_PER_DAY, delay=-89 * MINUTES_PER_DAY),
        _make_event(A, A, "add", 1),
        _make_event(None, A, "remove", 1),
        (A, E, "add", None, at(1)),
    ]
)

_RUNS = _with_ids(
    (dataset, engine, 1, started_at, elapsed, error)
    for dataset, engine, started_at, elapsed, error in [
        ("odd.txt", "hadoop", at(MINUTES_PER_DAY - 1e-6), 1.0, None),
        ("odd.txt", "hadoop", at(MINUTES_PER_DAY), 1.0, ""),
        ("odd.txt", "hadoop", at(1), 1.0, " "),
        ("odd.txt", "hadoop", None, 3.0, None),
        ("odd.txt", "hadoop", at(1), 3.5, None),
        ("odd.txt", "linux", at(1), 0.0, None),
        ("odd.txt", "spark", at(1), -2.0, "failed"),
        ("odd.txt", "spark", at(1), NAN, None),
        ("odd.txt", "spark", at(1), INFINITY, None),
        ("odd.txt", "spark", at(1), -INFINITY, None),
        ("odd.txt", "Spark ", at(1), 2.0, None),
        ("nulls.txt", "linux", at(1), 0.5, None),
        (None, "spark", at(1), 1.0, None),
        ("odd.txt", None, at(1), 1.0, None),
    ]
)

_REQUESTS = _with_ids(
    [(B, at(1)), (B, at(2)), (None, at(3)), (E + 99, at(4)), (LOWEST, at(5))]
)

TABLES = {
    "adjacency_lines": _with_ids((line,) for line in _ADJACENCY),
    "friend_links": [
        (A, B, None),
        (B, A, at(0)),
        (B, C, datetime(2024, 1, 1, tzinfo=UTC)),
        (C, D, datetime(2023, 12, 31, 23, 59, tzinfo=UTC)),
        (LOWEST, D, at(-MINUTES_PER_DAY)),
        (HIGHEST, D, at(-MINUTES_PER_DAY)),
        (E, E, at(0)),
        (E + 1, None, at(0)),
        (None, None, None),
    ],
    "friend_events": _EVENTS + _EVENTS[:3],
    "lookup_requests": _REQUESTS + _REQUESTS[:1],
    "book_lines": [
        *(
            ("odd.txt", 3 * n, line, at(MINUTES_PER_DAY - 3 + n))
            for n, line in enumerate(_LINES)
        ),
        *(
            ("gaps.txt", n, f"from {n} to", None)
            for n in (LOWEST, -1, 0, 2**16, 2**41, HIGHEST)
        ),
        ("nulls.txt", 1, None, at(0)),
    ],
    "book_genres": [
        ("odd.txt", None),
        ("nulls.txt", "verse"),
        ("absent.txt", "unused"),
    ],
    "book_files": _with_ids(_FILES),
    "run_timings": _RUNS + _RUNS[:2],
    "documents": _with_ids(
        [(None,), ("",), ("\n",), ("a  b\r\n\rc \n",), ("a  b\r\n\rc \n",)]
    ),
}
