"""Periodic runs against a search over all periods."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from mestolo.llm import periodic_runs, queries


def runs_of(words, min_length=24, min_exponent=3):
    """Every maximal stretch by its smallest period: (start, length, period)."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, min_exponent * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


#: Made-up words, whole or as repetitions of a short unit.
UNITS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=7)
SEQUENCES = st.lists(st.tuples(UNITS, st.integers(1, 9)), max_size=5).map(lambda parts: [w for unit, n in parts for w in unit * n])


@settings(max_examples=200, deadline=None)
@given(st.lists(SEQUENCES, min_size=1, max_size=4), st.sampled_from([(24, 3), (6, 2), (2, 2), (9, 4)]))
def test_runs_are_the_maximal_repetitions(sequences, limits):
    found = periodic_runs.find_runs(sequences, *limits)
    assert [list(map(tuple, rows.tolist())) for rows in found] == [runs_of(words, *limits) for words in sequences]


def test_whole_documents(spark):
    song = ["the same line again"] * 12
    # Made up for the test: missing, blank, repeated, long and wide texts.
    texts = [None, "", " \n ", "one", " ".join(song), "First.\n" + "\n".join(song) + "\nLast.", "x " * 23, "x " * 24, "é ß " * 40,
             "w" * 3_000_000, "a b " * 200_000, " ".join(map(str, range(5000))), "a b c " * 9 + "d e " * 15]
    docs = spark.createDataFrame([(i % 12, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, collapsed string")
    rows = queries.run_digests(docs).collect()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 400_000, 2)] if i == 10 else runs_of(words) if len(words) < 1000 else []
        dropped = {at for s, n, p in runs for at in range(s + p, s + n)}
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        want.append((i % 12, len(runs), *top, top[1] and 1000 * top[1] // top[2], digest("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()),
                     digest(b" ".join(w for at, w in enumerate(words) if at not in dropped))))
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, want))


def test_no_documents_and_kept_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, start int")
    found = periodic_runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"] and found.count() == 0
