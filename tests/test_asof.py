"""Point-in-time lookups against a brute-force search over every event."""

from __future__ import annotations

import datetime as dt
import random

from somnia.operators.asof import latest_as_of

T0 = dt.datetime(2026, 3, 2)


def brute_force(lookups, events):
    out = {}
    for lid, key, at in lookups:
        best = None
        if key is not None and at is not None:
            for k, t, name, line in events:
                if k == key and t <= at and (best is None or (t, name, line) > best):
                    best = (t, name, line)
        out[lid] = best
    return out


def test_latest_as_of_equals_brute_force(spark):
    rnd = random.Random(3)
    events = []
    for i in range(400):
        # Key 7 is hot: about half of all events and lookups.
        key = 7 if i % 2 else rnd.randint(1, 12)
        at = T0 + dt.timedelta(seconds=rnd.randint(0, 600))
        events.append((key, at, f"f{rnd.randint(0, 3)}", rnd.randint(1, 5)))
    lookups = []
    for i in range(300):
        key = 7 if i % 2 else rnd.randint(1, 14)
        at = T0 + dt.timedelta(seconds=rnd.randint(-30, 660))
        lookups.append((i, key, at))
    # An event and a lookup at the same instant: the event counts as known.
    events.append((3, T0 + dt.timedelta(seconds=125), "same", 1))
    lookups.append((1000, 3, T0 + dt.timedelta(seconds=125)))
    # Lookups without a key or a time find nothing.
    lookups += [(1001, None, T0 + dt.timedelta(seconds=300)), (1002, 7, None)]
    ev = spark.createDataFrame(events, "key long, at_ev timestamp, file string, line int")
    lk = spark.createDataFrame(lookups, "lookup_id long, key long, at timestamp")
    want = brute_force(lookups, events)
    for width in (60, 3600):
        got = latest_as_of(lk, ev, "key", "at", "at_ev", ["at_ev", "file", "line"], [], bucket_seconds=width).collect()
        assert len(got) == len(lookups)
        for r in got:
            best = None if r.at_ev is None else (r.at_ev, r.file, r.line)
            assert best == want[r.lookup_id], (width, r)
