"""The earliest later repeat per new visit equals a brute-force search over all pairs."""

import datetime as dt
import random

import pytest

from shoplens.operators.visitors import earliest_later_repeat


def _made_up_sessions(seed: int):
    # Made-up visits: one busy visitor owns a third of the ids, others have a few; some times are NULL
    # and some rows are delivered twice.
    rng = random.Random(seed)
    rows = []
    for sid in range(1, 400):
        user = 7 if rng.random() < 0.34 else rng.randint(100, 140)
        repeat = 1 if rng.random() < 0.6 else 0
        when = None if rng.random() < 0.05 else dt.datetime(2014, 1, 1) + dt.timedelta(minutes=rng.randint(0, 400000))
        rows.append((sid, user, repeat, when))
        if rng.random() < 0.05:
            rows.append((sid, user, repeat, when))
    return rows


def _brute_force(rows):
    out = {}
    for sid, user, repeat, when in set(rows):
        if repeat:
            continue
        later = [r for r in set(rows) if r[1] == user and r[2] == 1 and r[0] > sid]
        if later:
            times = [r[3] for r in later if r[3] is not None]
            out[(user, sid)] = (when, min(times) if times else None)
    return out


@pytest.mark.parametrize("bits", [1, 2, 6])
def test_matches_brute_force(spark, bits):
    rows = _made_up_sessions(bits)
    df = spark.createDataFrame(rows, "website_session_id long, user_id long, is_repeat_session int, created_at timestamp_ntz")
    got = {(r.user_id, r.new_session_id): (r.new_session_created_at, r.second_at) for r in earliest_later_repeat(df, bits).collect()}
    assert got == _brute_force(rows)


@pytest.mark.parametrize("bits", [1, 6])
def test_extreme_ids(spark, bits):
    # Made-up visits of one busy visitor with ids at both ends of the 64-bit range and around zero.
    ids = [-(1 << 63), -(1 << 62) - 5, -70, -1, 0, 1, 63, 64, 65, 4095, 4096, (1 << 60) - 1, 1 << 60,
           (1 << 62) + 3, (1 << 63) - 2, (1 << 63) - 1]
    rng = random.Random(bits)
    rows = []
    for sid in ids:
        rows.append((sid, 7, rng.randint(0, 1), dt.datetime(2014, 1, 1) + dt.timedelta(hours=rng.randint(0, 5000))))
    # Pad the visitor past the busy threshold with more ids in the middle of the range.
    rows += [(1000 + i, 7, i % 2, dt.datetime(2014, 2, 1) + dt.timedelta(hours=rng.randint(0, 5000))) for i in range(70)]
    df = spark.createDataFrame(rows, "website_session_id long, user_id long, is_repeat_session int, created_at timestamp_ntz")
    got = {(r.user_id, r.new_session_id): (r.new_session_created_at, r.second_at) for r in earliest_later_repeat(df, bits).collect()}
    assert got == _brute_force(rows)

