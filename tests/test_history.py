"""Stays in segments, compared with a plain loop over each customer's requests."""

import datetime as dt
import random

from segmentum.operators.history import segment_stays

SCHEMA = "customer_id bigint, event_time timestamp, request_id bigint, segment_id int"


def _expected(rows):
    stays = {}
    for customer, time, _, segment in sorted(rows, key=lambda r: r[:3]):
        own = stays.setdefault(customer, [])
        if own and own[-1][0] == segment:
            own[-1][3] += 1
            continue
        if own:
            own[-1][2] = time
        own.append([segment, time, None, 1])
    return sorted((c, n, *stay) for c, own in stays.items() for n, stay in enumerate(own, 1))


def test_stays_match_a_loop_over_requests(spark):
    random.seed(3)
    start = dt.datetime(2026, 3, 1)
    # Few distinct minutes, so that many requests share their time; customer 1 is busy.
    rows = [(random.choice([1, 1, 1, 2, 3]), start + dt.timedelta(minutes=17 * random.randrange(60)), i,
             random.choice([0, 0, 0, 1, 2])) for i in range(600)]
    rows.append((4, start, 600, 2))
    random.shuffle(rows)
    got = segment_stays(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows)


def test_no_requests_make_no_stays(spark):
    assert segment_stays(spark.createDataFrame([], SCHEMA)).count() == 0
