"""The as-of nearest-marker join against a brute-force search."""

import random

from lodestar.operators.nearest import nearest_marker_join


def brute_nearest(markers, chr_, pos):
    candidates = [m for m in markers if m[1] == chr_ and m[2] is not None]
    if pos is None or not candidates:
        return None
    return min(candidates, key=lambda m: (abs(m[2] - pos), m[3]))[0]


def test_matches_brute_force(spark):
    rng = random.Random(7)
    markers = []
    for i in range(250):
        chr_ = rng.choice(["1", "2", "X"])
        pos = float(rng.choice([rng.randint(0, 40), rng.random() * 90]))
        markers.append((f"m{i}", chr_, pos, rng.randint(0, 10_000) * 1000 + i))
    markers.append(("lonely", "7", 3.0, 99_999_999))
    probes = [(i, rng.choice(["1", "2", "X", "7", "MT", None]),
               rng.choice([None, float(rng.randint(-5, 100)), rng.random() * 110 - 3, 20.0]))
              for i in range(400)]
    m = spark.createDataFrame(markers, "marker_id string, chr string, pos double, marker_ord long")
    p = spark.createDataFrame(probes, "pid long, chr string, pos double")
    got = {r.pid: r.nearest_id for r in nearest_marker_join(p, m, "chr", "pos").collect()}
    assert len(got) == len(probes)
    for pid, chr_, pos in probes:
        assert got[pid] == brute_nearest(markers, chr_, pos), (pid, chr_, pos)


def test_without_broadcast(spark):
    m = spark.createDataFrame([("a", "1", 1.0, 0), ("b", "1", 3.0, 1)],
                              "marker_id string, chr string, pos double, marker_ord long")
    p = spark.createDataFrame([(1, "1", 2.0), (2, "1", 2.5), (3, "1", -4.0)],
                              "pid long, chr string, pos double")
    got = {r.pid: r.nearest_id for r in nearest_marker_join(p, m, "chr", "pos", broadcast=False).collect()}
    assert got == {1: "a", 2: "b", 3: "a"}
