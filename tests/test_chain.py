"""Endpoint-matching trips agree with a plain-Python model of the queue rule.

The model runs the rule literally over whole ``(taxi_id, is_full)`` groups,
without the component split the Spark plan relies on.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from cabtrail.operators.chain import chain_labels, endpoint_chain_components
from cabtrail.plans import pipelines as P
from tests.support import scale_dir


def queue_rule_model(rows):
    """rows in queue order: (key, start point, end point); returns trips as key lists."""
    pieces = [{"segs": [k], "s": s, "e": e} for k, s, e in rows]
    trips = []
    while pieces:
        a = pieces.pop(0)
        for b in pieces:
            if b["e"] == a["s"]:
                b["segs"] = b["segs"] + a["segs"]
                b["e"] = a["e"]
                break
            if b["s"] == a["e"]:
                b["segs"] = a["segs"] + b["segs"]
                b["s"] = a["s"]
                break
        else:
            trips.append(a["segs"])
    return trips


def expected_labels(segments):
    groups = defaultdict(list)
    for r in sorted(segments, key=lambda r: (r["start_ts"], r["end_ts"], r["segment_id"])):
        groups[(r["taxi_id"], r["is_full"])].append(
            (r["segment_id"], (r["start_lat"], r["start_lon"]), (r["end_lat"], r["end_lon"]))
        )
    out = {}
    for (taxi, full), rows in groups.items():
        position = {k: i for i, (k, _, _) in enumerate(rows)}
        trips = sorted(queue_rule_model(rows), key=lambda t: position[t[0]])
        for no, trip in enumerate(trips, start=1):
            for seq, k in enumerate(trip, start=1):
                out[k] = (taxi, full, no, seq)
    return out


def test_chain_labels_match_model(spark):
    segs = P.metric_segments(spark, scale_dir("sf0.001"))
    rows = [r.asDict() for r in segs.collect()]
    expected = expected_labels(rows)
    got = {
        r["segment_id"]: (r["taxi_id"], r["is_full"], r["trip_no"], r["seq"])
        for r in chain_labels(segs).select("segment_id", "taxi_id", "is_full", "trip_no", "seq").collect()
    }
    assert got == expected


def test_chain_labels_with_small_slices(spark):
    segs = P.metric_segments(spark, scale_dir("sf0.001"))
    expected = expected_labels([r.asDict() for r in segs.collect()])
    got = {
        r["segment_id"]: (r["taxi_id"], r["is_full"], r["trip_no"], r["seq"])
        for r in chain_labels(segs, rows_per_chunk=60).select("segment_id", "taxi_id", "is_full", "trip_no", "seq").collect()
    }
    assert got == expected


def test_components_with_small_slices_match_union_find(spark):
    segs = P.metric_segments(spark, scale_dir("sf0.01"))
    rows = [
        r.asDict()
        for r in segs.filter((F.col("start_lat") != F.col("end_lat")) | (F.col("start_lon") != F.col("end_lon"))).collect()
    ]
    expected = union_find_components(rows)
    got = {
        r["segment_id"]: (r["component_id"], r["component_size"])
        for r in endpoint_chain_components(segs, rows_per_chunk=200).collect()
    }
    assert got == expected


def test_components_ignore_input_order(spark):
    segs = P.metric_segments(spark, scale_dir("sf0.001"))
    a = {tuple(r) for r in endpoint_chain_components(segs).collect()}
    b = {tuple(r) for r in endpoint_chain_components(segs.orderBy(F.rand(3)).repartition(5)).collect()}
    assert a == b
    sizes = defaultdict(int)
    for r in a:
        sizes[r[3]] += 1
    assert all(sizes[r[3]] == r[4] for r in a)
    assert all(r[3] <= r[0] for r in a)


def union_find_components(rows):
    """Brute-force components: union every pair of linked moving segments."""
    parent = {r["segment_id"]: r["segment_id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    starts = defaultdict(list)
    for r in rows:
        starts[(r["taxi_id"], r["is_full"], r["start_lat"], r["start_lon"])].append(r["segment_id"])
    for r in rows:
        for other in starts.get((r["taxi_id"], r["is_full"], r["end_lat"], r["end_lon"]), []):
            a, b = find(r["segment_id"]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for k in parent:
        members[find(k)].append(k)
    return {k: (min(m), len(m)) for m in members.values() for k in m}


def test_components_match_union_find(spark):
    segs = P.metric_segments(spark, scale_dir("sf0.01"))
    rows = [
        r.asDict()
        for r in segs.filter((F.col("start_lat") != F.col("end_lat")) | (F.col("start_lon") != F.col("end_lon"))).collect()
    ]
    expected = union_find_components(rows)
    got = {r["segment_id"]: (r["component_id"], r["component_size"]) for r in endpoint_chain_components(segs).collect()}
    assert got == expected


def test_stitcher_disagreement_brute_force(spark):
    from cabtrail.plans import reports

    folder = scale_dir("sf0.001")
    time_rows = reports.stitch_trips(spark, folder).collect()
    chain_rows = reports.chain_segments(spark, folder).collect()
    time_sets, chain_sets = defaultdict(set), defaultdict(set)
    t_of, c_of, taxi_of = {}, {}, {}
    for r in time_rows:
        time_sets[(r["taxi_id"], r["trip_no"])].add(r["segment_id"])
        t_of[r["segment_id"]] = (r["taxi_id"], r["trip_no"])
        taxi_of[r["segment_id"]] = r["taxi_id"]
    for r in chain_rows:
        chain_sets[(r["taxi_id"], r["is_full"], r["trip_no"])].add(r["segment_id"])
        c_of[r["segment_id"]] = (r["taxi_id"], r["is_full"], r["trip_no"])
    expected = {}
    for taxi in set(taxi_of.values()):
        segs = [s for s, t in taxi_of.items() if t == taxi]
        split = sum(1 for s in segs if time_sets[t_of[s]] != chain_sets[c_of[s]])
        expected[taxi] = (
            len({t_of[s] for s in segs}),
            len({c_of[s] for s in segs}),
            split,
            split == 0,
        )
    got = {
        r["taxi_id"]: (r["time_trips"], r["chain_trips"], r["split_segments"], r["same"])
        for r in reports.stitcher_disagreement(spark, folder).collect()
    }
    assert got == expected


def test_chained_summary_conserves_segments(spark):
    from cabtrail.plans import reports

    folder = scale_dir("sf0.001")
    trips = reports.summarize_chained_trips(spark, folder)
    total = trips.agg(F.sum("segment_count")).first()[0]
    assert total == P.metric_segments(spark, folder).count()
    assert trips.select("taxi_id", "is_full", "trip_no").distinct().count() == trips.count()


def _flat_km(slat, slon, elat, elon):
    import math

    k = math.pi / 180
    return 6371.009 * math.sqrt(((slat - elat) * k) ** 2 + (math.cos((slat + elat) * k / 2) * (slon - elon) * k) ** 2)


def test_chained_summary_matches_model(spark):
    from cabtrail.plans import reports

    folder = scale_dir("sf0.001")
    segs = P.metric_segments(spark, folder)
    rows = {r["segment_id"]: r.asDict() for r in segs.collect()}
    labels = expected_labels(list(rows.values()))
    trips = defaultdict(list)
    for sid, (taxi, full, no, seq) in labels.items():
        trips[(taxi, full, no)].append((seq, rows[sid]))
    expected = {}
    for key, members in trips.items():
        members.sort(key=lambda m: m[0])
        first, last = members[0][1], members[-1][1]
        expected[key] = (
            len(members),
            sum(m["duration_h"] for _, m in members),
            sum(m["distance_km"] for _, m in members),
            _flat_km(first["start_lat"], first["start_lon"], last["end_lat"], last["end_lon"]),
            all(m["too_fast"] for _, m in members),
            any(m["near_airport"] for _, m in members),
            first["start_ts"],
        )
    got = {
        (r["taxi_id"], r["is_full"], r["trip_no"]): (
            r["segment_count"], r["duration_h"], r["path_km"], r["distance_km"], r["too_fast"], r["near_airport"], r["start_ts"]
        )
        for r in reports.summarize_chained_trips(spark, folder).collect()
    }
    assert set(got) == set(expected)
    for k, want in expected.items():
        have = got[k]
        assert have[0] == want[0] and have[4:] == want[4:]
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(have[1:4], want[1:4]))


def test_chained_revenue_report_matches_model(spark, scratch_dir):
    import os

    from cabtrail.plans import jobs
    from cabtrail.plans.tables import table

    lines = table(spark, scale_dir("sf0.01"), "segment_lines")
    segs = jobs.line_segments(lines).collect()
    def order(r):
        return tuple(r[c] for c in jobs.LINE_ORDER)

    groups = defaultdict(list)
    for i, r in enumerate(sorted(segs, key=order)):
        groups[(r["taxi_id"], r["is_full"])].append((i, r))
    total, count = 0.0, 0
    for (_, full), members in groups.items():
        if not full:
            continue
        by_key = {i: r for i, r in members}
        for trip in queue_rule_model([(i, (r["start_lat"], r["start_lon"]), (r["end_lat"], r["end_lon"])) for i, r in members]):
            parts = [by_key[i] for i in trip]
            if all(p["too_fast"] for p in parts) or not any(p["near_airport"] for p in parts):
                continue
            total += 3.25 + 1.79 * _flat_km(parts[0]["start_lat"], parts[0]["start_lon"], parts[-1]["end_lat"], parts[-1]["end_lon"])
            count += 1
    got = jobs.chained_trip_revenue_report(
        spark, lines, os.path.join(scratch_dir, "trips"), os.path.join(scratch_dir, "total")
    ).first()
    assert got["trip_count"] == count
    assert abs(got["total_revenue"] - total) <= 1e-6 * max(1.0, total)
