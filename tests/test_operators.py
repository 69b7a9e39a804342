"""DataFrame operators on small rows built here: geometry, joins, splits, ranks, batches, histograms."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridetime.operators.encoders import index_lookup, one_hot, standardize
from ridetime.operators.geometry import zone_summary_from_vertices
from ridetime.operators.histograms import equal_width_histogram
from ridetime.operators.ranking import ordered_rank
from ridetime.operators.splitting import assign_splits, split_balance
from ridetime.operators.stats import feature_stats, frequency_vocabulary, stats_dict
from ridetime.sources.splits import assign_batches

VERTEX_SCHEMA = "zone_row int, location_id bigint, part int, ring int, seq int, lon double, lat double"


def _ring(zone, part, ring, pts):
    return [(zone, 1, part, ring, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


def _square(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return list(reversed(pts)) if clockwise else pts


@pytest.mark.parametrize("clockwise", [False, True])
def test_area_and_centroid_with_hole(spark, clockwise):
    rows = _ring(0, 0, 0, _square(0, 0, 4, 4, clockwise)) + _ring(0, 0, 1, _square(1, 1, 2, 2, not clockwise))
    r = zone_summary_from_vertices(spark.createDataFrame(rows, VERTEX_SCHEMA)).first()
    assert r.area == pytest.approx(15.0)
    assert r.lon == pytest.approx(61 / 30)
    assert r.lat == pytest.approx(61 / 30)


def test_area_and_centroid_of_two_parts(spark):
    rows = _ring(0, 0, 0, _square(0, 0, 1, 1)) + _ring(0, 1, 0, _square(2, 0, 4, 2, clockwise=True))
    r = zone_summary_from_vertices(spark.createDataFrame(rows, VERTEX_SCHEMA)).first()
    assert r.area == pytest.approx(5.0)
    assert (r.lon, r.lat) == (pytest.approx(2.5), pytest.approx(0.9))


def test_repeated_zone_id_fans_out_both_ends(spark):
    from ridetime.operators.features import join_zones
    zones = spark.createDataFrame([(0, 7, 1.0, 2.0, 3.0), (1, 7, 1.5, 2.5, 3.5)],
                                  "zone_row int, location_id bigint, lon double, lat double, area double")
    trips = spark.createDataFrame([(1, 7, 7)], "trip_id bigint, pickup_location_id bigint, dropoff_location_id bigint")
    assert join_zones(trips, zones).count() == 4


def test_moments_and_vocabularies(spark):
    df = spark.createDataFrame([(1.0, 10), (2.0, 2), (10.0, 1), (None, None)], "x double, k int")
    st_ = stats_dict(feature_stats(df, ["x"], ["k"]))
    assert st_["x"]["mean"] == pytest.approx(13 / 3)
    assert st_["x"]["variance"] == pytest.approx(146 / 9)
    assert st_["k"]["int_vocabulary"] == [1, 2, 10]


def test_encoders(spark):
    df = spark.createDataFrame([(10,), (5,), (None,)], "v int")
    idx = [r[0] for r in df.select(index_lookup("v", [1, 2, 10])).collect()]
    assert idx == [3, 0, 0]
    oh = [r[0] for r in df.select(one_hot(index_lookup("v", [1, 2, 10]), 4)).collect()]
    assert oh[0] == [0.0, 0.0, 0.0, 1.0] and oh[1] == [1.0, 0.0, 0.0, 0.0]
    const = spark.createDataFrame([(3.0,), (3.0,)], "c double")
    assert [r[0] for r in const.select(standardize("c", 3.0, 0.0)).collect()] == [0.0, 0.0]


def test_frequency_vocabulary_order_and_cap(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 2, 3, 5, 5, 5]], "k int")
    full = [(r.position, r.value, r["count"]) for r in frequency_vocabulary(df, ["k"]).orderBy("position").collect()]
    assert full == [(1, 5, 3), (2, 2, 2), (3, 1, 2), (4, 3, 1)]
    capped = frequency_vocabulary(df, ["k"], max_tokens=3).count()
    assert capped == 2


def test_split_of_eleven_rows_is_exact(spark):
    df = spark.range(11).select(F.lit("f").alias("source_file"), F.col("id"))
    s = assign_splits(df, ["id"], (0.8, 0.1, 0.1), seed=1)
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert counts == {"train": 8, "validation": 1, "test": 2}


def test_split_rejects_fractions_not_summing_to_one(spark):
    with pytest.raises(ValueError):
        assign_splits(spark.range(3).withColumn("source_file", F.lit("f")), ["id"], (0.7, 0.2, 0.2))


@settings(max_examples=6, deadline=None)
@given(sizes=st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=4), seed=st.integers(0, 99))
def test_split_is_disjoint_complete_exact_and_seeded(spark, sizes, seed):
    rows = [(f"file_{i}", j) for i, n in enumerate(sizes) for j in range(n)]
    df = spark.createDataFrame(rows, "source_file string, id long")
    s1 = assign_splits(df, ["id"], seed=seed)
    assert s1.count() == len(rows)
    assert s1.select("source_file", "id").distinct().count() == len(rows)
    assert all(r.ok for r in split_balance(s1).collect())
    s2 = assign_splits(df.repartition(3), ["id"], seed=seed)
    key = lambda d: sorted((r.source_file, r.id, r.split) for r in d.collect())
    assert key(s1.select("source_file", "id", "split")) == key(s2.select("source_file", "id", "split"))


def test_ordered_rank_breaks_ties_and_handles_a_hot_group(spark):
    pct = [0.1, 0.5, 0.5, 0.9]
    df = spark.createDataFrame([("m", i, p) for i, p in enumerate(pct)], "g string, k long, pct double")
    r = ordered_rank(df, ["g"], ["pct", "k"], partitions=3)
    fr = sorted((x.k, x.rank / x.group_rows) for x in r.collect())
    assert [f for _, f in fr] == [0.25, 0.5, 0.75, 1.0]
    # one group holds most rows, with many equal values: ranks are still 1..n without gaps
    hot = spark.range(5000).select(F.when(F.col("id") < 4000, "hot").otherwise("cold").alias("g"),
                                   (F.col("id") % 3).cast("double").alias("v"), F.col("id"))
    ranked = ordered_rank(hot, ["g"], ["v", "id"], partitions=8)
    got = ranked.groupBy("g").agg(F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.count("*")).collect()
    for g in got:
        assert g[1] == 1 and g[2] == g[4] and g[3] == g[4]


def test_batches_keep_the_last_short_one(spark):
    df = spark.range(1, 11).withColumnRenamed("id", "pos")
    sizes = [r["count"] for r in assign_batches(df, 4).groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert sizes == [4, 4, 2]


def test_histogram_bins_include_the_maximum_and_empty_bins(spark):
    df = spark.createDataFrame([("m", 0.0), ("m", 5.0), ("m", 10.0), ("m", float("inf")), ("m", None)],
                               "model_name string, ratio double")
    h = {r.bin: r["count"] for r in equal_width_histogram(df, "ratio", ["model_name"]).collect()}
    assert len(h) == 100 and h[1] == 1 and h[51] == 1 and h[100] == 1 and sum(h.values()) == 3
    const = spark.createDataFrame([("m", 2.0), ("m", 2.0)], "model_name string, ratio double")
    rows = equal_width_histogram(const, "ratio", ["model_name"]).orderBy("bin").collect()
    assert rows[0].lower == pytest.approx(1.5) and rows[-1].upper == pytest.approx(2.5)
    assert sum(r["count"] for r in rows) == 2


def test_exact_percentiles_match_sorted_positions(spark):
    import math
    from ridetime.operators.quantiles import exact_percentiles
    # a hot group with many ties, a small group, a single-row group
    rows = ([("hot", float(i % 37)) for i in range(30000)] + [("small", float(v)) for v in (5, 1, 3, 2, 4)]
            + [("one", 7.0), ("one", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.level): (r.n, r.value) for r in exact_percentiles(df, ["g"], "v", [0.05, 0.5, 0.9, 1.0]).collect()}
    for g in ("hot", "small", "one"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        for q in (0.05, 0.5, 0.9, 1.0):
            k = max(1, math.ceil(q * len(vals)))
            assert got[(g, q)] == (len(vals), vals[k - 1]), (g, q)


def test_exact_percentiles_stay_exact_with_a_coarse_sketch(spark):
    import math
    import random
    from ridetime.operators.quantiles import exact_percentiles
    # distinct values in shuffled order over many partitions, and a sketch far coarser than the group
    rng = random.Random(5)
    hot = [("hot", v / 7.0) for v in range(20000)]
    rng.shuffle(hot)
    rows = hot + [("cold", float(v)) for v in (3, 9, 1)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(12)
    levels = [0.01, 0.1, 0.5, 0.9, 0.99]
    got = {(r.g, r.level): (r.n, r.value) for r in exact_percentiles(df, ["g"], "v", levels, accuracy=50).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g)
        for q in levels:
            k = max(1, math.ceil(q * len(vals)))
            assert got[(g, q)] == (len(vals), vals[k - 1]), (g, q)


def test_partitions_follow_the_bytes_read_not_the_product_of_joined_tables(spark, small_dir, monkeypatch):
    from ridetime.operators import ranking
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    joined = trips.join(trips.select("trip_id").withColumnRenamed("trip_id", "other"), F.col("trip_id") == F.col("other"))
    assert ranking.range_partitions(joined, 3) == 3
    monkeypatch.setattr(ranking, "TARGET_PARTITION_BYTES", 10_000)
    assert 3 < ranking.range_partitions(trips, 3) < ranking.range_partitions(joined, 3) < 100
