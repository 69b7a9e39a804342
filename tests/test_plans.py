"""Jobs over the stored splits checked against brute-force versions and their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridetime.plans import features
from ridetime.plans.prepare import prepared_features
from ridetime.sources.splits import FILE_ORDER


def test_take_rows_equals_a_full_sort(spark, small_dir):
    train = prepared_features(spark, small_dir).where(F.col("split") == "train")
    everything = [(r.source_file, r.trip_id) for r in train.orderBy(*FILE_ORDER).collect()]
    for k in (0, 1, 250, 10 ** 6, -1):
        got = features.take_rows(spark, small_dir, take_size=k).orderBy("pos").collect()
        assert [r.pos for r in got] == list(range(1, len(got) + 1))
        assert [(r.source_file, r.trip_id) for r in got] == (everything if k < 0 else everything[:k])


def test_scan_first_files_reads_a_prefix_of_the_files(spark, small_dir):
    files = sorted(r.source_file for r in
                   prepared_features(spark, small_dir).where("split = 'train'").select("source_file").distinct().collect())
    got = features.scan_first_files(spark, small_dir, max_files=3)
    assert sorted(r.source_file for r in got.select("source_file").distinct().collect()) == files[:3]
    everything = features.scan_first_files(spark, small_dir, max_files=None).count()
    assert everything == prepared_features(spark, small_dir).where("split = 'train'").count()
    assert features.scan_first_files(spark, small_dir, max_files=100).count() == everything


def test_batches_and_epoch_orders(spark, small_dir):
    batches = features.training_batches(spark, small_dir, batch_size=500)
    sizes = [r["count"] for r in batches.groupBy("batch_id").count().orderBy("batch_id").collect()]
    assert all(s == 500 for s in sizes[:-1]) and 0 < sizes[-1] <= 500
    order = features.epoch_batch_order(spark, small_dir, epochs=5, seed=3, batch_size=500)
    per_epoch = {}
    for r in order.collect():
        per_epoch.setdefault(r.epoch, {})[r.batch_id] = r.position
    assert sorted(per_epoch) == [1, 2, 3, 4, 5]
    for positions in per_epoch.values():
        assert sorted(positions.values()) == list(range(len(sizes)))
    assert len({tuple(sorted(p.items())) for p in per_epoch.values()}) > 1
    again = features.epoch_batch_order(spark, small_dir, epochs=5, seed=3, batch_size=500)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in order.collect())


def test_zone_pair_lognormal_fit_equals_brute_force(spark, small_dir):
    import math
    from collections import defaultdict
    rows = prepared_features(spark, small_dir).select("pickup_zone_row", "dropoff_zone_row", "split", "target").collect()
    train, test = defaultdict(list), defaultdict(list)
    for r in rows:
        key = (r.pickup_zone_row, r.dropoff_zone_row)
        if r.split == "train":
            train[key].append(math.log(r.target))
        elif r.split == "test":
            test[key].append(math.log(r.target))
    got = {(r.pickup_zone_row, r.dropoff_zone_row): r for r in features.zone_pair_lognormal_fit(spark, small_dir).collect()}
    assert set(got) == set(train)
    for key, logs in train.items():
        loc = sum(logs) / len(logs)
        scale = max(math.sqrt(sum((x - loc) ** 2 for x in logs) / len(logs)), 0.001)
        r = got[key]
        assert r.train_rows == len(logs) and math.isclose(r.loc, loc, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r.scale, scale, rel_tol=1e-9, abs_tol=1e-12)
        ys = test.get(key, [])
        assert r.test_rows == len(ys)
        if ys:
            nll = sum(math.log(scale) + 0.5 * math.log(2 * math.pi) + ((x - loc) / scale) ** 2 / 2 + x
                      for x in ys) / len(ys)
            assert math.isclose(r.test_mean_nll, nll, rel_tol=1e-9)
        else:
            assert r.test_mean_nll is None
