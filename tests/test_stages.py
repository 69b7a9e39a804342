"""The pipeline stages (fit, tune, save, load), vocabularies of any size, and zones from GeoJSON."""

from __future__ import annotations

import json

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit, TrainValidationSplitModel
from pyspark.sql import functions as F

from ridetime.ml.stages import TravelTimeEvaluator, TravelTimeRegressor, VocabularyIndexer
from ridetime.operators import vocabularies
from ridetime.operators.geometry import zone_vertices
from ridetime.operators.vocabularies import look_up, ordered_vocabulary
from ridetime.sources.geojson import read_geojson_zones, write_geojson_zones


@pytest.fixture(scope="module")
def trips(spark):
    """Invented trips whose time follows their distance; only the columns that the stages are told to use."""
    rows = spark.range(4000).select((F.col("id") % 97 / 10 + 0.1).alias("miles"), (F.col("id") % 3).cast("int").alias("vendor"),
                                    F.concat(F.lit("zone "), F.col("id") % 11).alias("zone"))
    return rows.withColumn("seconds", 60 + 200 * F.col("miles") + 20 * F.col("vendor"))


def _stages(family: str) -> list:
    return [VocabularyIndexer(input_col="zone", output_col="zone_index"),
            TravelTimeRegressor(family=family, numeric_features=["miles"], one_hot_features=["vendor"], embedded_features=["zone_index"],
                                embedding_dim=2, layer_sizes=[8], batch_size=100, epochs=15, learning_rate=0.01, target_col="seconds")]


@pytest.mark.parametrize("family", ["lognormal", "quantile"])
def test_tuned_pipeline_scores_the_same_after_loading(spark, trips, tmp_path, family):
    indexer, regressor = _stages(family)
    evaluator = TravelTimeEvaluator(family=family, target_col="seconds")
    grid = ParamGridBuilder().addGrid(regressor.epochs, [1, 15]).build()
    tuner = TrainValidationSplit(estimator=Pipeline(stages=[indexer, regressor]), estimatorParamMaps=grid, evaluator=evaluator, trainRatio=0.75, seed=1)
    tuned = tuner.fit(trips)
    assert tuned.validationMetrics[1] < tuned.validationMetrics[0]
    before = tuned.transform(trips).drop("zone").collect()
    tuned.bestModel.write().save(str(tmp_path / "best"))
    loaded = PipelineModel.load(str(tmp_path / "best"))
    assert loaded.transform(trips).drop("zone").collect() == before
    assert evaluator.evaluate(loaded.transform(trips)) == pytest.approx(evaluator.evaluate(tuned.transform(trips)))
    tuned.write().save(str(tmp_path / "tuner"))
    assert TrainValidationSplitModel.load(str(tmp_path / "tuner")).transform(trips).drop("zone").collect() == before


def test_estimators_keep_their_params_on_disk(spark, tmp_path):
    Pipeline(stages=_stages("normal")).write().save(str(tmp_path / "unfitted"))
    indexer, regressor = Pipeline.load(str(tmp_path / "unfitted")).getStages()
    assert indexer.getOrDefault("output_col") == "zone_index" and regressor.settings() == _stages("normal")[1].settings()


def test_servable_output(trips):
    model = Pipeline(stages=_stages("normal")).fit(trips)
    stage = model.stages[1]
    out = model.transform(trips, {stage.output: "mean_std"})
    assert {"mean_value", "std"} <= set(out.columns) and "loc" not in out.columns


@pytest.mark.parametrize("small", [True, False])
def test_vocabulary_of_many_values(spark, monkeypatch, small):
    """A frequent value, a null and 50,000 rare ones; above the broadcast bound a shuffle gives the same indices."""
    if not small:
        monkeypatch.setattr(vocabularies, "broadcast_if_small", lambda df: df)
    rare = spark.range(50_000).select(F.format_string("v%05d", "id").alias("v"))
    rows = rare.unionByName(spark.range(30_000).select(F.lit("hot").alias("v"))).unionByName(spark.createDataFrame([(None,)], "v string"))
    table = ordered_vocabulary(rows, "v")
    assert table.agg(F.count("*"), F.min("position"), F.max("position"), F.countDistinct("position")).first()[:] == (50_001, 1, 50_001, 50_001)
    assert table.where("value = 'hot' or value = 'v00000'").orderBy("value").collect()[:] == [("hot", 1, 30_000), ("v00000", 2, 1)]
    found = look_up(rows, "v", ordered_vocabulary(rows, "v", "frequency", 4), "index")
    assert {tuple(r) for r in found.groupBy("index").count().collect()} == {(1, 30_000), (2, 1), (3, 1), (0, 49_999)}
    assert found.where("index = 2").first().v == "v49999"
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "v49999" not in plan and "hot" not in plan.replace("hot AS v", "")
    with pytest.raises(ValueError):
        ordered_vocabulary(rows, "v", "length")


def test_geojson_lines_and_collections(spark, tmp_path):
    ring = [[0, 0], [0, 2], [2, 2], [0, 0]]
    one = {"type": "Feature", "properties": {"zone_row": 1, "location_id": 7, "zone_name": "A é", "more": [1]}, "geometry": {"type": "Polygon", "coordinates": [ring]}}
    two = {"type": "Feature", "properties": {"zone_row": 2}, "geometry": {"type": "MultiPolygon", "coordinates": [[ring, ring], [ring]]}}
    none = {"type": "Feature", "properties": {"zone_row": 3}, "geometry": None}
    shape = [[(float(x), float(y)) for x, y in ring]]
    expected = {1: (7, "A é", [shape]), 2: (None, None, [shape * 2, shape]), 3: (None, None, None)}
    texts = {"lines": "\n".join(json.dumps(f) for f in (one, two, none)),
             "exported": "{\n\"type\": \"FeatureCollection\",\n\"features\": [\n" + ",\n".join(json.dumps(f, ensure_ascii=False) for f in (one, two, none)) + "\n]\n}\n",
             "whole": json.dumps({"type": "FeatureCollection", "features": [one, two, none]})}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
        got = read_geojson_zones(spark, str(tmp_path / name)).collect()
        assert {r.zone_row: (r.location_id, r.zone_name, r.shape) for r in got} == expected, name
    write_geojson_zones(read_geojson_zones(spark, str(tmp_path / "lines")), zone_vertices(read_geojson_zones(spark, str(tmp_path / "lines"))), str(tmp_path / "again"))
    assert {r.zone_row: (r.location_id, r.zone_name, r.shape) for r in read_geojson_zones(spark, str(tmp_path / "again")).collect()} == expected
    for broken in ('{"type": "Feature", "geometry": {"type": "Point", "coordinates": [1, 2]}}', '{"type": "Feature", "geometry": {"type": "Poly'):
        (tmp_path / "broken").write_text(broken)
        with pytest.raises(Exception, match="no zone polygon"):
            read_geojson_zones(spark, str(tmp_path / "broken")).collect()
