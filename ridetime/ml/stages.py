"""The travel-time network as ``pyspark.ml`` stages, for pipelines, tuners and saved pipelines."""

from __future__ import annotations

from dataclasses import fields

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.functions.distributions import neg_log_likelihood, pinball_loss
from ridetime.ml.model import FitSettings, TravelTimeEstimator, TravelTimeModel
from ridetime.operators.vocabularies import look_up, ordered_vocabulary
from ridetime.sources.splits import SPLIT_SCHEMA, FILE_ORDER


def _param(name: str, doc: str, converter=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _FitParams(Params):
    """One param per field of ``FitSettings``, under its name, and what the rows' columns mean."""

    target_col = _param("target_col", "column with the observed travel time in seconds", TypeConverters.toString)
    split_col = _param("split_col", "column that says train or validation; without it a share of the rows validates", TypeConverters.toString)
    validation_share = _param("validation_share", "share of the rows that validates where no column says so", TypeConverters.toFloat)

    def settings(self) -> FitSettings:
        return FitSettings(**{f.name: self.getOrDefault(f.name) for f in fields(FitSettings)})


for _field in fields(FitSettings):
    setattr(_FitParams, _field.name, _param(_field.name, f"setting {_field.name} of the fit"))


class TravelTimeRegressor(Estimator, _FitParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the travel-time network to any table with the features and the target.

    Statistics and vocabularies are learned from the rows it trains on, so a tuner
    never leaks held-out rows. The columns that give stored rows their order are
    used where they exist.
    """

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**{**FitSettings(schedule="averaged").__dict__, "target_col": "target", "split_col": "split", "validation_share": 0.1})
        self._set(**params)

    def _rows(self, dataset: DataFrame) -> DataFrame:
        s = self.settings()
        target, split = self.getOrDefault("target_col"), self.getOrDefault("split_col")
        features = s.numeric_features + s.one_hot_features + s.embedded_features
        content = F.xxhash64(*features, target)
        held_out = F.pmod(F.xxhash64(F.lit(s.seed), content), F.lit(10_000)) < round(10_000 * self.getOrDefault("validation_share"))
        named = F.col(split) if split in dataset.columns else F.when(held_out, "validation").otherwise("train")
        order = [F.col(c) if c in dataset.columns else (content if c == "record_pos" else F.lit(None)).cast(SPLIT_SCHEMA[c].dataType).alias(c)
                 for c in FILE_ORDER]
        return dataset.select(*features, F.col(target).alias("target"), named.alias("split"), *[o for o, c in zip(order, FILE_ORDER) if c not in features])

    def _fit(self, dataset: DataFrame) -> TravelTimeNetwork:
        network = TravelTimeEstimator(self.settings()).fit(self._rows(dataset))
        return TravelTimeNetwork(network)._resetUid(self.uid)


class _NetworkWriter(MLWriter):
    def __init__(self, stage: TravelTimeNetwork):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.network.save(self.sparkSession, f"{path}/network")


class _NetworkReader(MLReader):
    def load(self, path: str) -> TravelTimeNetwork:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = TravelTimeNetwork(TravelTimeModel.load(self.sparkSession, f"{path}/network"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class TravelTimeNetwork(Model, MLWritable, MLReadable):
    """A fitted network as a pipeline stage; appends ``loc`` and ``scale``, ``quantiles``, or ``mean_value`` and ``std``."""

    output = _param("output", "params for the parameters of the distribution, mean_std for its mean and standard deviation", TypeConverters.toString)

    def __init__(self, network: TravelTimeModel):
        super().__init__()
        self.network = network
        self._setDefault(output=network.output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        n = self.network
        return TravelTimeModel(n.spec, n.params, n.stats, n.settings, n.history, self.getOrDefault("output")).transform(dataset)

    def write(self) -> MLWriter:
        return _NetworkWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _NetworkReader()


class TravelTimeEvaluator(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Mean loss of predictions, less being better: negative log-likelihood, or pinball loss for family ``quantile``."""

    family = _param("family", "lognormal, normal or quantile", TypeConverters.toString)
    levels = _param("levels", "levels of the quantiles", TypeConverters.toListFloat)
    target_col = _param("target_col", "column with the observed travel time in seconds", TypeConverters.toString)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(family="lognormal", levels=FitSettings().levels, target_col="target")
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        y, family = F.col(self.getOrDefault("target_col")).cast("double"), self.getOrDefault("family")
        loss = pinball_loss(y, "quantiles", self.getOrDefault("levels")) if family == "quantile" else neg_log_likelihood(F.lit(family), y, "loc", "scale")
        mean = dataset.agg(F.avg(loss)).first()[0]
        return float("nan") if mean is None else mean

    def isLargerBetter(self) -> bool:
        return False


class _VocabularyParams(Params):
    input_col = _param("input_col", "column with the values", TypeConverters.toString)
    output_col = _param("output_col", "column for the index, 0 for unknown values", TypeConverters.toString)
    by = _param("by", "order of the vocabulary: value or frequency", TypeConverters.toString)
    max_tokens = _param("max_tokens", "most indices given out, that of unknown values included", TypeConverters.toInt)


class VocabularyIndexer(Estimator, _VocabularyParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the vocabulary of a column as a table, however many values it has."""

    def __init__(self, **params):
        super().__init__()
        self._setDefault(by="value", max_tokens=None)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> VocabularyIndex:
        table = ordered_vocabulary(dataset, self.getOrDefault("input_col"), self.getOrDefault("by"), self.getOrDefault("max_tokens"))
        return self._copyValues(VocabularyIndex(table))


class _VocabularyWriter(MLWriter):
    def __init__(self, stage: VocabularyIndex):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.table.write.parquet(f"{path}/vocabulary")


class _VocabularyReader(MLReader):
    def load(self, path: str) -> VocabularyIndex:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = VocabularyIndex(self.sparkSession.read.parquet(f"{path}/vocabulary"))
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class VocabularyIndex(Model, _VocabularyParams, MLWritable, MLReadable):
    """Appends the index of each value by a join with the vocabulary ``table``."""

    def __init__(self, table: DataFrame):
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return look_up(dataset, self.getOrDefault("input_col"), self.table, self.getOrDefault("output_col"))

    def write(self) -> MLWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _VocabularyReader()
