"""A trained churn model as a value that can be written, read and used to score players."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import SurvivalConfig
from .cox import CoxModel, prediction_columns
from .features import bin_by_edges, sessions_per_day
from .survival import cox_design_columns


@dataclass(frozen=True)
class ChurnModel:
    """All that scoring needs: bin edges, coefficients with their means, baseline hazard and risk cuts."""

    observation_days: float
    edges: list[float]
    cox: CoxModel
    baseline: list[tuple[int, float]]
    cuts: list[float]

    def score(self, players: DataFrame, config: SurvivalConfig = SurvivalConfig()) -> DataFrame:
        """Add the predictions to players who need not have been in the training; only rounds and arm are looked at."""
        rate = sessions_per_day(F.col("sum_gamerounds"), self.observation_days)
        binned = players.withColumn("sessions_per_day", rate).withColumns({
            "session_frequency_bin": bin_by_edges(F.col("sessions_per_day"), self.edges),
            "version_gate_40": cox_design_columns()["version_gate_40"]})
        return prediction_columns(binned, self.cox, self.baseline, self.cuts, config)

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the model as one line of JSON into the new folder ``path``."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "model string").coalesce(1).write.text(path)

    @staticmethod
    def read(spark: SparkSession, path: str) -> ChurnModel:
        fields = json.loads(spark.read.text(path).first()[0])
        cox = {k: tuple(v) if isinstance(v, list) else v for k, v in fields.pop("cox").items()}
        cox["covariance"] = tuple(map(tuple, cox["covariance"]))
        baseline = [(day, hazard) for day, hazard in fields.pop("baseline")]
        return ChurnModel(cox=CoxModel(**cox), baseline=baseline, **fields)
