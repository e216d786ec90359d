"""Filling gaps of a mixed table by random forests, column by column, until the fills settle.

After Stekhoven and Buehlmann (2012): gaps start as means and modes.  A sweep
visits the columns from the fewest gaps to the most and predicts each one's
gaps from all other columns.  Sweeps go on while the fills still change less
each time; the one before the last is kept.

Every sweep is a table, written with its forests.  The next sweep reads it, so
no plan grows with the number of sweeps, and a stopped run goes on from the
last one that was finished.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import path_exists


def _known(df: DataFrame, column: str) -> Column:
    """The column, null also where it is not a number."""
    is_float = isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))
    return F.when(~F.isnan(column), F.col(column)) if is_float else F.col(column)


def _index(column: str) -> str:
    return f"_index_{column}"


@dataclass
class ForestImputer:
    """``fill`` are the columns whose gaps are filled, ``use`` others that help to predict them.

    Text columns have at most ``levels`` levels.  Columns outside both lists,
    such as labels, are carried along and never looked at.
    """

    fill: list[str]
    use: list[str]
    trees: int = 20
    depth: int = 8
    levels: int = 200
    most_sweeps: int = 10
    seed: int = 1

    def fit(self, rows: DataFrame, folder: str) -> ForestImputerModel:
        """Fill ``rows``; tables and forests go to ``folder``, where a stopped run on the same rows is taken up again."""
        columns = [*self.fill, *self.use]
        text = [c for c in columns if isinstance(rows.schema[c].dataType, T.StringType)]
        starts = rows.agg(*[(F.mode(c, True) if c in text else F.avg(_known(rows, c))).alias(c) for c in columns]).first().asDict()
        # A column without any value can't be filled, nor help.
        columns = [c for c in columns if starts[c] is not None]
        text = [c for c in text if c in columns]
        model = ForestImputerModel(self, rows.sparkSession, folder, [], columns, text, starts, rows.schema, 0)
        first = f"{folder}/sweep-0"
        if not path_exists(rows.sparkSession, f"{first}/_SUCCESS"):
            model.started(rows).write.mode("overwrite").parquet(first)
        table = rows.sparkSession.read.parquet(first)
        gaps = table.agg(F.count(F.lit(1)), *[F.count_if(f"_gap_{c}").alias(c) for c in columns]).first().asDict()
        model.order = sorted((c for c in self.fill if gaps.get(c)), key=lambda c: (gaps[c], c))
        if not model.order:
            return model
        if text:
            indexer = StringIndexer(inputCols=text, outputCols=[*map(_index, text)], handleInvalid="keep", stringOrderType="alphabetAsc").fit(table)
            if (most := max(map(len, indexer.labelsArray))) > self.levels:
                raise ValueError(f"a text column has {most} levels, more than {self.levels}")
            indexer.write().overwrite().save(f"{folder}/levels")
        before = None
        for sweep in range(1, self.most_sweeps + 1):
            change = model.sweep(sweep)
            if before and not any(new < old for new, old in zip(change, before)):
                break
            before, model.n_sweeps = change, sweep
        return model


@dataclass
class ForestImputerModel:
    """Fitted forests of the kept sweep; ``table`` has the filled rows of the fit, ``transform`` fills others."""

    imputer: ForestImputer
    spark: SparkSession
    folder: str
    order: list[str]
    columns: list[str]
    text: list[str]
    starts: dict[str, object]
    schema: T.StructType
    n_sweeps: int

    def started(self, rows: DataFrame) -> DataFrame:
        """Gaps filled with means and modes, and marked."""
        known = {c: _known(rows, c) for c in self.columns}
        marked = rows.withColumns({f"_gap_{c}": known[c].isNull() for c in self.columns})
        return marked.withColumns({c: F.coalesce(known[c], self._as_stored(c, F.lit(self.starts[c]))) for c in self.columns})

    def _as_stored(self, column: str, value: Column) -> Column:
        kind = self.schema[column].dataType
        return (F.round(value) if isinstance(kind, T.IntegralType) else value).cast(kind)

    def _levels(self) -> StringIndexerModel | None:
        return StringIndexerModel.load(f"{self.folder}/levels") if self.text else None

    def _vectors(self, rows: DataFrame, column: str, levels: StringIndexerModel | None) -> DataFrame:
        inputs = [_index(c) if c in self.text else c for c in self.columns if c != column]
        return VectorAssembler(inputCols=inputs, outputCol="_features").transform(levels.transform(rows) if levels else rows)

    def _predicted(self, rows: DataFrame, column: str, forest, levels: StringIndexerModel | None) -> DataFrame:
        """``rows`` with the column's gaps predicted from the others as they now are."""
        value = F.col("_prediction")
        if column in self.text:
            names = levels.labelsArray[self.text.index(column)]
            value = F.coalesce(F.try_element_at(F.array(*map(F.lit, names)), value.cast("int") + 1), F.col(column))
        found = forest.transform(self._vectors(rows, column, levels))
        return found.withColumn(column, F.when(F.col(f"_gap_{column}"), self._as_stored(column, value)).otherwise(F.col(column))).select(*rows.columns)

    def sweep(self, number: int) -> tuple[float, float]:
        """Write sweep ``number`` unless it is there; how much it changed numbers and text.

        Numbers: squared change over squared value, over all gaps; text: the share of gaps with another level.
        """
        spark, path, levels = self.spark, f"{self.folder}/sweep-{number}", self._levels()
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rows = spark.read.parquet(f"{self.folder}/sweep-{number - 1}")
            rows = rows.withColumns({f"_was_{c}": F.col(c) for c in self.order})
            forests = []
            for column in self.order:
                is_text = column in self.text
                learner = (RandomForestClassifier if is_text else RandomForestRegressor)(
                    featuresCol="_features", labelCol=_index(column) if is_text else column, predictionCol="_prediction",
                    numTrees=self.imputer.trees, maxDepth=self.imputer.depth, maxBins=self.imputer.levels + 2, seed=self.imputer.seed + number,
                )
                forests.append(learner.fit(self._vectors(rows.where(~F.col(f"_gap_{column}")), column, levels)))
                rows = self._predicted(rows, column, forests[-1], levels)
            PipelineModel(forests).write().overwrite().save(f"{self.folder}/forests-{number}")
            rows.write.mode("overwrite").parquet(path)
        moved, size, other, gaps = F.lit(0.0), F.lit(0.0), F.lit(0), F.lit(0)
        for c in self.order:
            gap, now, was = F.col(f"_gap_{c}"), F.col(c), F.col(f"_was_{c}")
            if c in self.text:
                other, gaps = other + F.count_if(gap & (now != was)), gaps + F.count_if(gap)
            else:
                moved, size = moved + F.coalesce(F.sum(F.when(gap, (now - was) ** 2)), F.lit(0.0)), size + F.coalesce(F.sum(F.when(gap, now**2)), F.lit(0.0))
        moved, size, other, gaps = spark.read.parquet(path).agg(moved, size, other, gaps).first()
        return (moved / size if size else 0.0, other / gaps if gaps else 0.0)

    @property
    def table(self) -> DataFrame:
        """The filled rows of the fit, with their columns as they came."""
        return self.spark.read.parquet(f"{self.folder}/sweep-{self.n_sweeps}").select(*self.schema.names)

    def transform(self, rows: DataFrame, passes: int = 2) -> DataFrame:
        """Fill other rows by the kept forests; text levels unknown to the fit are a level of their own.

        The first pass still meets means and modes in columns that it has not
        reached; the second replaces what came of them.
        """
        filled = self.started(rows)
        if self.n_sweeps:
            forests, levels = PipelineModel.load(f"{self.folder}/forests-{self.n_sweeps}").stages, self._levels()
            for column, forest in [*zip(self.order, forests)] * passes:
                filled = self._predicted(filled, column, forest, levels)
        return filled.select(*rows.columns)
