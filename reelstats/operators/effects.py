"""Additive effect models fitted in one ordered pass.

``prediction = mu + b_1[level_1] + ... + b_k[level_k]``: ``mu`` is the mean
label and each effect ``b_i`` is, per level of factor ``i``, the mean of what
the mean and the earlier effects leave unexplained. No effect is revisited,
there is no shrinkage, and predictions are neither clamped nor rounded. A
null level is a level of its own; a level the model never saw gives a null
prediction.

Scale: each effect is a grouped mean, computed with partial aggregation so
that a movie or user holding a large share of the rows costs no more than
any other. Every effect table is written out as soon as it is fitted, which
keeps later plans from re-deriving earlier effects. Lookups broadcast an
effect table only when its row count is proven small; a large one (users,
typically) is joined by a shuffle, and the residual rows after that join
are written once, so later factors never repeat it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ..functions import day_label, strict_avg
from ..functions.calendar import SECONDS_PER_DAY
from ..session import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, materialize, materialize_measured

# Leaderboard wording for the default factors.
FACTOR_NAMES = {
    "movie_id": "movie",
    "user_id": "user",
    "week_of_rating": "week",
    "year_of_release": "release year",
    "genres": "genres",
}


def method_name(depth: int, factors: list[str]) -> str:
    if depth == 0:
        return "mean"
    f = factors[depth - 1]
    return "+ " + FACTOR_NAMES.get(f, f)


@dataclass
class EffectModel:
    """A fitted model: the mean and one effect table per factor, in order."""

    label: str
    mu: float | None
    n_rows: int
    factors: list[str]
    effects: list[DataFrame] = field(default_factory=list)
    small: list[bool] = field(default_factory=list)

    def effect(self, factor: str) -> DataFrame:
        """The effect table of one factor: the level column, ``effect`` and ``n_ratings``."""
        return self.effects[self.factors.index(factor)]

    def with_effects(self, rows: DataFrame, depth: int | None = None) -> DataFrame:
        """``rows`` with columns ``_e0`` .. ``_e{depth-1}``: the looked-up effects (null when unseen)."""
        depth = len(self.factors) if depth is None else depth
        out = rows
        for i in range(depth):
            out = lookup(out, self.effects[i], self.factors[i], f"_e{i}", self.small[i])
        return out

    def prediction(self, depth: int) -> Column:
        """The prediction at ``depth`` over a frame from ``with_effects``."""
        expr = F.lit(self.mu).cast("double")
        for i in range(depth):
            expr = expr + F.col(f"_e{i}")
        return expr

    def predict(self, rows: DataFrame, depth: int | None = None, out: str = "prediction") -> DataFrame:
        """``rows`` plus the prediction at ``depth`` (all factors by default)."""
        depth = len(self.factors) if depth is None else depth
        scored = self.with_effects(rows, depth)
        return scored.select(*rows.columns, self.prediction(depth).alias(out))

    def model_table(self) -> DataFrame:
        """One row per factor level: (depth, factor, level as text, effect), plus
        depth 0 for the mean. Weeks read 'YYYY-MM-DD'; a null level stays null."""
        spark = self.effects[0].sparkSession if self.effects else None
        parts = []
        for i, (f, eff) in enumerate(zip(self.factors, self.effects)):
            c = F.col(f)
            if isinstance(eff.schema[f].dataType, TimestampType):
                level = day_label(c)
            else:
                level = c.cast("string")
            parts.append(
                eff.select(
                    F.lit(i + 1).cast("int").alias("depth"),
                    F.lit(f).alias("factor"),
                    level.alias("level"),
                    F.col("effect"),
                )
            )
        mean_row = spark.createDataFrame(
            [(0, "mu", None, self.mu)], "depth int, factor string, level string, effect double"
        )
        out = mean_row
        for p in parts:
            out = out.unionByName(p)
        return out


def save_model(model: EffectModel, path: str) -> None:
    """Store ``model`` in the new folder ``path``, with typed levels, for ``load_model``.

    The description is written last, so a save that was stopped midway can't
    be loaded. An existing model is never overwritten: jobs may be reading it.
    """
    for i, effect in enumerate(model.effects):
        effect.write.mode("error").parquet(f"{path}/effect-{i}")
    about = [(model.label, model.mu, model.n_rows, model.factors, model.small)]
    schema = "label string, mu double, n_rows bigint, factors array<string>, small array<boolean>"
    SparkSession.active().createDataFrame(about, schema).write.mode("error").parquet(f"{path}/about")


def load_model(spark: SparkSession, path: str) -> EffectModel:
    """The model that ``save_model`` stored in ``path``; reads no ratings."""
    about = spark.read.parquet(f"{path}/about").first().asDict()
    effects = [spark.read.parquet(f"{path}/effect-{i}") for i in range(len(about["factors"]))]
    return EffectModel(**about, effects=effects)


def typed_levels(table: DataFrame) -> DataFrame:
    """A model table (see ``EffectModel.model_table``) with its level texts back in their types.

    The level is in the column of its factor's type: id_level, week_level,
    year_level or genres_level; the others are null, and for the mean and for
    a null level all four are.
    """

    def level(*factors: str) -> Column:
        return F.when(F.col("factor").isin(*factors), F.col("level"))

    day = F.unix_date(level("week_of_rating").cast("date")).cast("long")
    return table.select(
        "depth",
        "factor",
        level("movie_id", "user_id").cast("long").alias("id_level"),
        F.timestamp_seconds(day * SECONDS_PER_DAY).alias("week_level"),
        level("year_of_release").cast("int").alias("year_level"),
        level("genres").alias("genres_level"),
        "effect",
    )


def lookup(rows: DataFrame, effect: DataFrame, key: str, out: str, small: bool) -> DataFrame:
    """Left join of one effect onto ``rows`` by ``key``, null matching null."""
    side = effect.select(F.col(key).alias("_key"), F.col("effect").alias(out))
    if small:
        side = F.broadcast(side)
    return rows.join(side, rows[key].eqNullSafe(side["_key"]), "left").drop("_key")


def fit_effects(
    rows: DataFrame,
    factors: list[str],
    label: str = "rating",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> EffectModel:
    """Fit ``mu`` and one effect per factor, in the given order, on ``rows``.

    Means are strict: a null residual makes its level's effect null, and an
    empty input gives a null ``mu``.
    """
    head = rows.agg(strict_avg(label).alias("mu"), F.count(F.lit(1)).alias("n")).first()
    mu, n = head["mu"], head["n"]
    model = EffectModel(label=label, mu=mu, n_rows=n, factors=list(factors))
    resid = rows.select(*factors, (F.col(label) - F.lit(mu).cast("double")).alias("_r"))
    for i, f in enumerate(factors):
        eff = resid.groupBy(f).agg(strict_avg("_r").alias("effect"), F.count(F.lit(1)).alias("n_ratings"))
        eff, n_levels, n_bytes = materialize_measured(eff, f"effect-{i}")
        small = n_levels <= max_broadcast_rows and n_bytes <= max_broadcast_bytes
        model.effects.append(eff)
        model.small.append(small)
        if i + 1 < len(factors):
            later = factors[i + 1 :]
            resid = lookup(resid, eff, f, "_e", small).select(*later, (F.col("_r") - F.col("_e")).alias("_r"))
            if not small:
                resid = materialize(resid, "residuals")
    return model


def rmse_aggregates(label: Column, prediction: Column, tag: str) -> list[Column]:
    """Aggregates for the root mean squared error of one prediction (divisor n).

    The error is null when any prediction is null; ``n_unscored_<tag>``
    counts those rows so that the gap is visible.
    """
    missing = F.count_if(prediction.isNull())
    err = F.sqrt(F.avg(F.pow(label - prediction, 2)))
    return [
        F.when(missing == 0, err).alias(f"rmse_{tag}"),
        missing.alias(f"n_unscored_{tag}"),
    ]


def depth_leaderboard(model: EffectModel, rows: DataFrame, depths: list[int] | None = None) -> DataFrame:
    """Score ``rows`` at each depth in one pass: (depth, method, rmse, n_rows, n_unscored).

    Every effect is looked up once and all depths share one aggregation.
    """
    depths = list(range(len(model.factors) + 1)) if depths is None else depths
    scored = model.with_effects(rows, max(depths))
    label = F.col(model.label)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for d in depths:
        aggs += rmse_aggregates(label, model.prediction(d), str(d))
    one = scored.agg(*aggs)
    entries = [
        F.struct(
            F.lit(d).cast("int").alias("depth"),
            F.lit(method_name(d, model.factors)).alias("method"),
            F.col(f"rmse_{d}").alias("rmse"),
            F.col("n_rows"),
            F.col(f"n_unscored_{d}").alias("n_unscored"),
        )
        for d in depths
    ]
    return one.select(F.inline(F.array(*entries)))
