"""Model jobs on the customer tables: k-means segments, response propensity and
income imputation, trained and applied with Spark ML.

Training data stays distributed; only fixed-size summaries reach the driver
(feature means and deviations, k cluster centres, model coefficients).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import run_table
from .customers import curated_frame, typed_frame

# Segment features as SQL expressions over the curated table.
SEGMENT_FEATURES = {
    "income": "RendaFamiliar",
    "wine": "ValorGastoVinho",
    "fruit": "ValorGastoFrutas",
    "meat": "ValorGastoCarne",
    "fish": "ValorGastoPeixe",
    "sweets": "ValorGastoDoces",
    "gold": "ValorGastoOuro",
    "web": "ComprasPeloSite",
    "catalog": "ComprasPeloCatalogo",
    "store": "ComprasEmLoja",
    "visits": "VisitasSiteMes",
    "household": "Num_criancas + Num_adolescentes",
}
DEFAULT_SEGMENTS = 5
SEED = 20240601


# ------------------------------------------------------------------- segments


def standardise(df: DataFrame, features: dict[str, str], key: str) -> DataFrame:
    """``key`` plus each feature scaled to mean 0 and population deviation 1
    (a constant feature becomes 0).  One aggregation pass yields the moments."""
    raw = df.select(key, *[F.expr(e).cast("double").alias(n) for n, e in features.items()])
    moments = raw.agg(
        *[F.avg(n).alias(f"m_{n}") for n in features], *[F.stddev_pop(n).alias(f"s_{n}") for n in features]
    ).first()
    cols = []
    for n in features:
        mean, sd = moments[f"m_{n}"], moments[f"s_{n}"]
        if mean is None or not sd:
            cols.append(F.lit(0.0).alias(n))
        else:
            cols.append(((F.col(n) - F.lit(mean)) / F.lit(sd)).alias(n))
    return raw.select(key, *cols)


def _distance(names: list[str], centre: list[float]) -> Column:
    return sum((F.col(n) - F.lit(float(c))) ** 2 for n, c in zip(names, centre))


def _nearest(names: list[str], centres: list[list[float]]) -> Column:
    dists = [F.struct(_distance(names, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]
    return F.least(*dists)["j"] if len(dists) > 1 else F.lit(0)


def kmeans_segments(
    df: DataFrame, features: dict[str, str], key: str = "ID", k: int = DEFAULT_SEGMENTS, seed: int = SEED,
    tolerance: float = 1e-7,
) -> DataFrame:
    """(key, segment) from k-means on standardised features.

    Spark ML's k-means (k-means|| start) finds the clustering; a few exact
    Lloyd steps then re-centre on member means and re-assign until no centre moves
    by more than ``tolerance`` in any feature (in standard deviations), so every
    customer is nearest to the mean of its own segment.  All ``k`` segments have
    members; fewer than ``k`` different customers are an error.
    """
    names = list(features)
    scaled = standardise(df, features, key).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-6, featuresCol="features").fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # Each step is a fresh plan over the persisted features: the assignment
    # depends only on the features and the k centres, so no lineage builds up.
    # Every step lowers the within-segment sum of squares, so the loop ends.
    while True:
        distance = F.least(*[_distance(names, c) for c in centres], F.lit(float("inf")))
        means = scaled.groupBy(_nearest(names, centres).alias("segment")).agg(*[F.avg(n).alias(n) for n in names]).orderBy("segment").collect()
        moved = [[float(r[n]) for n in names] for r in means]
        if len(moved) < k:
            # Give the customer farthest from every centre a segment of its own.
            far = scaled.withColumn("_far", distance).orderBy(F.desc("_far"), key).first()
            if far is None or far["_far"] == 0:
                scaled.unpersist()
                raise ValueError(f"there are fewer than {k} different customers")
            centres = moved + [[float(far[n]) for n in names]]
            continue
        shift = max(abs(a - b) for old, new in zip(centres, moved) for a, b in zip(old, new)) if len(centres) == k else tolerance + 1
        centres = moved
        if shift <= tolerance:
            break
    segments = run_table(scaled.select(key, _nearest(names, centres).cast("int").alias("segment")), "segments")
    scaled.unpersist()
    return segments


def customer_kmeans_segments(spark: SparkSession, root: str, k: int = DEFAULT_SEGMENTS) -> DataFrame:
    return kmeans_segments(curated_frame(spark, root), SEGMENT_FEATURES, "ID", k)


# ---------------------------------------------------------------- propensity

PROPENSITY_NUMERIC = [
    "AnoNascimento", "RendaFamiliar", "Num_criancas", "Num_adolescentes", "Num_dias_ultima_compra",
    "ValorGastoVinho", "ValorGastoFrutas", "ValorGastoCarne", "ValorGastoPeixe", "ValorGastoDoces",
    "ValorGastoOuro", "ComprasComDesconto", "ComprasPeloSite", "ComprasPeloCatalogo", "ComprasEmLoja",
    "VisitasSiteMes", "Reclamacao", "CampanhasAceitas", "GastoTotal",
]
PROPENSITY_CATEGORICAL = ["Educacao", "EstadoCivil"]


def holdout(id_col: str = "ID", folds: int = 5) -> Column:
    """True for held-out rows: IDs divisible by ``folds``."""
    return F.pmod(F.col(id_col), F.lit(folds)) == 0


def response_scores(curated: DataFrame, label: str = "Resposta") -> DataFrame:
    """(ID, score): the probability that ``label`` is 1, from a logistic
    regression trained on every row outside the hold-out fold."""
    data = curated.select(
        "ID", F.col(label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in PROPENSITY_NUMERIC],
        F.year("Data_cadastro").cast("double").alias("enrol_year"),
        *PROPENSITY_CATEGORICAL,
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in PROPENSITY_CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in PROPENSITY_CATEGORICAL], outputCols=[f"{c}_oh" for c in PROPENSITY_CATEGORICAL]
    )
    assembler = VectorAssembler(
        inputCols=PROPENSITY_NUMERIC + ["enrol_year"] + [f"{c}_oh" for c in PROPENSITY_CATEGORICAL],
        outputCol="raw_features", handleInvalid="keep",
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50)
    # Fitting makes several passes (indexers, scaler, optimiser); keep the input
    # once instead of recomputing it from the extracts for every pass.
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    model = Pipeline(stages=[*indexers, encoder, assembler, scaler, lr]).fit(data.where(~holdout()))
    scores = run_table(model.transform(data).select("ID", vector_to_array("probability")[1].alias("score")), "response-scores")
    data.unpersist()
    return scores


def response_propensity(spark: SparkSession, root: str) -> DataFrame:
    return response_scores(curated_frame(spark, root))


# ---------------------------------------------------------------- imputation

IMPUTATION_NUMERIC = [
    "Ano_nascimento", "Num_criancas", "Num_adolescentes", "Num_dias_ultima_compra", "ValorGastoVinho",
    "ValorGastoFrutas", "ValorGastoCarne", "ValorGastoPeixe", "ValorGastoDoces", "ValorGastoOuro",
    "ComprasComDesconto", "ComprasPeloSite", "ComprasPeloCatalogo", "ComprasEmLoja", "VisitasSiteMes",
]
IMPUTATION_CATEGORICAL = ["Educacao", "Status_civil"]


def income_model(typed: DataFrame, train_filter: Column | None = None):
    """Fit a gradient-boosted regression of income on the other attributes,
    using rows whose income is known (and ``train_filter`` when given)."""
    data = typed.select(
        "ID", F.col("Renda_familiar").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in IMPUTATION_NUMERIC], *IMPUTATION_CATEGORICAL,
    )
    imputer = Imputer(inputCols=IMPUTATION_NUMERIC, outputCols=[f"{c}_f" for c in IMPUTATION_NUMERIC], strategy="median")
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in IMPUTATION_CATEGORICAL]
    assembler = VectorAssembler(
        inputCols=[f"{c}_f" for c in IMPUTATION_NUMERIC] + [f"{c}_oh" for c in IMPUTATION_CATEGORICAL],
        outputCol="features", handleInvalid="keep",
    )
    # One column per category: trees then take any number of different values.
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in IMPUTATION_CATEGORICAL], outputCols=[f"{c}_oh" for c in IMPUTATION_CATEGORICAL], dropLast=False
    )
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=SEED)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(F.col("label").isNotNull())
    if train_filter is not None:
        train = train.where(train_filter)
    return Pipeline(stages=[imputer, *indexers, encoder, assembler, gbt]).fit(train), data


def impute_income(typed: DataFrame) -> DataFrame:
    """(ID, Renda_familiar, income_filled, income_imputed) for every customer:
    the known income, or the model's estimate where it is missing."""
    model, data = income_model(typed)
    known = F.col("label")
    filled = run_table(
        model.transform(data).select(
            "ID",
            known.alias("Renda_familiar"),
            F.coalesce(known, F.greatest("prediction", F.lit(0.0))).alias("income_filled"),
            known.isNull().alias("income_imputed"),
        ),
        "incomes",
    )
    data.unpersist()
    return filled


def income_imputation_model(spark: SparkSession, root: str) -> DataFrame:
    return impute_income(typed_frame(spark, root))
