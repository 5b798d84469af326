"""SQL reports over the curated table, exposed to SQL as the view ``marketing``.

Values are bound as named parameters rather than pasted into the text, and the
store-purchase maximum is a scalar subquery instead of a number typed by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .customers import curated_frame

MARKETING_VIEW = "marketing"

ENROLMENTS_BY_YEAR = """
WITH wanted AS (SELECT explode(:years) AS year),
counts AS (
  SELECT year(Data_cadastro) AS year, count(*) AS enrolments
  FROM marketing
  WHERE year(Data_cadastro) IN (SELECT year FROM wanted)
  GROUP BY year(Data_cadastro)
)
SELECT w.year, coalesce(c.enrolments, 0L) AS enrolments
FROM wanted w LEFT JOIN counts c ON c.year = w.year
"""

MAX_STORE_PURCHASES = "SELECT max(ComprasEmLoja) AS max_store_purchases FROM marketing"

TOP_STORE_BUYERS_BY_EDUCATION = """
SELECT Educacao, customers
FROM (
    SELECT Educacao, ComprasEmLoja, count(*) AS customers, max(max(ComprasEmLoja)) OVER () AS most
    FROM marketing
    GROUP BY Educacao, ComprasEmLoja
)
WHERE ComprasEmLoja = most
"""

MAX_WEB_PURCHASES = "SELECT max(ComprasPeloSite) AS max_web_purchases FROM marketing"

HEAVY_WEB_BUYERS = """
SELECT * FROM marketing
WHERE ComprasPeloSite > :threshold
ORDER BY Educacao, ID
LIMIT :row_limit
"""

HEAVY_WEB_BUYERS_IN_AGE_BANDS = """
SELECT count(*) AS customers FROM marketing
WHERE ComprasPeloSite > :threshold AND FaixadeIdade IN (:first_band, :second_band)
"""


def register_marketing_view(curated: DataFrame, name: str = MARKETING_VIEW) -> DataFrame:
    """Expose the curated table to SQL under ``name`` (a session temporary view)."""
    curated.createOrReplaceTempView(name)
    return curated


def _with_view(spark: SparkSession, root: str) -> None:
    register_marketing_view(curated_frame(spark, root))


def enrolments_by_year(spark: SparkSession, root: str, years=(2012, 2013, 2014)) -> DataFrame:
    _with_view(spark, root)
    return spark.sql(ENROLMENTS_BY_YEAR, args={"years": F.array(*[F.lit(int(y)) for y in years])})


def max_store_purchases(spark: SparkSession, root: str) -> DataFrame:
    _with_view(spark, root)
    return spark.sql(MAX_STORE_PURCHASES)


def top_store_buyers_by_education(spark: SparkSession, root: str) -> DataFrame:
    _with_view(spark, root)
    return spark.sql(TOP_STORE_BUYERS_BY_EDUCATION)


def max_web_purchases(spark: SparkSession, root: str) -> DataFrame:
    _with_view(spark, root)
    return spark.sql(MAX_WEB_PURCHASES)


def heavy_web_buyers(spark: SparkSession, root: str, threshold: int = 10, row_limit: int = 90) -> DataFrame:
    _with_view(spark, root)
    return spark.sql(HEAVY_WEB_BUYERS, args={"threshold": threshold, "row_limit": row_limit})


def heavy_web_buyers_in_age_bands(
    spark: SparkSession,
    root: str,
    threshold: int = 10,
    bands=("Entre 40 e 60 anos", "Entre 60 e 80 anos"),
) -> DataFrame:
    _with_view(spark, root)
    return spark.sql(
        HEAVY_WEB_BUYERS_IN_AGE_BANDS,
        args={"threshold": threshold, "first_band": bands[0], "second_band": bands[1]},
    )
