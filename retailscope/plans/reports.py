"""Reports over the typed and curated customer tables.

Every report is a function of (spark, root) returning a lazy DataFrame; the
DataFrame-level work lives in ``retailscope.operators``.  Reports that fuse
several single-figure summaries compute them in one aggregation pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null
from ..functions.constants import (
    CHANNEL_COLUMNS,
    KEPT_STATUSES,
    MARITAL_STATUS_TRANSLATION,
    OTHER_STATUS,
    SOURCE_COLUMNS,
    SPEND_COLUMNS,
    TYPED_COLUMNS,
)
from ..operators import aggregate, profile, ranking
from ..operators.columns import recoded
from ..operators.filters import drop_incomplete, filter_equals, filter_missing
from ..sources.tables import read_table
from .customers import curated_frame, latest_snapshot, snapshot_frame, typed_frame, type_customers


# ---------------------------------------------------------------- data quality


def missing_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and present counts for each of the 27 typed columns."""
    return profile.missing_counts(typed_frame(spark, root))


def category_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every translated education and marital status value with its row count."""
    return profile.category_counts(typed_frame(spark, root), ["Educacao", "Status_civil"])


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of complete customers per education and marital status value."""
    complete = drop_incomplete(typed_frame(spark, root))
    return profile.category_share(complete, ["Educacao", "Status_civil"])


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Source columns holding one value in every extract row."""
    return profile.constant_columns(read_table(spark, root, "customer_extracts"), SOURCE_COLUMNS)


def missing_income_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of customers lacking income per translated marital status."""
    snapshot = latest_snapshot(read_table(spark, root, "customer_extracts"), ["ID", "Marital_Status", "Income"])
    statuses = snapshot.select(recoded("Marital_Status", MARITAL_STATUS_TRANSLATION).alias("Status_civil"), "Income")
    return aggregate.missing_share(statuses, "Status_civil", nan_to_null(F.col("Income")).isNull())


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and missing-income rows of the raw, snapshot, typed and
    curated stages.

    The snapshot, typed and curated figures come from one pass over the typed
    table: typing keeps one row per snapshot row, turns NaN income into NULL, and
    the curated rows are exactly the complete typed rows.
    """
    raw = read_table(spark, root, "customer_extracts")
    snapshot = snapshot_frame(spark, root)
    typed = type_customers(snapshot)
    complete = F.lit(True)
    for c in TYPED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    raw_row = raw.agg(
        F.count(F.lit(1)).alias("r_rows"),
        F.count_if(F.col("Income").isNull() | F.isnan("Income")).alias("r_missing"),
    )
    typed_row = typed.agg(
        F.count(F.lit(1)).alias("t_rows"),
        F.count_if(F.col("Renda_familiar").isNull()).alias("t_missing"),
        F.count_if(complete).alias("c_rows"),
    )
    raw_stage = raw_row.select(
        F.lit("raw").alias("stage"),
        F.col("r_rows").alias("row_count"),
        F.lit(len(raw.columns)).alias("column_count"),
        F.col("r_missing").alias("missing_income_rows"),
    )
    def stage(name: str, rows: str, columns: int, missing) -> F.Column:
        return F.struct(
            F.lit(name).alias("stage"),
            F.col(rows).alias("row_count"),
            F.lit(columns).alias("column_count"),
            missing.alias("missing_income_rows"),
        )

    later = F.array(
        stage("snapshot", "t_rows", len(snapshot.columns), F.col("t_missing")),
        stage("typed", "t_rows", len(typed.columns), F.col("t_missing")),
        stage("curated", "c_rows", 27, F.lit(0).cast("long")),
    )
    return raw_stage.unionByName(typed_row.select(F.inline(later)))


def duplicate_customer_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of curated customers equal in every column but ID and Resposta."""
    return profile.duplicate_groups(curated_frame(spark, root), ["ID", "Resposta"], "ID", "Resposta")


def missing_income_preview(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """First ``n`` typed customers lacking income, by education then birth year."""
    missing = filter_missing(typed_frame(spark, root), "Renda_familiar")
    return missing.orderBy(
        F.col("Educacao").asc_nulls_first(), F.col("Ano_nascimento").asc_nulls_first(), F.col("ID").asc()
    ).limit(n)


def other_status_customers(spark: SparkSession, root: str) -> DataFrame:
    """Curated customers whose marital status was collapsed to Outros."""
    return filter_equals(curated_frame(spark, root), "EstadoCivil", OTHER_STATUS)


def curated_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A preview of ``n`` curated rows (any rows)."""
    return curated_frame(spark, root).limit(n)


# ----------------------------------------------------------------- frequencies


def income_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "RendaFamiliar")


def education_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "Educacao", order="count")


def birth_year_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "AnoNascimento", order="key")


def age_band_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "FaixadeIdade", order="key")


def income_band_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "FaixaSalarial", order="key")


def enrolment_date_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "Data_cadastro", order="key")


def enrolment_quarter_frequency(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.frequency(curated_frame(spark, root), "PeriodoCadastro", order="key")


def marital_status_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Complete customers per status before and after rare statuses collapse.

    Both stages come from one pass: each complete row contributes its translated
    status to 'before' and its collapsed status to 'after'.
    """
    complete = drop_incomplete(typed_frame(spark, root))
    status = F.col("Status_civil")
    collapsed = F.when(status.isin(KEPT_STATUSES), status).otherwise(F.lit(OTHER_STATUS))
    both = complete.select(
        F.explode(F.array(
            F.struct(F.lit("before").alias("stage"), status.alias("status")),
            F.struct(F.lit("after").alias("stage"), collapsed.alias("status")),
        )).alias("_s")
    ).select("_s.*")
    return (
        both.groupBy("stage", "status")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("stage").desc(), F.col("customers").asc(), F.col("status").asc_nulls_first())
    )


def campaigns_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.distinct_values(curated_frame(spark, root), "CampanhasAceitas")


# --------------------------------------------------------------- grouped totals


def campaigns_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.grouped_sums(
        curated_frame(spark, root), ["EstadoCivil", "Educacao"],
        {"campaigns_accepted": "CampanhasAceitas"}, order_by_keys=True,
    )


def dependents_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    return aggregate.grouped_sums(
        curated_frame(spark, root), ["AnoNascimento", "Educacao"],
        {"children": "Num_criancas", "teenagers": "Num_adolescentes"}, order_by_keys=True,
    )


def channel_totals_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Web, catalogue, store purchases and site visits per status, in one pass."""
    return aggregate.grouped_sums(
        curated_frame(spark, root), ["EstadoCivil"],
        {
            "web_purchases": "ComprasPeloSite",
            "catalog_purchases": "ComprasPeloCatalogo",
            "store_purchases": "ComprasEmLoja",
            "site_visits": "VisitasSiteMes",
        },
    )


def spend_profile_by_education(spark: SparkSession, root: str) -> DataFrame:
    """Total spend and sum/max/min/mean of every category and of discounted
    purchases per education level, in one aggregation pass."""
    return aggregate.measure_profile(
        curated_frame(spark, root), "Educacao", SPEND_COLUMNS + ["ComprasComDesconto"], "GastoTotal"
    )


def segment_spend_cube(spark: SparkSession, root: str) -> DataFrame:
    """Customers and spend by age band x income band with all subtotals."""
    cube = aggregate.cube_totals(
        curated_frame(spark, root),
        {"age_band": "FaixadeIdade", "income_band": "FaixaSalarial"},
        {
            frozenset({"age_band", "income_band"}): "both",
            frozenset({"age_band"}): "age",
            frozenset({"income_band"}): "income",
            frozenset(): "all",
        },
        [F.count(F.lit(1)).alias("customers"), F.sum("GastoTotal").alias("total_spend")],
    )
    return cube.select(
        "level", "age_band", "income_band", "customers", "total_spend",
        (F.col("total_spend") / F.col("customers")).alias("mean_spend"),
    )


def channel_mix_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    sums = aggregate.grouped_sums(
        curated_frame(spark, root), ["FaixadeIdade"],
        {"web": CHANNEL_COLUMNS[0], "catalog": CHANNEL_COLUMNS[1], "store": CHANNEL_COLUMNS[2]},
    )
    total = F.col("web") + F.col("catalog") + F.col("store")
    sums = sums.withColumn("total", total)
    return sums.select(
        "FaixadeIdade", "web", "catalog", "store", "total",
        *[F.try_divide(F.col(c).cast("double"), F.col("total")).alias(f"{c}_share") for c in ("web", "catalog", "store")],
    )


def campaign_acceptance_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return curated_frame(spark, root).groupBy("EstadoCivil", "Educacao").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("CampanhasAceitas") > 0).alias("accepted_any"),
        F.avg(F.col("CampanhasAceitas").cast("double")).alias("mean_campaigns"),
        F.avg(F.col("Resposta").cast("double")).alias("response_rate"),
    )


def enrolment_cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return curated_frame(spark, root).groupBy("PeriodoCadastro").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("GastoTotal").cast("double")).alias("mean_spend"),
        F.avg(F.col("CampanhasAceitas").cast("double")).alias("mean_campaigns"),
        F.avg(F.col("Resposta").cast("double")).alias("response_rate"),
    )


def approx_income_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Income quartiles per education level from mergeable quantile sketches;
    rank error is at most n / ``accuracy``."""
    q = F.percentile_approx("RendaFamiliar", [0.25, 0.5, 0.75], accuracy)
    return curated_frame(spark, root).groupBy("Educacao").agg(
        F.count(F.lit(1)).alias("customers"), q.alias("_q")
    ).select(
        "Educacao", "customers", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


# ------------------------------------------------------------ ranks and windows


def age_band_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers within each age band in ascending ID order."""
    base = curated_frame(spark, root).select("ID", "FaixadeIdade")
    return ranking.position_in_order(base, ["FaixadeIdade"], "ID", name="NLinhas").select(
        "ID", "FaixadeIdade", "NLinhas"
    )


def spend_rank_in_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of total spend (largest first) within each age band.

    ``Ranking`` is the rank of a window ordered by its own partition key: every
    row ties with its whole band, so that dense rank is always 1.
    """
    base = curated_frame(spark, root).select("ID", "FaixadeIdade", "GastoTotal")
    ranked = ranking.dense_rank_by_value(base, ["FaixadeIdade"], "GastoTotal", descending=True, name="spend_rank")
    return ranked.select("ID", "FaixadeIdade", "GastoTotal", F.lit(1).alias("Ranking"), "spend_rank")


def top_spenders_per_education(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    base = curated_frame(spark, root).select("Educacao", "ID", "GastoTotal")
    top = ranking.top_k_per_group(base, "Educacao", [F.col("GastoTotal").desc(), F.col("ID").asc()], k)
    return top.select("Educacao", "position", "ID", "GastoTotal")


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 by position in sorted order.

    Scores come from per-value position ranges; only rows of values that straddle
    a score boundary are ranked individually.
    """
    base = curated_frame(spark, root).select(
        "ID",
        F.col("Num_dias_ultima_compra").alias("_r"),
        (F.col("ComprasPeloSite").cast("long") + F.col("ComprasPeloCatalogo") + F.col("ComprasEmLoja")).alias("_f"),
        F.col("GastoTotal").alias("_m"),
    )
    # The small base is read by every scoring branch; checkpointing it to the
    # shared checkpoint folder computes the customer pipeline once.
    base = base.checkpoint()
    r_scores = ranking.position_scores(base, "ID", "_r", descending=True, name="_rs")
    f_scores = ranking.position_scores(base, "ID", "_f", name="_fs")
    m_scores = ranking.position_scores(base, "ID", "_m", name="_ms")
    scored = r_scores.join(f_scores, "ID").join(m_scores, "ID")
    r, f, m = F.col("_rs"), F.col("_fs"), F.col("_ms")
    return scored.select(
        "ID", r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm"),
    )
