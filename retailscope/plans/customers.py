"""The customer pipeline: current snapshot, typed table and curated table.

Each stage is a function from DataFrame to DataFrame, composed lazily so Catalyst
sees one plan: column pruning and filters reach the extract scan, and the only
shuffle is the one that picks each customer's latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (
    band,
    nan_to_null,
    parse_day_first_date,
    parse_year_text,
    quarter_label,
    row_sum,
)
from ..functions.constants import (
    ACCEPTED_FLAG_COLUMNS,
    AGE_BANDS,
    CURATED_RENAMES,
    EDUCATION_TRANSLATION,
    INCOME_BAND_DEFAULT,
    INCOME_BANDS,
    KEPT_STATUSES,
    LOAD_COLUMNS,
    MARITAL_STATUS_TRANSLATION,
    OTHER_STATUS,
    SOURCE_COLUMNS,
    SPEND_COLUMNS,
    TYPED_NAMES,
)
from ..operators.columns import collapsed, recoded
from ..operators.filters import drop_incomplete
from ..operators.versions import latest_per_key
from ..sources.tables import read_table
from ..storage import run_table

# Order in which competing versions of one customer are ranked; the greatest wins.
VERSION_ORDER = ["extracted_at", "batch_id", "source_file"]

CURATED_COLUMNS = [
    "ID", "AnoNascimento", "Educacao", "EstadoCivil", "RendaFamiliar", "Num_criancas",
    "Num_adolescentes", "Data_cadastro", "Num_dias_ultima_compra", "ValorGastoVinho",
    "ValorGastoFrutas", "ValorGastoCarne", "ValorGastoPeixe", "ValorGastoDoces",
    "ValorGastoOuro", "ComprasComDesconto", "ComprasPeloSite", "ComprasPeloCatalogo",
    "ComprasEmLoja", "VisitasSiteMes", "Reclamacao", "Resposta", "CampanhasAceitas",
    "GastoTotal", "FaixadeIdade", "FaixaSalarial", "PeriodoCadastro",
]


def latest_snapshot(extracts: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Current record per customer ID: its latest extracted version.

    Late-delivered files carry an older ``extracted_at`` and so never replace a
    newer version.  Rows with a NULL ID are left out; IDs compare exactly.  Reports
    that need few source columns (``ID`` among them) name them, and no others are read.
    """
    return latest_per_key(extracts.select(*columns, *LOAD_COLUMNS), "ID", VERSION_ORDER)


def type_customers(snapshot: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Translate and type customer records, binding every column by source name.

    Birth year text becomes an integer, enrolment text a date, NaN income NULL, and
    education and marital status are translated by exact match.  The whole stage
    is one projection.  Columns named in ``keep`` pass unchanged.
    """
    special = {
        "ID": F.col("ID").cast("long"),
        "Year_Birth": parse_year_text("Year_Birth"),
        "Education": recoded("Education", EDUCATION_TRANSLATION),
        "Marital_Status": recoded("Marital_Status", MARITAL_STATUS_TRANSLATION),
        "Income": nan_to_null(F.col("Income").cast("double")),
        "Dt_Customer": parse_day_first_date("Dt_Customer"),
    }
    missing = [c for c in TYPED_NAMES if c not in snapshot.columns]
    if missing:
        raise ValueError(f"extract lacks source columns {missing}")
    return snapshot.select(*[
        special.get(src, F.col(src).cast("int")).alias(typed) for src, typed in TYPED_NAMES.items()
    ], *keep)


def curate_customers(typed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The 27-column curated table.

    Incomplete rows go first, so the NULL age bands and quarters produced later
    survive.  Rare statuses collapse to 'Outros', the five campaign flags become
    their sum, and spend, age, income and enrolment-quarter columns are added,
    all in one projection over the complete rows.  Columns named in ``keep`` pass
    unchanged, and a NULL in them drops nothing.
    """
    complete = drop_incomplete(typed, [c for c in typed.columns if c not in keep])
    derived = {
        "EstadoCivil": collapsed("Status_civil", KEPT_STATUSES, OTHER_STATUS),
        "CampanhasAceitas": row_sum(ACCEPTED_FLAG_COLUMNS),
        "GastoTotal": row_sum(SPEND_COLUMNS),
        "FaixadeIdade": band("Ano_nascimento", AGE_BANDS),
        "FaixaSalarial": band("Renda_familiar", INCOME_BANDS, INCOME_BAND_DEFAULT),
        "PeriodoCadastro": quarter_label("Data_cadastro"),
    }
    source = {new: old for old, new in CURATED_RENAMES.items()}
    return complete.select(*[
        (derived[c] if c in derived else F.col(source.get(c, c))).alias(c) for c in CURATED_COLUMNS
    ], *keep)


def snapshot_frame(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(read_table(spark, root, "customer_extracts"))


def typed_frame(spark: SparkSession, root: str) -> DataFrame:
    return type_customers(snapshot_frame(spark, root))


def curated_frame(spark: SparkSession, root: str) -> DataFrame:
    return curate_customers(typed_frame(spark, root))


def customer_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current record of every customer, columns copied unchanged."""
    return snapshot_frame(spark, root)


def typed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Typed and translated current customer records (27 columns)."""
    return typed_frame(spark, root)


def curated_customers(spark: SparkSession, root: str) -> DataFrame:
    """Build the curated table, write it to the shared folder and return it."""
    return run_table(curated_frame(spark, root), "curated_customers")
