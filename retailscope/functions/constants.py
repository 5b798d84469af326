"""Fixed vocabularies of the customer data: column names, translations and bands.

The values here define the published tables, so they are written out in full and
in their natural order.  Everything else in the library takes them as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 29 columns of a delivered customer extract, in delivery order.
SOURCE_COLUMNS = [
    "ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
    "Dt_Customer", "Recency", "MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
    "MntSweetProducts", "MntGoldProds", "NumDealsPurchases", "NumWebPurchases",
    "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth", "AcceptedCmp3",
    "AcceptedCmp4", "AcceptedCmp5", "AcceptedCmp1", "AcceptedCmp2", "Complain",
    "Z_CostContact", "Z_Revenue", "Response",
]

# Load columns the extract store adds to every delivered row.
LOAD_COLUMNS = ["batch_id", "extracted_at", "source_file"]

# Source columns that hold text in the raw extract; ID and Income are numbers,
# every other source column is an integer count or flag.
TEXT_SOURCE_COLUMNS = ["Year_Birth", "Education", "Marital_Status", "Dt_Customer"]
DECIMAL_SOURCE_COLUMNS = ["Income"]
BIGINT_SOURCE_COLUMNS = ["ID"]
INT_SOURCE_COLUMNS = [
    c for c in SOURCE_COLUMNS
    if c not in TEXT_SOURCE_COLUMNS + DECIMAL_SOURCE_COLUMNS + BIGINT_SOURCE_COLUMNS
]

# Columns that hold the same value in every row of an extract, dropped when typing.
CONSTANT_SOURCE_COLUMNS = ["Z_CostContact", "Z_Revenue"]

# Source name -> typed name, in the column order of the typed customer table.
TYPED_NAMES = {
    "ID": "ID",
    "Year_Birth": "Ano_nascimento",
    "Education": "Educacao",
    "Marital_Status": "Status_civil",
    "Income": "Renda_familiar",
    "Kidhome": "Num_criancas",
    "Teenhome": "Num_adolescentes",
    "Dt_Customer": "Data_cadastro",
    "Recency": "Num_dias_ultima_compra",
    "MntWines": "ValorGastoVinho",
    "MntFruits": "ValorGastoFrutas",
    "MntMeatProducts": "ValorGastoCarne",
    "MntFishProducts": "ValorGastoPeixe",
    "MntSweetProducts": "ValorGastoDoces",
    "MntGoldProds": "ValorGastoOuro",
    "NumDealsPurchases": "ComprasComDesconto",
    "NumWebPurchases": "ComprasPeloSite",
    "NumCatalogPurchases": "ComprasPeloCatalogo",
    "NumStorePurchases": "ComprasEmLoja",
    "NumWebVisitsMonth": "VisitasSiteMes",
    "AcceptedCmp1": "AceiteOferta1Cam",
    "AcceptedCmp2": "AceiteOferta2Cam",
    "AcceptedCmp3": "AceiteOferta3Cam",
    "AcceptedCmp4": "AceiteOferta4Cam",
    "AcceptedCmp5": "AceiteOferta5Cam",
    "Complain": "Reclamacao",
    "Response": "Resposta",
}
TYPED_COLUMNS = list(TYPED_NAMES.values())

# Education levels translated to Portuguese; PhD and unlisted values pass unchanged.
EDUCATION_TRANSLATION = {
    "Graduation": "Graduacao",
    "Master": "Mestrado",
    "Basic": "Basico",
    "2n Cycle": "Pos-graduacao",
}

# Marital statuses translated to Portuguese; unlisted values pass unchanged.
MARITAL_STATUS_TRANSLATION = {
    "Single": "Solteiro",
    "Together": "Uniao_estavel",
    "Married": "Casado",
    "Divorced": "Divorciado",
    "Widow": "Viuvo",
    "Alone": "Sozinho",
}

# Statuses kept in the curated table; every other value is collapsed to OTHER_STATUS.
KEPT_STATUSES = ["Solteiro", "Uniao_estavel", "Casado", "Divorciado", "Viuvo"]
OTHER_STATUS = "Outros"

# Renames applied when the typed table becomes the curated table.
CURATED_RENAMES = {
    "Ano_nascimento": "AnoNascimento",
    "Status_civil": "EstadoCivil",
    "Renda_familiar": "RendaFamiliar",
}

ACCEPTED_FLAG_COLUMNS = [
    "AceiteOferta1Cam", "AceiteOferta2Cam", "AceiteOferta3Cam", "AceiteOferta4Cam",
    "AceiteOferta5Cam",
]
SPEND_COLUMNS = [
    "ValorGastoVinho", "ValorGastoFrutas", "ValorGastoCarne", "ValorGastoPeixe",
    "ValorGastoDoces", "ValorGastoOuro",
]
CHANNEL_COLUMNS = ["ComprasPeloSite", "ComprasPeloCatalogo", "ComprasEmLoja"]


@dataclass(frozen=True)
class Band:
    """One labelled interval of a numeric column; None leaves an end unbounded."""

    label: str
    low: float | None = None
    high: float | None = None
    low_inclusive: bool = True
    high_inclusive: bool = False


# Age bands by birth year: 1891-1920, 1921-1940, 1941-1960, 1961-1980, 1981-1996.
AGE_BANDS = [
    Band("Mais de 100 anos", 1891, 1920, True, True),
    Band("Entre 80 e 100 anos", 1921, 1940, True, True),
    Band("Entre 60 e 80 anos", 1941, 1960, True, True),
    Band("Entre 40 e 60 anos", 1961, 1980, True, True),
    Band("Entre 20 e 40 anos", 1981, 1996, True, True),
]

# Income bands: (1000, 20000), then [20000, 40000) ... [80000, 100000); everything
# else, incomes of 1000 or less included, is labelled INCOME_BAND_DEFAULT.
INCOME_BANDS = [
    Band("1000----|20000", 1000, 20000, False, False),
    Band("20000---|40000", 20000, 40000),
    Band("40000---|60000", 40000, 60000),
    Band("60000---|80000", 60000, 80000),
    Band("80000--|100000", 80000, 100000),
]
INCOME_BAND_DEFAULT = "Acima de 100000"

# Enrolment quarters are labelled for these years only, as "<q>º trimestre <yyyy>"
# with the masculine ordinal indicator U+00BA.
QUARTER_FIRST_YEAR = 2012
QUARTER_LAST_YEAR = 2014
QUARTER_LABEL_SUFFIX = "º trimestre "

# Campaign flag columns of the extract, one per campaign code.
CAMPAIGN_CODES = [
    "AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5",
    "Response",
]
