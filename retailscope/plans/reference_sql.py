"""DuckDB reference SQL for the customer queries, used as independent test oracles.

Each constant is a complete DuckDB query over the raw tables registered as views
under their own names (``customer_extracts`` ...).  They restate each query's
definition in plain SQL, independently of the Spark code, so the two can be
compared row for row.  Types are cast to match the Spark results.
"""

from __future__ import annotations

# Typed column names, in order, as the typed customer table defines them.
_TYPED = [
    "ID", "Ano_nascimento", "Educacao", "Status_civil", "Renda_familiar", "Num_criancas",
    "Num_adolescentes", "Data_cadastro", "Num_dias_ultima_compra", "ValorGastoVinho",
    "ValorGastoFrutas", "ValorGastoCarne", "ValorGastoPeixe", "ValorGastoDoces",
    "ValorGastoOuro", "ComprasComDesconto", "ComprasPeloSite", "ComprasPeloCatalogo",
    "ComprasEmLoja", "VisitasSiteMes", "AceiteOferta1Cam", "AceiteOferta2Cam",
    "AceiteOferta3Cam", "AceiteOferta4Cam", "AceiteOferta5Cam", "Reclamacao", "Resposta",
]

_SOURCE = [
    "ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
    "Dt_Customer", "Recency", "MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
    "MntSweetProducts", "MntGoldProds", "NumDealsPurchases", "NumWebPurchases",
    "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth", "AcceptedCmp3",
    "AcceptedCmp4", "AcceptedCmp5", "AcceptedCmp1", "AcceptedCmp2", "Complain",
    "Z_CostContact", "Z_Revenue", "Response",
]

# Rows of one key that tie on the version order are told apart by their other
# columns, so the chosen row is deterministic (the greatest, NULL lowest).
_TIEBREAK_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in _SOURCE if c != "ID")
_TIEBREAK_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in _SOURCE if c != "ID")

_CURATED_COLUMNS = (
    "ID, AnoNascimento, Educacao, EstadoCivil, RendaFamiliar, Num_criancas, Num_adolescentes, "
    "Data_cadastro, Num_dias_ultima_compra, ValorGastoVinho, ValorGastoFrutas, ValorGastoCarne, "
    "ValorGastoPeixe, ValorGastoDoces, ValorGastoOuro, ComprasComDesconto, ComprasPeloSite, "
    "ComprasPeloCatalogo, ComprasEmLoja, VisitasSiteMes, Reclamacao, Resposta, CampanhasAceitas, "
    "GastoTotal, FaixadeIdade, FaixaSalarial, PeriodoCadastro"
)

CUSTOMER_CTES = r"""
WITH snapshot AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_extracts WHERE ID IS NOT NULL)
  QUALIFY row_number() OVER (
    PARTITION BY ID ORDER BY extracted_at DESC, batch_id DESC, source_file DESC, """ + _TIEBREAK_DESC + r""") = 1
),
cleaned AS (
  SELECT *,
    regexp_replace(Year_Birth, '^\s+|\s+$', '', 'g') AS yb,
    regexp_replace(Dt_Customer, '^\s+|\s+$', '', 'g') AS dt
  FROM snapshot
),
typed AS (
  SELECT
    CAST(ID AS BIGINT) AS ID,
    CASE WHEN regexp_full_match(yb, '[0-9]+(\.0*)?')
         THEN TRY_CAST(regexp_extract(yb, '^([0-9]+)', 1) AS INTEGER) END AS Ano_nascimento,
    CASE Education WHEN 'Graduation' THEN 'Graduacao' WHEN 'Master' THEN 'Mestrado'
         WHEN 'Basic' THEN 'Basico' WHEN '2n Cycle' THEN 'Pos-graduacao' ELSE Education END AS Educacao,
    CASE Marital_Status WHEN 'Single' THEN 'Solteiro' WHEN 'Together' THEN 'Uniao_estavel'
         WHEN 'Married' THEN 'Casado' WHEN 'Divorced' THEN 'Divorciado' WHEN 'Widow' THEN 'Viuvo'
         WHEN 'Alone' THEN 'Sozinho' ELSE Marital_Status END AS Status_civil,
    CASE WHEN isnan(Income) THEN NULL ELSE CAST(Income AS DOUBLE) END AS Renda_familiar,
    Kidhome AS Num_criancas,
    Teenhome AS Num_adolescentes,
    CASE
      WHEN regexp_full_match(dt, '[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}') THEN TRY_CAST(
        printf('%s-%02d-%02d',
          regexp_extract(dt, '([0-9]{4})$', 1),
          CAST(regexp_extract(dt, '^[0-9]{1,2}[-/]([0-9]{1,2})', 1) AS INTEGER),
          CAST(regexp_extract(dt, '^([0-9]{1,2})', 1) AS INTEGER)) AS DATE)
      WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE)
    END AS Data_cadastro,
    Recency AS Num_dias_ultima_compra,
    MntWines AS ValorGastoVinho, MntFruits AS ValorGastoFrutas, MntMeatProducts AS ValorGastoCarne,
    MntFishProducts AS ValorGastoPeixe, MntSweetProducts AS ValorGastoDoces, MntGoldProds AS ValorGastoOuro,
    NumDealsPurchases AS ComprasComDesconto, NumWebPurchases AS ComprasPeloSite,
    NumCatalogPurchases AS ComprasPeloCatalogo, NumStorePurchases AS ComprasEmLoja,
    NumWebVisitsMonth AS VisitasSiteMes,
    AcceptedCmp1 AS AceiteOferta1Cam, AcceptedCmp2 AS AceiteOferta2Cam, AcceptedCmp3 AS AceiteOferta3Cam,
    AcceptedCmp4 AS AceiteOferta4Cam, AcceptedCmp5 AS AceiteOferta5Cam,
    Complain AS Reclamacao, Response AS Resposta
  FROM cleaned
),
complete AS (
  SELECT * FROM typed WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _TYPED) + r"""
),
curated AS (
  SELECT ID, Ano_nascimento AS AnoNascimento, Educacao,
    CASE WHEN Status_civil IN ('Solteiro', 'Uniao_estavel', 'Casado', 'Divorciado', 'Viuvo')
         THEN Status_civil ELSE 'Outros' END AS EstadoCivil,
    Renda_familiar AS RendaFamiliar, Num_criancas, Num_adolescentes, Data_cadastro,
    Num_dias_ultima_compra, ValorGastoVinho, ValorGastoFrutas, ValorGastoCarne, ValorGastoPeixe,
    ValorGastoDoces, ValorGastoOuro, ComprasComDesconto, ComprasPeloSite, ComprasPeloCatalogo,
    ComprasEmLoja, VisitasSiteMes, Reclamacao, Resposta,
    CAST(AceiteOferta1Cam AS BIGINT) + AceiteOferta2Cam + AceiteOferta3Cam + AceiteOferta4Cam
      + AceiteOferta5Cam AS CampanhasAceitas,
    CAST(ValorGastoVinho AS BIGINT) + ValorGastoFrutas + ValorGastoCarne + ValorGastoPeixe
      + ValorGastoDoces + ValorGastoOuro AS GastoTotal,
    CASE WHEN Ano_nascimento BETWEEN 1891 AND 1920 THEN 'Mais de 100 anos'
         WHEN Ano_nascimento BETWEEN 1921 AND 1940 THEN 'Entre 80 e 100 anos'
         WHEN Ano_nascimento BETWEEN 1941 AND 1960 THEN 'Entre 60 e 80 anos'
         WHEN Ano_nascimento BETWEEN 1961 AND 1980 THEN 'Entre 40 e 60 anos'
         WHEN Ano_nascimento BETWEEN 1981 AND 1996 THEN 'Entre 20 e 40 anos' END AS FaixadeIdade,
    CASE WHEN Renda_familiar > 1000 AND Renda_familiar < 20000 THEN '1000----|20000'
         WHEN Renda_familiar >= 20000 AND Renda_familiar < 40000 THEN '20000---|40000'
         WHEN Renda_familiar >= 40000 AND Renda_familiar < 60000 THEN '40000---|60000'
         WHEN Renda_familiar >= 60000 AND Renda_familiar < 80000 THEN '60000---|80000'
         WHEN Renda_familiar >= 80000 AND Renda_familiar < 100000 THEN '80000--|100000'
         ELSE 'Acima de 100000' END AS FaixaSalarial,
    CASE WHEN year(Data_cadastro) BETWEEN 2012 AND 2014
         THEN CAST(quarter(Data_cadastro) AS VARCHAR) || 'º trimestre ' || CAST(year(Data_cadastro) AS VARCHAR)
    END AS PeriodoCadastro
  FROM complete
)
"""


def _with(body: str) -> str:
    return CUSTOMER_CTES + body


LATEST_SNAPSHOT_SQL = _with("SELECT * FROM snapshot")
TYPED_CUSTOMERS_SQL = _with("SELECT " + ", ".join(_TYPED) + " FROM typed")
CURATED_CUSTOMERS_SQL = _with(f"SELECT {_CURATED_COLUMNS} FROM curated")

MISSING_VALUE_PROFILE_SQL = _with("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL) AS present FROM typed"
    for c in _TYPED
))

CATEGORY_DOMAINS_SQL = _with("""
SELECT 'Educacao' AS column_name, Educacao AS value, count(*) AS rows FROM typed GROUP BY Educacao
UNION ALL
SELECT 'Status_civil', Status_civil, count(*) FROM typed GROUP BY Status_civil
""")

TABLE_SHAPE_SQL = _with("""
SELECT 'raw' AS stage, count(*) AS row_count, CAST(32 AS INTEGER) AS column_count,
       count(*) FILTER (WHERE Income IS NULL OR isnan(Income)) AS missing_income_rows
FROM customer_extracts
UNION ALL
SELECT 'snapshot', count(*), 32, count(*) FILTER (WHERE Income IS NULL OR isnan(Income)) FROM snapshot
UNION ALL
SELECT 'typed', count(*), 27, count(*) FILTER (WHERE Renda_familiar IS NULL) FROM typed
UNION ALL
SELECT 'curated', count(*), 27, 0 FROM curated
""")

MISSING_INCOME_BY_STATUS_SQL = _with("""
SELECT Status_civil, count(*) AS customers,
       count(*) FILTER (WHERE Renda_familiar IS NULL) AS missing_income,
       CAST(100.0 * count(*) FILTER (WHERE Renda_familiar IS NULL) AS DOUBLE) / count(*) AS missing_pct
FROM typed GROUP BY Status_civil
""")

CONSTANT_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(min({v}) AS VARCHAR) AS value FROM customer_extracts
HAVING count(*) FILTER (WHERE {m}) = count(*)
    OR (count(*) FILTER (WHERE {m}) = 0 AND min({v}) = max({v}))"""
    for c in _SOURCE
    for m, v in [(
        f"{c} IS NULL OR isnan({c})" if c == "Income" else f"{c} IS NULL",
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c == "Income" else c,
    )]
)

CATEGORY_SHARE_SQL = _with("""
SELECT 'Educacao' AS column_name, Educacao AS value, count(*) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM complete) AS share_pct
FROM complete GROUP BY Educacao
UNION ALL
SELECT 'Status_civil', Status_civil, count(*), 100.0 * count(*) / (SELECT count(*) FROM complete)
FROM complete GROUP BY Status_civil
""")

DUPLICATE_CUSTOMER_CANDIDATES_SQL = _with("""
SELECT min(ID) AS min_id, max(ID) AS max_id, count(*) AS rows,
       count(*) FILTER (WHERE Resposta = 1) AS responses
FROM curated
GROUP BY AnoNascimento, Educacao, EstadoCivil, RendaFamiliar, Num_criancas, Num_adolescentes,
  Data_cadastro, Num_dias_ultima_compra, ValorGastoVinho, ValorGastoFrutas, ValorGastoCarne,
  ValorGastoPeixe, ValorGastoDoces, ValorGastoOuro, ComprasComDesconto, ComprasPeloSite,
  ComprasPeloCatalogo, ComprasEmLoja, VisitasSiteMes, Reclamacao, CampanhasAceitas, GastoTotal,
  FaixadeIdade, FaixaSalarial, PeriodoCadastro
HAVING count(*) > 1
""")

MISSING_INCOME_PREVIEW_SQL = _with(
    "SELECT " + ", ".join(_TYPED) + " FROM typed WHERE Renda_familiar IS NULL "
    "ORDER BY Educacao NULLS FIRST, Ano_nascimento NULLS FIRST, ID LIMIT 50"
)

OTHER_STATUS_CUSTOMERS_SQL = _with(f"SELECT {_CURATED_COLUMNS} FROM curated WHERE EstadoCivil = 'Outros'")


def _frequency(column: str, order: str | None) -> str:
    tail = f" ORDER BY {order}" if order else ""
    return _with(f"SELECT {column}, count(*) AS customers FROM curated GROUP BY {column}{tail}")


INCOME_FREQUENCY_SQL = _frequency("RendaFamiliar", None)
EDUCATION_FREQUENCY_SQL = _frequency("Educacao", "customers, Educacao")
BIRTH_YEAR_FREQUENCY_SQL = _frequency("AnoNascimento", "AnoNascimento NULLS FIRST")
AGE_BAND_FREQUENCY_SQL = _frequency("FaixadeIdade", "FaixadeIdade NULLS FIRST")
INCOME_BAND_FREQUENCY_SQL = _frequency("FaixaSalarial", "FaixaSalarial NULLS FIRST")
ENROLMENT_DATE_FREQUENCY_SQL = _frequency("Data_cadastro", "Data_cadastro NULLS FIRST")
ENROLMENT_QUARTER_FREQUENCY_SQL = _frequency("PeriodoCadastro", "PeriodoCadastro NULLS FIRST")

MARITAL_STATUS_FREQUENCY_SQL = _with("""
SELECT * FROM (
  SELECT 'before' AS stage, Status_civil AS status, count(*) AS customers FROM complete GROUP BY Status_civil
  UNION ALL
  SELECT 'after', EstadoCivil, count(*) FROM curated GROUP BY EstadoCivil
) ORDER BY stage DESC, customers, status NULLS FIRST
""")

CAMPAIGNS_ACCEPTED_VALUES_SQL = _with(
    "SELECT DISTINCT CampanhasAceitas FROM curated ORDER BY CampanhasAceitas"
)

CAMPAIGNS_BY_SEGMENT_SQL = _with("""
SELECT EstadoCivil, Educacao, CAST(sum(CampanhasAceitas) AS BIGINT) AS campaigns_accepted
FROM curated GROUP BY EstadoCivil, Educacao ORDER BY EstadoCivil NULLS FIRST, Educacao NULLS FIRST
""")

DEPENDENTS_BY_COHORT_SQL = _with("""
SELECT AnoNascimento, Educacao, CAST(sum(Num_criancas) AS BIGINT) AS children,
       CAST(sum(Num_adolescentes) AS BIGINT) AS teenagers
FROM curated GROUP BY AnoNascimento, Educacao ORDER BY AnoNascimento NULLS FIRST, Educacao NULLS FIRST
""")

CHANNEL_TOTALS_BY_STATUS_SQL = _with("""
SELECT EstadoCivil, CAST(sum(ComprasPeloSite) AS BIGINT) AS web_purchases,
       CAST(sum(ComprasPeloCatalogo) AS BIGINT) AS catalog_purchases,
       CAST(sum(ComprasEmLoja) AS BIGINT) AS store_purchases,
       CAST(sum(VisitasSiteMes) AS BIGINT) AS site_visits
FROM curated GROUP BY EstadoCivil
""")

SPEND_PROFILE_BY_EDUCATION_SQL = _with("\nUNION ALL\n".join(
    f"""SELECT Educacao, '{m}' AS measure, CAST(sum(GastoTotal) AS BIGINT) AS total_spend,
       CAST(sum({m}) AS BIGINT) AS measure_sum, max({m}) AS measure_max, min({m}) AS measure_min,
       avg({m}) AS measure_mean FROM curated GROUP BY Educacao"""
    for m in [
        "ValorGastoVinho", "ValorGastoFrutas", "ValorGastoCarne", "ValorGastoPeixe",
        "ValorGastoDoces", "ValorGastoOuro", "ComprasComDesconto",
    ]
))

AGE_BAND_ROW_NUMBERS_SQL = _with("""
SELECT ID, FaixadeIdade, CAST(row_number() OVER (PARTITION BY FaixadeIdade ORDER BY ID) AS INTEGER) AS NLinhas
FROM curated
""")

SPEND_RANK_IN_AGE_BAND_SQL = _with("""
SELECT ID, FaixadeIdade, GastoTotal, CAST(1 AS INTEGER) AS Ranking,
       CAST(dense_rank() OVER (PARTITION BY FaixadeIdade ORDER BY GastoTotal DESC) AS INTEGER) AS spend_rank
FROM curated
""")

SEGMENT_SPEND_CUBE_SQL = _with("""
SELECT CASE grouping(FaixadeIdade, FaixaSalarial) WHEN 0 THEN 'both' WHEN 1 THEN 'age'
            WHEN 2 THEN 'income' ELSE 'all' END AS level,
       FaixadeIdade AS age_band, FaixaSalarial AS income_band, count(*) AS customers,
       CAST(sum(GastoTotal) AS BIGINT) AS total_spend, CAST(sum(GastoTotal) AS DOUBLE) / count(*) AS mean_spend
FROM curated GROUP BY CUBE (FaixadeIdade, FaixaSalarial)
""")

CHANNEL_MIX_BY_AGE_BAND_SQL = _with("""
SELECT FaixadeIdade, web, catalog, store, web + catalog + store AS total,
       CASE WHEN web + catalog + store = 0 THEN NULL ELSE CAST(web AS DOUBLE) / (web + catalog + store) END AS web_share,
       CASE WHEN web + catalog + store = 0 THEN NULL ELSE CAST(catalog AS DOUBLE) / (web + catalog + store) END AS catalog_share,
       CASE WHEN web + catalog + store = 0 THEN NULL ELSE CAST(store AS DOUBLE) / (web + catalog + store) END AS store_share
FROM (
  SELECT FaixadeIdade, CAST(sum(ComprasPeloSite) AS BIGINT) AS web,
         CAST(sum(ComprasPeloCatalogo) AS BIGINT) AS catalog, CAST(sum(ComprasEmLoja) AS BIGINT) AS store
  FROM curated GROUP BY FaixadeIdade
)
""")

CAMPAIGN_ACCEPTANCE_BY_SEGMENT_SQL = _with("""
SELECT EstadoCivil, Educacao, count(*) AS customers,
       count(*) FILTER (WHERE CampanhasAceitas > 0) AS accepted_any,
       avg(CampanhasAceitas) AS mean_campaigns, avg(Resposta) AS response_rate
FROM curated GROUP BY EstadoCivil, Educacao
""")

TOP_SPENDERS_PER_EDUCATION_SQL = _with("""
SELECT Educacao, CAST(row_number() OVER (PARTITION BY Educacao ORDER BY GastoTotal DESC, ID) AS INTEGER) AS position,
       ID, GastoTotal
FROM curated QUALIFY position <= 10
""")

RFM_SCORES_SQL = _with("""
SELECT ID, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM (
  SELECT ID,
    CAST(ceil(5 * CAST(row_number() OVER (ORDER BY Num_dias_ultima_compra DESC, ID) AS DOUBLE) / count(*) OVER ()) AS INTEGER) AS r_score,
    CAST(ceil(5 * CAST(row_number() OVER (ORDER BY CAST(ComprasPeloSite AS BIGINT) + ComprasPeloCatalogo + ComprasEmLoja, ID) AS DOUBLE) / count(*) OVER ()) AS INTEGER) AS f_score,
    CAST(ceil(5 * CAST(row_number() OVER (ORDER BY GastoTotal, ID) AS DOUBLE) / count(*) OVER ()) AS INTEGER) AS m_score
  FROM curated
)
""")

ENROLMENT_COHORT_SUMMARY_SQL = _with("""
SELECT PeriodoCadastro, count(*) AS customers, avg(GastoTotal) AS mean_spend,
       avg(CampanhasAceitas) AS mean_campaigns, avg(Resposta) AS response_rate
FROM curated GROUP BY PeriodoCadastro
""")

ENROLMENTS_BY_YEAR_SQL = _with("""
SELECT CAST(y.year AS INTEGER) AS year, count(c.ID) AS enrolments
FROM (VALUES (2012), (2013), (2014)) AS y(year)
LEFT JOIN curated c ON year(c.Data_cadastro) = y.year
GROUP BY y.year
""")

MAX_STORE_PURCHASES_SQL = _with("SELECT max(ComprasEmLoja) AS max_store_purchases FROM curated")
MAX_WEB_PURCHASES_SQL = _with("SELECT max(ComprasPeloSite) AS max_web_purchases FROM curated")

TOP_STORE_BUYERS_BY_EDUCATION_SQL = _with("""
SELECT Educacao, count(*) AS customers FROM curated
WHERE ComprasEmLoja = (SELECT max(ComprasEmLoja) FROM curated)
GROUP BY Educacao
""")

HEAVY_WEB_BUYERS_SQL = _with(
    f"SELECT {_CURATED_COLUMNS} FROM curated WHERE ComprasPeloSite > 10 "
    "ORDER BY Educacao NULLS FIRST, ID LIMIT 90"
)

HEAVY_WEB_BUYERS_IN_AGE_BANDS_SQL = _with("""
SELECT count(*) AS customers FROM curated
WHERE ComprasPeloSite > 10 AND FaixadeIdade IN ('Entre 40 e 60 anos', 'Entre 60 e 80 anos')
""")

ORACLES = {
    "customer_latest_snapshot": LATEST_SNAPSHOT_SQL,
    "typed_customers": TYPED_CUSTOMERS_SQL,
    "curated_customers": CURATED_CUSTOMERS_SQL,
    "missing_value_profile": MISSING_VALUE_PROFILE_SQL,
    "category_domains": CATEGORY_DOMAINS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "missing_income_by_status": MISSING_INCOME_BY_STATUS_SQL,
    "constant_columns": CONSTANT_COLUMNS_SQL,
    "category_share": CATEGORY_SHARE_SQL,
    "duplicate_customer_candidates": DUPLICATE_CUSTOMER_CANDIDATES_SQL,
    "missing_income_preview": MISSING_INCOME_PREVIEW_SQL,
    "other_status_customers": OTHER_STATUS_CUSTOMERS_SQL,
    "income_frequency": INCOME_FREQUENCY_SQL,
    "education_frequency": EDUCATION_FREQUENCY_SQL,
    "marital_status_frequency": MARITAL_STATUS_FREQUENCY_SQL,
    "birth_year_frequency": BIRTH_YEAR_FREQUENCY_SQL,
    "age_band_frequency": AGE_BAND_FREQUENCY_SQL,
    "income_band_frequency": INCOME_BAND_FREQUENCY_SQL,
    "enrolment_date_frequency": ENROLMENT_DATE_FREQUENCY_SQL,
    "enrolment_quarter_frequency": ENROLMENT_QUARTER_FREQUENCY_SQL,
    "campaigns_accepted_values": CAMPAIGNS_ACCEPTED_VALUES_SQL,
    "campaigns_by_segment": CAMPAIGNS_BY_SEGMENT_SQL,
    "dependents_by_cohort": DEPENDENTS_BY_COHORT_SQL,
    "channel_totals_by_status": CHANNEL_TOTALS_BY_STATUS_SQL,
    "spend_profile_by_education": SPEND_PROFILE_BY_EDUCATION_SQL,
    "age_band_row_numbers": AGE_BAND_ROW_NUMBERS_SQL,
    "spend_rank_in_age_band": SPEND_RANK_IN_AGE_BAND_SQL,
    "segment_spend_cube": SEGMENT_SPEND_CUBE_SQL,
    "channel_mix_by_age_band": CHANNEL_MIX_BY_AGE_BAND_SQL,
    "campaign_acceptance_by_segment": CAMPAIGN_ACCEPTANCE_BY_SEGMENT_SQL,
    "top_spenders_per_education": TOP_SPENDERS_PER_EDUCATION_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "enrolment_cohort_summary": ENROLMENT_COHORT_SUMMARY_SQL,
    "enrolments_by_year": ENROLMENTS_BY_YEAR_SQL,
    "max_store_purchases": MAX_STORE_PURCHASES_SQL,
    "top_store_buyers_by_education": TOP_STORE_BUYERS_BY_EDUCATION_SQL,
    "max_web_purchases": MAX_WEB_PURCHASES_SQL,
    "heavy_web_buyers": HEAVY_WEB_BUYERS_SQL,
    "heavy_web_buyers_in_age_bands": HEAVY_WEB_BUYERS_IN_AGE_BANDS_SQL,
}


# ------------------------------------------------------------ campaigns

_LATEST_CONTACTS = """
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM campaign_contacts)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY ingested_at DESC) = 1
),
flags AS (
  SELECT l.ID, c.campaign_code, count(*) AS contacts,
         CAST(max(CASE WHEN l.accepted = 1 THEN 1 ELSE 0 END) AS INTEGER) AS contact_flag
  FROM latest l JOIN campaigns c ON c.campaign_id = l.campaign_id
  WHERE l.ID IS NOT NULL
  GROUP BY l.ID, c.campaign_code
)
"""

CAMPAIGN_CONTACT_LATEST_SQL = _LATEST_CONTACTS + """
SELECT contact_id, ID, campaign_id, channel, contacted_at, responded_at, accepted, ingested_at FROM latest
"""

CAMPAIGN_ACCEPTANCE_FLAGS_SQL = _LATEST_CONTACTS + "SELECT * FROM flags"

CAMPAIGN_PERFORMANCE_SQL = _LATEST_CONTACTS + """
, counts AS (
  SELECT campaign_id, count(*) AS contacts, count(DISTINCT ID) AS customers,
         count(*) FILTER (WHERE accepted = 1) AS accepted
  FROM latest GROUP BY campaign_id
)
SELECT coalesce(k.campaign_id, c.campaign_id) AS campaign_id, c.campaign_code,
       coalesce(k.contacts, 0) AS contacts, coalesce(k.customers, 0) AS customers,
       coalesce(k.accepted, 0) AS accepted,
       CASE WHEN coalesce(k.contacts, 0) = 0 THEN NULL
            ELSE CAST(coalesce(k.accepted, 0) AS DOUBLE) / k.contacts END AS acceptance_rate,
       coalesce(k.contacts, 0) * c.cost_per_contact AS cost,
       coalesce(k.accepted, 0) * c.revenue_per_accept AS revenue,
       coalesce(k.accepted, 0) * c.revenue_per_accept - coalesce(k.contacts, 0) * c.cost_per_contact AS net
FROM counts k FULL OUTER JOIN campaigns c ON c.campaign_id = k.campaign_id
"""

FLAG_CONSISTENCY_CHECK_SQL = CUSTOMER_CTES + """
, latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM campaign_contacts)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY ingested_at DESC) = 1
),
flags AS (
  SELECT l.ID, c.campaign_code,
         CAST(max(CASE WHEN l.accepted = 1 THEN 1 ELSE 0 END) AS INTEGER) AS contact_flag
  FROM latest l JOIN campaigns c ON c.campaign_id = l.campaign_id
  WHERE l.ID IS NOT NULL GROUP BY l.ID, c.campaign_code
),
extract AS (
  SELECT ID, campaign_code, CAST(extract_flag AS INTEGER) AS extract_flag FROM (
    UNPIVOT (SELECT ID, AcceptedCmp1, AcceptedCmp2, AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, Response FROM snapshot)
    ON AcceptedCmp1, AcceptedCmp2, AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, Response
    INTO NAME campaign_code VALUE extract_flag)
)
SELECT e.ID, e.campaign_code, e.extract_flag, f.contact_flag
FROM extract e LEFT JOIN flags f ON f.ID = e.ID AND f.campaign_code = e.campaign_code
WHERE (e.extract_flag = 1 AND (f.contact_flag IS NULL OR f.contact_flag <> 1))
   OR (e.extract_flag = 0 AND f.contact_flag = 1)
"""

# ------------------------------------------------------------ purchases and visits

_BASKETS = "(SELECT DISTINCT * FROM purchases)"
_VIEWS = "(SELECT DISTINCT * FROM site_visits)"

CUSTOMER_PURCHASE_ROLLUP_SQL = f"""
SELECT ID, count(*) AS baskets,
  count(*) FILTER (WHERE lower(trim(channel, ' \t\n\r')) = 'web') AS NumWebPurchases,
  count(*) FILTER (WHERE lower(trim(channel, ' \t\n\r')) = 'catalog') AS NumCatalogPurchases,
  count(*) FILTER (WHERE lower(trim(channel, ' \t\n\r')) = 'store') AS NumStorePurchases,
  count(*) FILTER (WHERE deal) AS NumDealsPurchases,
  CAST(coalesce(sum(amt_wines), 0) AS BIGINT) AS MntWines,
  CAST(coalesce(sum(amt_fruits), 0) AS BIGINT) AS MntFruits,
  CAST(coalesce(sum(amt_meat), 0) AS BIGINT) AS MntMeatProducts,
  CAST(coalesce(sum(amt_fish), 0) AS BIGINT) AS MntFishProducts,
  CAST(coalesce(sum(amt_sweets), 0) AS BIGINT) AS MntSweetProducts,
  CAST(coalesce(sum(amt_gold), 0) AS BIGINT) AS MntGoldProds,
  CAST(DATE '2015-01-01' - max(CAST(timezone('UTC', purchased_at) AS DATE)) AS INTEGER) AS Recency
FROM {_BASKETS}
WHERE ID IS NOT NULL AND purchased_at < TIMESTAMPTZ '2015-01-01 00:00:00+00'
GROUP BY ID
"""

_AMOUNT = " + ".join(f"coalesce({c}, 0)" for c in ("amt_wines", "amt_fruits", "amt_meat", "amt_fish", "amt_sweets", "amt_gold"))

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH b AS (
  SELECT ID, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, {_AMOUNT} AS amount
  FROM {_BASKETS} WHERE ID IS NOT NULL
),
c AS (SELECT ID, min(month) AS cohort_month FROM b GROUP BY ID),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
  count(DISTINCT ID) AS customers, any_value(cohort_customers) AS cohort_customers,
  count(DISTINCT ID) / any_value(cohort_customers) AS retention, CAST(sum(amount) AS BIGINT) AS spend
FROM b JOIN c USING (ID) JOIN n USING (cohort_month)
GROUP BY ALL
"""

CAMPAIGN_PURCHASE_ATTRIBUTION_SQL = _LATEST_CONTACTS + f"""
, touches AS (
  SELECT ID, touched_at, campaign_id FROM (
    SELECT ID, contacted_at AS touched_at, campaign_id FROM latest
    UNION ALL SELECT ID, visited_at, campaign_id FROM site_visits
  ) WHERE campaign_id IN (SELECT campaign_id FROM campaigns)
),
credited AS (
  SELECT b.purchase_id, any_value(b.ID) AS ID, any_value({_AMOUNT}) AS amount,
    max(struct_pack(touched_at := t.touched_at, campaign_id := t.campaign_id)).campaign_id AS campaign_id
  FROM {_BASKETS} b LEFT JOIN touches t
    ON t.ID = b.ID AND t.touched_at <= b.purchased_at AND t.touched_at >= b.purchased_at - INTERVAL 720 HOUR
  WHERE b.ID IS NOT NULL GROUP BY b.purchase_id
)
SELECT k.campaign_id, count(c.purchase_id) AS baskets, count(DISTINCT c.ID) AS customers,
  CAST(coalesce(sum(c.amount), 0) AS BIGINT) AS spend
FROM (SELECT campaign_id FROM campaigns UNION SELECT NULL) k
LEFT JOIN credited c ON c.campaign_id IS NOT DISTINCT FROM k.campaign_id
GROUP BY k.campaign_id
"""

DAILY_PURCHASE_TOTALS_SQL = f"""
SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS day, lower(trim(channel, ' \t\n\r')) AS channel,
  count(*) AS baskets, count(DISTINCT ID) AS customers,
  CAST(coalesce(sum(amt_wines), 0) AS BIGINT) AS spend_wines,
  CAST(coalesce(sum(amt_fruits), 0) AS BIGINT) AS spend_fruits,
  CAST(coalesce(sum(amt_meat), 0) AS BIGINT) AS spend_meat,
  CAST(coalesce(sum(amt_fish), 0) AS BIGINT) AS spend_fish,
  CAST(coalesce(sum(amt_sweets), 0) AS BIGINT) AS spend_sweets,
  CAST(coalesce(sum(amt_gold), 0) AS BIGINT) AS spend_gold
FROM {_BASKETS}
GROUP BY 1, 2
"""

_SESSIONS = f"""
WITH v AS (SELECT * FROM {_VIEWS} WHERE ID IS NOT NULL),
o AS (SELECT *, lag(visited_at) OVER (PARTITION BY ID ORDER BY visited_at, visit_id) AS prev FROM v),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR visited_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY ID ORDER BY visited_at, visit_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o
),
sessions AS (
  SELECT ID, min(visited_at) AS session_start, max(visited_at) AS session_end, count(*) AS views,
         count(DISTINCT page) AS pages, min(campaign_id) AS campaign_id
  FROM n GROUP BY ID, session_no
)
"""

VISIT_SESSIONS_SQL = _SESSIONS + "SELECT * FROM sessions"

MONTHLY_WEB_VISITS_SQL = _SESSIONS + """
SELECT ID, count(*) AS visits, CAST(sum(views) AS BIGINT) AS page_views FROM sessions
WHERE session_start >= TIMESTAMPTZ '2014-06-01 00:00:00+00' AND session_start < TIMESTAMPTZ '2014-07-01 00:00:00+00'
GROUP BY ID
"""

VISIT_TO_PURCHASE_CONVERSION_SQL = f"""
WITH v AS (
  SELECT ID, CAST(date_trunc('month', timezone('UTC', visited_at)) AS DATE) AS month, count(*) AS views
  FROM {_VIEWS} WHERE ID IS NOT NULL GROUP BY 1, 2
),
p AS (
  SELECT ID, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, count(*) AS web_purchases
  FROM {_BASKETS} WHERE ID IS NOT NULL AND lower(trim(channel, ' \t\n\r')) = 'web' GROUP BY 1, 2
)
SELECT coalesce(v.ID, p.ID) AS ID, coalesce(v.month, p.month) AS month,
  coalesce(v.views, 0) AS views, coalesce(p.web_purchases, 0) AS web_purchases,
  CASE WHEN coalesce(v.views, 0) = 0 THEN NULL ELSE CAST(coalesce(p.web_purchases, 0) AS DOUBLE) / v.views END AS conversion
FROM v FULL OUTER JOIN p ON v.ID = p.ID AND v.month = p.month
"""

CUSTOMER_ACTIVITY_PROFILE_SQL = CUSTOMER_CTES + """
, latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM campaign_contacts)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY ingested_at DESC) = 1
),
flags AS (
  SELECT l.ID, c.campaign_code, max(CASE WHEN l.accepted = 1 THEN 1 ELSE 0 END) AS contact_flag
  FROM latest l JOIN campaigns c ON c.campaign_id = l.campaign_id
  WHERE l.ID IS NOT NULL GROUP BY l.ID, c.campaign_code
),
rollup AS (
  SELECT ID, count(*) AS baskets,
    coalesce(sum(amt_wines), 0) + coalesce(sum(amt_fruits), 0) + coalesce(sum(amt_meat), 0)
    + coalesce(sum(amt_fish), 0) + coalesce(sum(amt_sweets), 0) + coalesce(sum(amt_gold), 0) AS basket_spend
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE ID IS NOT NULL AND purchased_at < TIMESTAMPTZ '2015-01-01 00:00:00+00'
  GROUP BY ID
),
v AS (SELECT * FROM (SELECT DISTINCT * FROM site_visits) WHERE ID IS NOT NULL),
o AS (SELECT *, lag(visited_at) OVER (PARTITION BY ID ORDER BY visited_at, visit_id) AS prev FROM v),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR visited_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
    OVER (PARTITION BY ID ORDER BY visited_at, visit_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o
),
sessions AS (SELECT ID, min(visited_at) AS session_start FROM n GROUP BY ID, session_no),
recent AS (
  SELECT ID, count(*) AS visits FROM sessions
  WHERE session_start >= TIMESTAMPTZ '2014-06-01 00:00:00+00' AND session_start < TIMESTAMPTZ '2014-07-01 00:00:00+00'
  GROUP BY ID
)
SELECT c.ID, c.GastoTotal, c.Resposta,
  CAST(coalesce(r.baskets, 0) AS BIGINT) AS baskets,
  CAST(coalesce(r.basket_spend, 0) AS BIGINT) AS basket_spend,
  CAST(coalesce(s.visits, 0) AS BIGINT) AS visits_30d,
  CAST((SELECT count(*) FROM flags f WHERE f.ID = c.ID AND f.contact_flag = 1) AS BIGINT) AS contact_accepts
FROM curated c LEFT JOIN rollup r ON r.ID = c.ID LEFT JOIN recent s ON s.ID = c.ID
"""

# ------------------------------------------------------------ extracts

EXTRACT_BATCH_QUALITY_SQL = r"""
WITH d AS (SELECT *, count(*) AS n FROM customer_extracts GROUP BY ALL),
t AS (SELECT *, regexp_replace(Dt_Customer, '^\s+|\s+$', '', 'g') AS dt FROM d)
SELECT batch_id,
  CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(n) - count(*) AS BIGINT) AS exact_copies,
  CAST(coalesce(sum(n) FILTER (WHERE ID IS NULL), 0) AS BIGINT) AS null_ids,
  count(DISTINCT ID) AS distinct_ids,
  CAST(coalesce(sum(n) FILTER (WHERE Income IS NULL OR isnan(Income)), 0) AS BIGINT) AS missing_income,
  CAST(coalesce(sum(n) FILTER (WHERE Dt_Customer IS NOT NULL AND (CASE
      WHEN regexp_full_match(dt, '[0-9]{1,2}[-/][0-9]{1,2}[-/][0-9]{4}') THEN TRY_CAST(
        printf('%s-%02d-%02d', regexp_extract(dt, '([0-9]{4})$', 1),
          CAST(regexp_extract(dt, '^[0-9]{1,2}[-/]([0-9]{1,2})', 1) AS INTEGER),
          CAST(regexp_extract(dt, '^([0-9]{1,2})', 1) AS INTEGER)) AS DATE)
      WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(dt AS DATE)
    END) IS NULL), 0) AS BIGINT) AS bad_dates,
  CAST(coalesce(sum(n) FILTER (WHERE TRY_CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
      > DATE '2014-07-01' + CAST(batch_id AS INTEGER)), 0) AS BIGINT) AS late_rows
FROM t GROUP BY batch_id
"""

CUSTOMER_CHANGE_HISTORY_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM customer_extracts WHERE ID IS NOT NULL),
o AS (
  SELECT *, lag(struct_pack(Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer,
      Recency, MntWines, MntFruits, MntMeatProducts, MntFishProducts, MntSweetProducts, MntGoldProds,
      NumDealsPurchases, NumWebPurchases, NumCatalogPurchases, NumStorePurchases, NumWebVisitsMonth,
      AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, AcceptedCmp1, AcceptedCmp2, Complain, Z_CostContact,
      Z_Revenue, Response)) OVER w AS prev,
    struct_pack(Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer,
      Recency, MntWines, MntFruits, MntMeatProducts, MntFishProducts, MntSweetProducts, MntGoldProds,
      NumDealsPurchases, NumWebPurchases, NumCatalogPurchases, NumStorePurchases, NumWebVisitsMonth,
      AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, AcceptedCmp1, AcceptedCmp2, Complain, Z_CostContact,
      Z_Revenue, Response) AS cur,
    row_number() OVER w AS rn
  FROM r
  WINDOW w AS (PARTITION BY ID ORDER BY extracted_at, batch_id, source_file, """ + _TIEBREAK_ASC + r""")
),
kept AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM cur)
SELECT ID, Year_Birth, Education, Marital_Status, Income, Kidhome, Teenhome, Dt_Customer, Recency,
  MntWines, MntFruits, MntMeatProducts, MntFishProducts, MntSweetProducts, MntGoldProds,
  NumDealsPurchases, NumWebPurchases, NumCatalogPurchases, NumStorePurchases, NumWebVisitsMonth,
  AcceptedCmp3, AcceptedCmp4, AcceptedCmp5, AcceptedCmp1, AcceptedCmp2, Complain, Z_CostContact,
  Z_Revenue, Response,
  extracted_at AS valid_from,
  lead(extracted_at) OVER k AS valid_to,
  lead(extracted_at) OVER k IS NULL AS is_current
FROM kept
WINDOW k AS (PARTITION BY ID ORDER BY extracted_at, batch_id, source_file, """ + _TIEBREAK_ASC + """)
"""

CUSTOMER_MASTER_UPSERT_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM customer_extracts WHERE ID IS NOT NULL),
master AS (
  SELECT * FROM r WHERE batch_id < 30
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY extracted_at DESC, batch_id DESC, source_file DESC, """ + _TIEBREAK_DESC + r""") = 1
),
batch AS (
  SELECT * FROM r WHERE batch_id = 30
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY extracted_at DESC, batch_id DESC, source_file DESC, """ + _TIEBREAK_DESC + r""") = 1
)
SELECT b.ID,
  CASE WHEN m.ID IS NULL THEN 'insert'
       WHEN (b.extracted_at, b.batch_id, b.source_file) > (m.extracted_at, m.batch_id, m.source_file)
        AND (b.Year_Birth, b.Education, b.Marital_Status, b.Income, b.Kidhome, b.Teenhome, b.Dt_Customer,
             b.Recency, b.MntWines, b.MntFruits, b.MntMeatProducts, b.MntFishProducts, b.MntSweetProducts,
             b.MntGoldProds, b.NumDealsPurchases, b.NumWebPurchases, b.NumCatalogPurchases,
             b.NumStorePurchases, b.NumWebVisitsMonth, b.AcceptedCmp3, b.AcceptedCmp4, b.AcceptedCmp5,
             b.AcceptedCmp1, b.AcceptedCmp2, b.Complain, b.Z_CostContact, b.Z_Revenue, b.Response)
            IS DISTINCT FROM
            (m.Year_Birth, m.Education, m.Marital_Status, m.Income, m.Kidhome, m.Teenhome, m.Dt_Customer,
             m.Recency, m.MntWines, m.MntFruits, m.MntMeatProducts, m.MntFishProducts, m.MntSweetProducts,
             m.MntGoldProds, m.NumDealsPurchases, m.NumWebPurchases, m.NumCatalogPurchases,
             m.NumStorePurchases, m.NumWebVisitsMonth, m.AcceptedCmp3, m.AcceptedCmp4, m.AcceptedCmp5,
             m.AcceptedCmp1, m.AcceptedCmp2, m.Complain, m.Z_CostContact, m.Z_Revenue, m.Response)
       THEN 'update' ELSE 'unchanged' END AS action
FROM batch b LEFT JOIN master m ON m.ID = b.ID
"""

ORACLES.update({
    "campaign_contact_latest": CAMPAIGN_CONTACT_LATEST_SQL,
    "campaign_acceptance_flags": CAMPAIGN_ACCEPTANCE_FLAGS_SQL,
    "campaign_performance": CAMPAIGN_PERFORMANCE_SQL,
    "flag_consistency_check": FLAG_CONSISTENCY_CHECK_SQL,
    "customer_purchase_rollup": CUSTOMER_PURCHASE_ROLLUP_SQL,
    "daily_purchase_totals": DAILY_PURCHASE_TOTALS_SQL,
    "customer_retention_cohorts": CUSTOMER_RETENTION_COHORTS_SQL,
    "campaign_purchase_attribution": CAMPAIGN_PURCHASE_ATTRIBUTION_SQL,
    "visit_sessions": VISIT_SESSIONS_SQL,
    "monthly_web_visits": MONTHLY_WEB_VISITS_SQL,
    "visit_to_purchase_conversion": VISIT_TO_PURCHASE_CONVERSION_SQL,
    "customer_activity_profile": CUSTOMER_ACTIVITY_PROFILE_SQL,
    "extract_batch_quality": EXTRACT_BATCH_QUALITY_SQL,
    "customer_change_history": CUSTOMER_CHANGE_HISTORY_SQL,
    "customer_master_upsert": CUSTOMER_MASTER_UPSERT_SQL,
})


# ------------------------------------------------------------ publishing and streams

_CURATED_AS_TEXT = _CURATED_COLUMNS.replace(
    "Data_cadastro,", "strftime(Data_cadastro, '%Y-%m-%d') AS Data_cadastro,"
)

RAW_SNAPSHOT_PUBLISH_SQL = "SELECT * FROM customer_extracts"
CURATED_CSV_PUBLISH_SQL = _with(f"SELECT {_CURATED_AS_TEXT} FROM curated")
CURATED_DOCUMENTS_PUBLISH_SQL = CURATED_CSV_PUBLISH_SQL
CAMPAIGN_BATCH_RUN_SQL = CURATED_CUSTOMERS_SQL

PURCHASE_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM purchases"

HOURLY_VISIT_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, visited_at, TIMESTAMPTZ '2000-01-01 00:00:00+00') AS window_start,
       count(DISTINCT visit_id) AS views, count(DISTINCT ID) AS customers,
       count(DISTINCT visit_id) FILTER (WHERE ID IS NULL) AS anonymous_views
FROM site_visits GROUP BY 1
"""

CAMPAIGN_RESPONSE_STREAM_SQL = _LATEST_CONTACTS + """
SELECT campaign_id, CAST(timezone('UTC', contacted_at) AS DATE) AS day, count(*) AS contacts,
       count(*) FILTER (WHERE accepted = 1) AS accepted
FROM latest GROUP BY 1, 2
"""

ORACLES.update({
    "raw_snapshot_publish": RAW_SNAPSHOT_PUBLISH_SQL,
    "curated_csv_publish": CURATED_CSV_PUBLISH_SQL,
    "curated_documents_publish": CURATED_DOCUMENTS_PUBLISH_SQL,
    "campaign_batch_run": CAMPAIGN_BATCH_RUN_SQL,
    "purchase_stream_dedup": PURCHASE_STREAM_DEDUP_SQL,
    "hourly_visit_counts_stream": HOURLY_VISIT_COUNTS_SQL,
    "visit_session_stream": VISIT_SESSIONS_SQL,
    "campaign_response_stream": CAMPAIGN_RESPONSE_STREAM_SQL,
    "incremental_extract_load": LATEST_SNAPSHOT_SQL,
})


# ------------------------------------------------------------ further reports

CAMPAIGN_ROI_BY_SEGMENT_SQL = CUSTOMER_CTES + """
, latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM campaign_contacts)
  QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY ingested_at DESC) = 1
)
SELECT c.EstadoCivil, c.Educacao, count(*) AS contacts, count(*) FILTER (WHERE l.accepted = 1) AS accepted,
       sum(k.cost_per_contact) AS cost,
       sum(CASE WHEN l.accepted = 1 THEN k.revenue_per_accept ELSE 0.0 END) AS revenue,
       sum(CASE WHEN l.accepted = 1 THEN k.revenue_per_accept ELSE 0.0 END) - sum(k.cost_per_contact) AS net
FROM latest l JOIN campaigns k ON k.campaign_id = l.campaign_id JOIN curated c ON c.ID = l.ID
GROUP BY c.EstadoCivil, c.Educacao
"""

CUSTOMER_CHURN_RISK_SQL = """
WITH b AS (
  SELECT ID, count(*) AS baskets, min(purchased_at) AS first_purchase, max(purchased_at) AS last_purchase
  FROM (SELECT DISTINCT * FROM purchases)
  WHERE ID IS NOT NULL AND purchased_at < TIMESTAMPTZ '2015-01-01 00:00:00+00'
  GROUP BY ID HAVING count(*) >= 2
)
SELECT * FROM (
  SELECT ID, baskets, first_purchase, last_purchase,
    (epoch_us(last_purchase) - epoch_us(first_purchase)) / 86400000000.0 / (baskets - 1) AS mean_gap_days,
    (epoch_us(TIMESTAMPTZ '2015-01-01 00:00:00+00') - epoch_us(last_purchase)) / 86400000000.0 AS days_since_last
  FROM b
)
WHERE days_since_last > 2 * mean_gap_days
"""

ORACLES.update({
    "campaign_roi_by_segment": CAMPAIGN_ROI_BY_SEGMENT_SQL,
    "customer_churn_risk": CUSTOMER_CHURN_RISK_SQL,
})

_CLICK_SESSIONS = r"""
WITH unique_clicks AS (
  SELECT visitor_id, click_id, clicked_at, lower(trim(step, E' \t\n\r')) AS step, item, ID, purchase_id
  FROM shop_clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY ingested_at DESC) = 1
),
marked AS (
  SELECT *, CASE WHEN epoch_us(clicked_at) - lag(epoch_us(clicked_at)) OVER w <= 1800000000 THEN 0 ELSE 1 END AS opens
  FROM unique_clicks WINDOW w AS (PARTITION BY visitor_id ORDER BY clicked_at, click_id)
),
numbered AS (
  SELECT *, sum(opens) OVER w AS session, row_number() OVER w AS place
  FROM marked WINDOW w AS (PARTITION BY visitor_id ORDER BY clicked_at, click_id)
)
"""

SESSION_FUNNEL_SQL = _CLICK_SESSIONS + """
, products AS (SELECT visitor_id, session, min(place) AS place FROM numbered WHERE step = 'product' GROUP BY ALL),
baskets AS (
  SELECT n.visitor_id, n.session, min(n.place) AS place
  FROM numbered n JOIN products p ON n.visitor_id = p.visitor_id AND n.session = p.session AND n.place > p.place
  WHERE n.step = 'basket' GROUP BY ALL
),
bought AS (
  SELECT DISTINCT n.visitor_id, n.session
  FROM numbered n JOIN baskets b ON n.visitor_id = b.visitor_id AND n.session = b.session AND n.place > b.place
  WHERE n.step = 'order' AND n.purchase_id IN (SELECT purchase_id FROM purchases WHERE lower(trim(channel)) = 'web')
),
starts AS (SELECT visitor_id, session, min(clicked_at) AS session_start FROM numbered GROUP BY ALL)
SELECT CAST(date_trunc('month', timezone('UTC', session_start)) AS DATE) AS month, count(*) AS sessions,
  count(p.place) AS product_sessions, count(b.place) AS basket_sessions, count(o.visitor_id) AS purchase_sessions
FROM starts s
LEFT JOIN products p ON s.visitor_id = p.visitor_id AND s.session = p.session
LEFT JOIN baskets b ON s.visitor_id = b.visitor_id AND s.session = b.session
LEFT JOIN bought o ON s.visitor_id = o.visitor_id AND s.session = o.session
GROUP BY month
"""

PRODUCT_ALSO_VIEWED_SQL = _CLICK_SESSIONS + """
, viewed AS (SELECT DISTINCT visitor_id, session, item FROM numbered WHERE step = 'product' AND item IS NOT NULL),
pairs AS (
  SELECT a.item, b.item AS related_item, count(*) AS sessions
  FROM viewed a JOIN viewed b ON a.visitor_id = b.visitor_id AND a.session = b.session AND a.item <> b.item GROUP BY ALL
),
totals AS (SELECT item, count(*) AS total FROM viewed GROUP BY item)
SELECT p.item, related_item, CAST(row_number() OVER w AS INTEGER) AS rank, sessions, CAST(sessions AS DOUBLE) / total AS share
FROM pairs p JOIN totals t ON p.item = t.item
WINDOW w AS (PARTITION BY p.item ORDER BY sessions DESC, related_item) QUALIFY rank <= 10
"""

ABANDONED_BASKET_STREAM_SQL = _CLICK_SESSIONS + """
SELECT visitor_id, max(clicked_at) FILTER (WHERE step = 'basket') AS basket_at, min(ID) AS ID,
  count(DISTINCT item) FILTER (WHERE step = 'product') AS items
FROM numbered GROUP BY visitor_id, session
HAVING max(place) FILTER (WHERE step = 'basket') > coalesce(max(place) FILTER (WHERE step = 'order'), 0)
"""

ORACLES.update({
    "session_funnel": SESSION_FUNNEL_SQL,
    "product_also_viewed": PRODUCT_ALSO_VIEWED_SQL,
    "abandoned_basket_stream": ABANDONED_BASKET_STREAM_SQL,
})

CUSTOMER_PRODUCT_INTEREST_SQL = _CLICK_SESSIONS + """
, owned AS (
  SELECT c.*, coalesce(
    (SELECT arg_min(n.ID, n.place) FROM numbered n WHERE n.visitor_id = c.visitor_id AND n.place >= c.place AND n.ID IS NOT NULL),
    (SELECT arg_max(n.ID, n.place) FROM numbered n WHERE n.visitor_id = c.visitor_id AND n.place < c.place AND n.ID IS NOT NULL)
  ) AS owner
  FROM numbered c
)
SELECT owner AS ID, item, count(*) AS views, count(*) FILTER (WHERE ID IS NULL) AS anonymous_views, max(clicked_at) AS last_viewed_at
FROM owned WHERE step = 'product' AND item IS NOT NULL AND owner IS NOT NULL GROUP BY ALL
"""

CONTACT_RESPONSE_FEATURES_SQL = _LATEST_CONTACTS + f"""
, offers AS (SELECT contact_id, ID, campaign_id, contacted_at, accepted FROM latest WHERE ID IS NOT NULL),
bought AS (
  SELECT contact_id, count(*) AS baskets, sum({_AMOUNT}) AS spend, max(purchased_at) AS last_purchase
  FROM offers o JOIN {_BASKETS} p ON p.ID = o.ID AND p.purchased_at < contacted_at AND p.ingested_at < contacted_at GROUP BY ALL
),
viewed AS (
  SELECT contact_id, count(*) AS views
  FROM offers o JOIN {_VIEWS} v ON v.ID = o.ID AND v.visited_at < contacted_at AND v.ingested_at < contacted_at
    AND v.visited_at >= contacted_at - INTERVAL 30 DAY GROUP BY ALL
),
states AS (
  SELECT o.contact_id, c.ID = o.ID AND c.contacted_at < o.contacted_at AS counts, c.accepted
  FROM offers o JOIN (SELECT DISTINCT * FROM campaign_contacts) c ON c.contact_id <> o.contact_id AND c.ingested_at < o.contacted_at
  WHERE c.contact_id IN (SELECT contact_id FROM campaign_contacts x WHERE x.ID = o.ID)
  QUALIFY row_number() OVER (PARTITION BY o.contact_id, c.contact_id ORDER BY c.ingested_at DESC) = 1
),
reached AS (
  SELECT contact_id, count(*) AS contacts, count(*) FILTER (WHERE accepted = 1) AS accepts FROM states WHERE counts GROUP BY ALL
)
SELECT o.contact_id, o.ID, campaign_id, contacted_at, coalesce(baskets, 0) AS baskets, CAST(coalesce(spend, 0) AS BIGINT) AS spend,
  CAST(CAST(timezone('UTC', contacted_at) AS DATE) - CAST(timezone('UTC', last_purchase) AS DATE) AS INTEGER) AS recency,
  coalesce(views, 0) AS views, coalesce(contacts, 0) AS earlier_contacts, coalesce(accepts, 0) AS earlier_accepts, accepted
FROM offers o LEFT JOIN bought b ON b.contact_id = o.contact_id LEFT JOIN viewed v ON v.contact_id = o.contact_id
LEFT JOIN reached r ON r.contact_id = o.contact_id
"""

CAMPAIGN_SALES_LIFT_SQL = CUSTOMER_CTES + f"""
, latest AS (
  SELECT * FROM campaign_contacts QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY ingested_at DESC) = 1
),
daily AS (
  SELECT ID, CAST(timezone('UTC', purchased_at) AS DATE) AS day, sum({_AMOUNT}) AS spend FROM {_BASKETS} GROUP BY ALL
),
changes AS (
  SELECT c.campaign_id, t.ID, c.campaign_id IN (SELECT campaign_id FROM latest l WHERE l.ID = t.ID) AS reached,
    coalesce(sum(CASE WHEN day >= launched_on THEN spend ELSE -spend END), 0) AS change
  FROM campaigns c JOIN typed t ON t.Data_cadastro < launched_on - 90
  LEFT JOIN daily d ON d.ID = t.ID AND day >= launched_on - 90 AND day < launched_on + 90 GROUP BY ALL
),
means AS (
  SELECT c.campaign_id, count(ID) FILTER (WHERE reached) AS contacted, count(ID) FILTER (WHERE NOT reached) AS compared,
    avg(change) FILTER (WHERE reached) AS contacted_change, avg(change) FILTER (WHERE NOT reached) AS compared_change
  FROM campaigns c LEFT JOIN changes USING (campaign_id) GROUP BY ALL
)
SELECT *, contacted_change - compared_change AS lift, (contacted_change - compared_change) * contacted AS extra_spend FROM means
"""

ORACLES.update({
    "customer_product_interest": CUSTOMER_PRODUCT_INTEREST_SQL,
    "contact_response_features": CONTACT_RESPONSE_FEATURES_SQL,
    "campaign_sales_lift": CAMPAIGN_SALES_LIFT_SQL,
})
