"""Reference SQL (DuckDB dialect) stating what the drug-safety jobs return."""

ADVERSE_EVENTS_SQL = """
WITH r AS (SELECT * FROM drug_reports
           QUALIFY row_number() OVER (PARTITION BY safetyreportid
                                      ORDER BY TRY_CAST(safetyreportversion AS BIGINT) DESC NULLS LAST) = 1)
SELECT safetyreportid, safetyreportversion,
       CAST(try_strptime(nullif(trim(receivedate), ''), '%Y%m%d') AS DATE) AS receivedate, occurcountry,
       TRY_CAST(serious AS BIGINT) AS serious, TRY_CAST(seriousnessdeath AS BIGINT) AS seriousnessdeath,
       TRY_CAST(seriousnesshospitalization AS BIGINT) AS seriousnesshospitalization,
       CASE primarysource.qualification WHEN '1' THEN 'Physician' WHEN '2' THEN 'Pharmacist'
            WHEN '3' THEN 'Other Health Professional' WHEN '4' THEN 'Lawyer'
            WHEN '5' THEN 'Consumer or Non-Health Professional' WHEN '6' THEN 'Unknown' END
           AS reporterqualification,
       primarysource.reportercountry AS reportercountry,
       patient.patientonsetage AS patientonsetage,
       CASE patient.patientagegroup WHEN '1' THEN 'Neonate' WHEN '2' THEN 'Infant' WHEN '3' THEN 'Child'
            WHEN '4' THEN 'Adolescent' WHEN '5' THEN 'Adult' WHEN '6' THEN 'Elderly' WHEN '0' THEN 'Unknown' END
           AS patientagegroup,
       CASE patient.patientsex WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' WHEN '0' THEN 'Unknown' END
           AS patientsex,
       list_transform(patient.reaction, lambda x: {
           'reactionmeddrapt': x.reactionmeddrapt, 'reactionoutcome': x.reactionoutcome,
           'reactionoutcomedesc': CASE x.reactionoutcome WHEN '1' THEN 'Recovered/resolved'
               WHEN '2' THEN 'Recovering/resolving' WHEN '3' THEN 'Not recovered/not resolved'
               WHEN '4' THEN 'Recovered/resolved with sequelae' WHEN '5' THEN 'Fatal'
               WHEN '6' THEN 'Unknown' END}) AS reaction,
       list_transform(patient.drug, lambda d: {
           'medicinalproduct': d.medicinalproduct, 'drugcharacterization': d.drugcharacterization,
           'drugcharacterizationdesc': CASE d.drugcharacterization WHEN '1' THEN 'Suspect'
               WHEN '2' THEN 'Concomitant' WHEN '3' THEN 'Interacting' WHEN '0' THEN 'Unknown' END,
           'drugindication': d.drugindication, 'product_ndc': d.openfda.product_ndc[1],
           'manufacturer_name': d.openfda.manufacturer_name[1]}) AS drugsinfo
FROM r
"""

RECALLS_SQL = """
SELECT recall_number, product_ndc[1] AS product_ndc, classification, status,
       CAST(try_strptime(nullif(trim(recall_initiation_date), ''), '%Y%m%d') AS DATE) AS recall_initiation_date,
       CAST(try_strptime(nullif(trim(termination_date), ''), '%Y%m%d') AS DATE) AS termination_date,
       CAST(try_strptime(nullif(trim(report_date), ''), '%Y%m%d') AS DATE) AS report_date,
       recalling_firm, reason_for_recall
FROM (SELECT DISTINCT * FROM drug_recalls)
"""

DRUG_VIEW_SQL = f"""
WITH e AS ({ADVERSE_EVENTS_SQL}), rc AS ({RECALLS_SQL}),
d AS (SELECT safetyreportid, receivedate, occurcountry, serious, seriousnessdeath,
             seriousnesshospitalization, patientagegroup, patientsex, reaction, unnest(drugsinfo) AS x FROM e)
SELECT safetyreportid, receivedate, occurcountry, serious, seriousnessdeath, seriousnesshospitalization,
       patientagegroup, patientsex, x.medicinalproduct AS medicinalproduct, x.drugindication AS drugindication,
       x.product_ndc AS product_ndc, x.manufacturer_name AS labeler_name, reaction,
       rc.classification, rc.termination_date
FROM d LEFT JOIN rc ON rc.product_ndc = x.product_ndc
"""

TOP_MANUFACTURERS_SQL = f"""
WITH v AS ({DRUG_VIEW_SQL}),
g AS (SELECT labeler_name AS manufacturer, strftime(receivedate, '%Y-%m') AS report_month,
             COUNT(DISTINCT safetyreportid) AS report_count
      FROM v WHERE labeler_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY report_month ORDER BY report_count DESC, manufacturer)
                     AS INTEGER) AS rank_in_month FROM g)
SELECT * FROM r WHERE rank_in_month <= 3
"""

SERIOUS_DEMOGRAPHICS_SQL = f"""
SELECT occurcountry, patientagegroup, patientsex, COUNT(DISTINCT safetyreportid) AS serious_event_count
FROM ({ADVERSE_EVENTS_SQL})
WHERE serious = 1 AND occurcountry IS NOT NULL AND patientagegroup IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY serious_event_count DESC, occurcountry NULLS FIRST, patientagegroup NULLS FIRST,
         patientsex NULLS FIRST
LIMIT 50
"""

DEATH_RATE_RECALLED_SQL = f"""
WITH v AS (SELECT * FROM ({DRUG_VIEW_SQL}) WHERE classification = 'Class I'),
g AS (SELECT medicinalproduct, drugindication, COUNT(DISTINCT safetyreportid) AS total_events,
             COUNT(DISTINCT CASE WHEN seriousnessdeath = 1 THEN safetyreportid END) AS death_events,
             COUNT(DISTINCT termination_date) AS recall_events
      FROM v GROUP BY 1, 2)
SELECT *, ROUND(death_events * 100.0 / total_events, 3) AS death_event_rate
FROM g WHERE death_events >= 10 AND recall_events > 0
ORDER BY death_event_rate DESC, death_events DESC, medicinalproduct NULLS FIRST, drugindication NULLS FIRST
LIMIT 15
"""

TOP_REACTION_SQL = f"""
WITH v AS (SELECT * FROM ({DRUG_VIEW_SQL})
           WHERE drugindication IS NOT NULL AND drugindication <> 'Product used for unknown indication'),
x AS (SELECT safetyreportid, drugindication, unnest(reaction).reactionmeddrapt AS reaction FROM v),
g AS (SELECT drugindication, reaction, COUNT(DISTINCT safetyreportid) AS report_count
      FROM x WHERE reaction IS NOT NULL GROUP BY 1, 2)
SELECT drugindication AS drug_use_category, reaction AS reported_reaction, report_count
FROM g QUALIFY row_number() OVER (PARTITION BY drugindication ORDER BY report_count DESC, reaction) = 1
"""

OFF_LABEL_SERIOUS_SQL = f"""
SELECT labeler_name, medicinalproduct AS drug_name, COUNT(DISTINCT safetyreportid) AS report_count
FROM ({DRUG_VIEW_SQL})
WHERE contains(lower(drugindication), 'off label use') AND labeler_name IS NOT NULL
  AND seriousnesshospitalization = 1
GROUP BY labeler_name, medicinalproduct, patientagegroup, drugindication
"""

REPORT_GROWTH_BY_COUNTRY_SQL = f"""
WITH g AS (SELECT occurcountry, CAST(date_trunc('month', receivedate) AS DATE) AS month,
                  COUNT(DISTINCT safetyreportid) AS reports
           FROM ({ADVERSE_EVENTS_SQL}) WHERE occurcountry IS NOT NULL GROUP BY 1, 2)
SELECT *, ROUND((reports - lag(reports) OVER w) * 100.0 / lag(reports) OVER w, 2) AS growth_pct
FROM g WINDOW w AS (PARTITION BY occurcountry ORDER BY month)
"""

FLATTEN_REPORTS_SQL = """
SELECT safetyreportid, safetyreportversion, receivedate, receiptdate, transmissiondate, occurcountry,
       serious, seriousnessdeath, seriousnesshospitalization,
       primarysource.qualification AS qualification, primarysource.reportercountry AS reportercountry,
       patient.patientonsetage AS patientonsetage, patient.patientonsetageunit AS patientonsetageunit,
       patient.patientagegroup AS patientagegroup, patient.patientsex AS patientsex,
       patient.patientweight AS patientweight, patient.reaction AS reaction, patient.drug AS drug
FROM drug_reports
"""

RECALL_EXPOSURE_SQL = f"""
WITH e AS ({ADVERSE_EVENTS_SQL}), rc AS ({RECALLS_SQL}),
n AS (SELECT DISTINCT safetyreportid, receivedate, x.product_ndc AS product_ndc
      FROM (SELECT safetyreportid, receivedate, unnest(drugsinfo) AS x FROM e) WHERE x.product_ndc IS NOT NULL)
SELECT rc.recall_number, rc.product_ndc, rc.classification, rc.recall_initiation_date,
       COUNT(DISTINCT CASE WHEN n.receivedate < rc.recall_initiation_date THEN n.safetyreportid END) AS reports_before,
       COUNT(DISTINCT CASE WHEN n.receivedate >= rc.recall_initiation_date THEN n.safetyreportid END) AS reports_after,
       COUNT(DISTINCT n.safetyreportid) AS reports_total
FROM rc LEFT JOIN n ON n.product_ndc = rc.product_ndc
WHERE rc.product_ndc IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DRUG_SAFETY_WAREHOUSE_SQL = f"""
WITH v AS ({DRUG_VIEW_SQL}),
d AS (SELECT receivedate AS day, COUNT(*) AS drug_rows,
             COUNT(DISTINCT CASE WHEN classification IS NOT NULL THEN safetyreportid END) AS recalled_reports
      FROM v GROUP BY 1)
SELECT receivedate, COUNT(*) AS reports, coalesce(any_value(drug_rows), 0) AS drug_rows,
       coalesce(any_value(recalled_reports), 0) AS recalled_reports
FROM ({ADVERSE_EVENTS_SQL}) LEFT JOIN d ON receivedate IS NOT DISTINCT FROM day GROUP BY receivedate
"""

DRUG_REACTION_SIGNALS_SQL = f"""
WITH e AS ({ADVERSE_EVENTS_SQL}),
g AS (SELECT DISTINCT safetyreportid, upper(trim(x.medicinalproduct)) AS drug
      FROM (SELECT safetyreportid, unnest(drugsinfo) AS x FROM e)
      WHERE x.drugcharacterization = '1' AND trim(x.medicinalproduct) <> ''),
r AS (SELECT DISTINCT safetyreportid, upper(trim(x.reactionmeddrapt)) AS reaction
      FROM (SELECT safetyreportid, unnest(reaction) AS x FROM e) WHERE trim(x.reactionmeddrapt) <> ''),
m AS (SELECT drug, reaction, COUNT(*)::DOUBLE AS a, any_value(nd) AS nd, any_value(nr) AS nr
      FROM g JOIN r USING (safetyreportid) JOIN (SELECT drug, COUNT(*) AS nd FROM g GROUP BY 1) USING (drug)
      JOIN (SELECT reaction, COUNT(*) AS nr FROM r GROUP BY 1) USING (reaction) GROUP BY 1, 2),
t AS (SELECT drug, reaction, a, nd - a AS b, nr - a AS c, n, n - nd - nr + a AS d
      FROM m, (SELECT COUNT(*) AS n FROM e)),
s AS (SELECT drug, reaction, CAST(a AS BIGINT) AS reports,
             CASE WHEN c > 0 AND c + d > 0 THEN (a / (a + b)) / (c / (c + d)) END AS prr,
             n * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square FROM t)
SELECT *, coalesce(reports >= 3 AND prr >= 2 AND chi_square >= 4, false) AS signal FROM s
"""

MISSING_PRODUCT_CODES_SQL = f"""
WITH e AS (SELECT unnest(drugsinfo) AS d FROM ({ADVERSE_EVENTS_SQL})),
n AS (SELECT upper(trim(d.medicinalproduct)) AS drug, CASE WHEN trim(d.product_ndc) <> '' THEN d.product_ndc END AS code FROM e),
c AS (SELECT drug, code, count(*) AS mentions FROM n WHERE drug <> '' GROUP BY ALL)
SELECT drug, CAST(coalesce(sum(mentions) FILTER (code IS NULL), 0) AS BIGINT) AS uncoded,
       CAST(coalesce(sum(mentions) FILTER (code IS NOT NULL), 0) AS BIGINT) AS coded,
       first(code ORDER BY mentions DESC, code) FILTER (code IS NOT NULL) AS product_ndc,
       max(mentions) FILTER (code IS NOT NULL) / sum(mentions) FILTER (code IS NOT NULL) AS support
FROM c GROUP BY drug HAVING uncoded > 0
"""
