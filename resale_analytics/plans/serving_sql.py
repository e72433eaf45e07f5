"""Reference SQL (DuckDB dialect) for the scoring jobs in ``serving.py``.

The specs are joined to the listings here (a cross product of a fixed six-row
table) because SQL has no other way to apply them; the Spark jobs compile the
specs into expressions instead.
"""

from .cleaning_sql import CLEAN_SNAPSHOTS_SQL, FAMILIES_SQL

_NUM_NAMES = ("['storage_gb','seller_feedback_pct','seller_feedback_count','product_stars',"
              "'product_ratings_count','sealed','battery_health_pct']")


def _vector(t: str, s: str) -> str:
    """Feature vector of row alias ``t`` under spec alias ``s``."""
    values = (f"[{t}.storage_gb::DOUBLE, {t}.seller_feedback_pct::DOUBLE, {t}.seller_feedback_count::DOUBLE, "
              f"{t}.product_stars::DOUBLE, {t}.product_ratings_count::DOUBLE, {t}.sealed::DOUBLE, "
              f"{t}.battery_health_pct::DOUBLE]")
    numeric = (f"list_transform(range(1, len({s}.numeric) + 1), lambda i: "
               f"(COALESCE({values}[list_position({_NUM_NAMES}, {s}.numeric[i])], {s}.impute_median[i]) "
               f"- {s}.scale_mean[i]) / CASE WHEN {s}.scale_std[i] = 0 THEN 1 ELSE {s}.scale_std[i] END)")
    feature = (f"CASE b.feature WHEN 'condition' THEN {t}.condition WHEN 'location' THEN {t}.location "
               f"WHEN 'model' THEN {t}.model WHEN 'carrier_status' THEN {t}.carrier_status END")
    blocks = (f"flatten(list_transform({s}.categories, lambda b: list_transform(b.\"values\", "
              f"lambda x: CASE WHEN x = {feature} THEN 1.0 ELSE 0.0 END)))")
    return f"list_concat({numeric}, {blocks})"


def _score(t: str, s: str) -> str:
    z = f"({s}.intercept + list_dot_product({s}.weights, {_vector(t, s)}))"
    return f"CASE WHEN exp({z}) - 1 < 0 THEN 0.0 ELSE exp({z}) - 1 END"


LATEST_SPECS = """
SELECT * FROM model_specs
QUALIFY row_number() OVER (PARTITION BY target ORDER BY trained_on DESC, spec_id DESC) = 1
"""

VECTORIZE_FROM_SPEC_SQL = f"""
SELECT t.row_id, {_vector('t', 's')} AS features
FROM ({CLEAN_SNAPSHOTS_SQL}) t, ({LATEST_SPECS}) s
WHERE s.target = 'price_cad'
"""

SCORED_LISTINGS = f"""
SELECT t.row_id, s.spec_id, s.target, {_score('t', 's')} AS score,
       CASE s.target WHEN 'price_cad' THEN t.price_cad WHEN 'shipping_cad' THEN t.shipping_cad END AS actual,
       t.model, s.band_p10, s.band_p90
FROM ({CLEAN_SNAPSHOTS_SQL}) t, model_specs s
"""

SCORE_LISTINGS_WITH_SPECS_SQL = f"SELECT row_id, spec_id, target, score, actual FROM ({SCORED_LISTINGS})"

REGRESSION_METRICS_SQL = f"""
WITH m AS (
  SELECT spec_id, count(*) AS n, sqrt(avg((score - actual) ^ 2)) AS rmse, avg(abs(score - actual)) AS mae,
         CASE WHEN var_pop(actual) * count(*) <> 0
              THEN 1 - sum((score - actual) ^ 2) / (var_pop(actual) * count(*)) END AS r2
  FROM ({SCORED_LISTINGS}) WHERE actual IS NOT NULL GROUP BY spec_id)
SELECT s.spec_id, s.target, COALESCE(m.n, 0) AS n, m.rmse, m.mae, m.r2
FROM model_specs s LEFT JOIN m USING (spec_id) ORDER BY spec_id
"""

MAE_BY_FAMILY_SQL = f"""
SELECT family, CAST(list_position({FAMILIES_SQL}, family) AS INT) AS ordinal, count(*) AS n,
       round(avg(abs(score - actual)), 2) AS mae
FROM (SELECT split_part(model, ' ', 1) AS family, score, actual FROM ({SCORED_LISTINGS})
      WHERE actual IS NOT NULL AND spec_id = (SELECT spec_id FROM ({LATEST_SPECS}) WHERE target = 'price_cad'))
GROUP BY family HAVING list_position({FAMILIES_SQL}, family) > 0 ORDER BY ordinal
"""

BAND_BACKTEST_BY_FAMILY_SQL = f"""
WITH b AS (
  SELECT spec_id, split_part(model, ' ', 1) AS family, actual, round(score, 2) AS point, band_p10, band_p90
  FROM ({SCORED_LISTINGS}) WHERE actual IS NOT NULL AND band_p10 IS NOT NULL AND band_p90 IS NOT NULL),
c AS (
  SELECT *, round(CASE WHEN exp(ln(1 + point) + band_p10) - 1 < 0 THEN 0 ELSE exp(ln(1 + point) + band_p10) - 1 END, 2) AS low,
         round(exp(ln(1 + point) + band_p90) - 1, 2) AS high FROM b)
SELECT spec_id, family, count(*) AS n, CAST(sum(CASE WHEN actual BETWEEN low AND high THEN 1 ELSE 0 END) AS BIGINT) AS covered,
       sum(CASE WHEN actual BETWEEN low AND high THEN 1 ELSE 0 END) / count(*) AS coverage,
       avg(abs(point - actual)) AS mae
FROM c GROUP BY spec_id, family ORDER BY spec_id, family
"""

SAMPLE_EXACT_SQL = f"""
SELECT * FROM ({CLEAN_SNAPSHOTS_SQL})
ORDER BY (('0x' || substr(md5('0:sample:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0, row_id
LIMIT 25
"""

RECORD_PARITY_CASES_SQL = f"""
SELECT t.row_id, s.target, s.spec_id, t.condition, t.location, t.model, t.carrier_status, t.storage_gb,
       t.seller_feedback_pct, t.seller_feedback_count, t.product_stars, t.product_ratings_count, t.sealed,
       t.battery_health_pct, round({_score('t', 's')}, 4) AS expected
FROM ({SAMPLE_EXACT_SQL}) t, ({LATEST_SPECS}) s
ORDER BY t.row_id, s.target
"""

PARITY_GATE_SQL = f"""
WITH c AS (
  SELECT p.spec_id, p.expected, {_score('p.input', 's')} AS got
  FROM parity_cases p JOIN model_specs s USING (spec_id)),
d AS (SELECT spec_id, got, abs(got - expected) / greatest(expected, 1) AS drift FROM c),
agg AS (
  SELECT spec_id, count(*) AS cases,
         CAST(sum(CASE WHEN got IS NULL OR isnan(got) OR drift > 0.005 THEN 1 ELSE 0 END) AS BIGINT) AS failing,
         max(CASE WHEN NOT isnan(drift) THEN drift END) AS max_drift
  FROM d GROUP BY spec_id)
SELECT s.spec_id, s.target, COALESCE(a.cases, 0) AS cases, COALESCE(a.failing, 0) AS failing, a.max_drift,
       COALESCE(a.failing, 0) = 0 AND COALESCE(a.cases, 0) > 0 AS passed
FROM model_specs s LEFT JOIN agg a USING (spec_id) ORDER BY spec_id
"""

_NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _kind(f: str) -> str:
    return f"CASE WHEN ok THEN json_type(body, '$.{f}') END"


def _text(f: str) -> str:
    return f"CASE WHEN {_kind(f)} = 'VARCHAR' THEN json_extract_string(body, '$.{f}') END"


def _num(f: str) -> str:
    s = f"trim(json_extract_string(body, '$.{f}'))"
    return (f"CASE WHEN {_kind(f)} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(body, '$.{f}') AS DOUBLE) "
            f"WHEN {_kind(f)} = 'VARCHAR' AND regexp_matches({s}, '{_NUMERIC_TEXT}') THEN TRY_CAST({s} AS DOUBLE) END")


def _present(f: str) -> str:
    return f"({_kind(f)} IS NOT NULL AND {_kind(f)} <> 'NULL')"


_CHECKED = f"""
SELECT request_id, obj,
  {_text('condition')} AS condition, {_text('model')} AS model, {_text('carrier_status')} AS carrier_status,
  CASE WHEN ok THEN json_extract_string(body, '$.location') END AS location,
  {_num('storage_gb')} AS storage_gb, {_num('seller_feedback_pct')} AS seller_feedback_pct,
  {_num('seller_feedback_count')} AS seller_feedback_count, {_num('product_stars')} AS product_stars,
  {_num('product_ratings_count')} AS product_ratings_count, {_num('battery_health_pct')} AS battery_health_pct,
  CASE WHEN {_kind('sealed')} = 'BOOLEAN' AND json_extract_string(body, '$.sealed') = 'true' THEN 1.0 ELSE 0.0 END AS sealed,
  {_present('seller_feedback_pct')} AS has_pct, {_present('product_stars')} AS has_stars,
  {_present('battery_health_pct')} AS has_batt, {_present('seller_feedback_count')} AS has_fcount,
  {_present('product_ratings_count')} AS has_rcount
FROM (SELECT request_id, body, COALESCE(json_valid(body), false) AS ok,
             COALESCE(json_valid(body), false) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' AS obj
      FROM score_requests)
"""

VALIDATE_REQUESTS_SQL = f"""
WITH c AS ({_CHECKED}),
e AS (
  SELECT *, CASE WHEN NOT obj THEN ['body'] ELSE list_filter([
    CASE WHEN has_batt AND NOT COALESCE(battery_health_pct BETWEEN 50 AND 100, false) THEN 'battery_health_pct' END,
    CASE WHEN NOT COALESCE(list_contains(['Locked', 'Unlocked'], carrier_status), false) THEN 'carrier_status' END,
    CASE WHEN NOT COALESCE(list_contains(['Parts Only','Pre-Owned','Good - Refurbished','Very Good - Refurbished','Excellent - Refurbished','Certified - Refurbished','Refurbished','Open Box','New (Other)','Brand New'], condition), false) THEN 'condition' END,
    CASE WHEN NOT COALESCE(list_contains(['8','8 Plus','X','XR','XS','XS Max','11','11 Pro','11 Pro Max','12 Mini','12','12 Pro','12 Pro Max','13 Mini','13','13 Pro','13 Pro Max','14','14 Plus','14 Pro','14 Pro Max','15','15 Plus','15 Pro','15 Pro Max','16e','16','16 Plus','16 Pro','16 Pro Max','17e','17','17 Pro','17 Pro Max','Air'], model), false) THEN 'model' END,
    CASE WHEN has_rcount AND NOT COALESCE(product_ratings_count >= 0 AND product_ratings_count = floor(product_ratings_count), false) THEN 'product_ratings_count' END,
    CASE WHEN has_stars AND NOT COALESCE(product_stars BETWEEN 0 AND 5, false) THEN 'product_stars' END,
    CASE WHEN has_fcount AND NOT COALESCE(seller_feedback_count >= 0 AND seller_feedback_count = floor(seller_feedback_count), false) THEN 'seller_feedback_count' END,
    CASE WHEN has_pct AND NOT COALESCE(seller_feedback_pct BETWEEN 0 AND 100, false) THEN 'seller_feedback_pct' END,
    CASE WHEN NOT COALESCE(list_contains([64.0, 128.0, 256.0, 512.0, 1024.0, 2048.0], storage_gb), false) THEN 'storage_gb' END
  ], lambda x: x IS NOT NULL) END AS errors
  FROM c)
SELECT request_id, len(errors) = 0 AS valid, errors,
  CASE WHEN len(errors) = 0 THEN condition END AS condition,
  CASE WHEN len(errors) = 0 THEN COALESCE(location, 'Canada') END AS location,
  CASE WHEN len(errors) = 0 THEN model END AS model,
  CASE WHEN len(errors) = 0 THEN carrier_status END AS carrier_status,
  CASE WHEN len(errors) = 0 THEN storage_gb END AS storage_gb,
  CASE WHEN len(errors) = 0 THEN seller_feedback_pct END AS seller_feedback_pct,
  CASE WHEN len(errors) = 0 THEN seller_feedback_count END AS seller_feedback_count,
  CASE WHEN len(errors) = 0 THEN product_stars END AS product_stars,
  CASE WHEN len(errors) = 0 THEN COALESCE(product_ratings_count, 0.0) END AS product_ratings_count,
  CASE WHEN len(errors) = 0 THEN sealed END AS sealed,
  CASE WHEN len(errors) = 0 THEN battery_health_pct END AS battery_health_pct
FROM e
"""

SCORE_REQUEST_BATCH_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
p AS (SELECT * FROM ({LATEST_SPECS}) WHERE target = 'price_cad'),
s AS (SELECT * FROM ({LATEST_SPECS}) WHERE target = 'shipping_cad'),
pts AS (
  SELECT v.request_id, v.valid,
         CASE WHEN v.valid THEN round({_score('v', 'p')}, 2) END AS pp,
         CASE WHEN v.valid THEN round({_score('v', 's')}, 2) END AS sp,
         p.band_p10 AS pl, p.band_p90 AS ph, s.band_p10 AS sl, s.band_p90 AS sh, p.trained_on
  FROM v, p, s)
SELECT request_id, valid, pp AS predicted_price_cad,
  CASE WHEN pl IS NOT NULL AND ph IS NOT NULL THEN round(CASE WHEN exp(ln(1 + pp) + pl) - 1 < 0 THEN 0 ELSE exp(ln(1 + pp) + pl) - 1 END, 2) END AS price_low_cad,
  CASE WHEN pl IS NOT NULL AND ph IS NOT NULL THEN round(exp(ln(1 + pp) + ph) - 1, 2) END AS price_high_cad,
  sp AS predicted_shipping_cad,
  CASE WHEN sl IS NOT NULL AND sh IS NOT NULL THEN round(CASE WHEN exp(ln(1 + sp) + sl) - 1 < 0 THEN 0 ELSE exp(ln(1 + sp) + sl) - 1 END, 2) END AS shipping_low_cad,
  CASE WHEN sl IS NOT NULL AND sh IS NOT NULL THEN round(exp(ln(1 + sp) + sh) - 1, 2) END AS shipping_high_cad,
  trained_on
FROM pts
"""

PRED_VS_ACTUAL_GRID_SQL = f"""
WITH s AS (
  SELECT score AS p, actual AS a FROM ({SCORED_LISTINGS})
  WHERE actual IS NOT NULL AND spec_id = (SELECT spec_id FROM ({LATEST_SPECS}) WHERE target = 'price_cad')),
e AS (SELECT least(min(a), min(p)) AS lo, greatest(max(a), max(p)) AS hi FROM s),
ax AS (SELECT lo > 0 AS log_axes,
              CASE WHEN lo > 0 THEN ln(0.9 * lo) ELSE 0.0 END AS start,
              CASE WHEN lo > 0 THEN ln(1.1 * hi) ELSE 1.05 * hi END AS stop FROM e),
c AS (
  SELECT CAST(least(greatest(floor(20 * ((CASE WHEN log_axes THEN ln(p) ELSE p END) - start) / (stop - start)), 0), 19) AS INT) AS x_cell,
         CAST(least(greatest(floor(20 * ((CASE WHEN log_axes THEN ln(a) ELSE a END) - start) / (stop - start)), 0), 19) AS INT) AS y_cell,
         log_axes
  FROM s, ax)
SELECT x_cell, y_cell, count(*) AS count, log_axes FROM c GROUP BY x_cell, y_cell, log_axes ORDER BY x_cell, y_cell
"""
