"""Reference SQL (DuckDB dialect) for the split, fold, feature-constant and band jobs."""

from .cleaning_sql import CLEAN_SNAPSHOTS_SQL


def _target_rows(target: str) -> str:
    return f"""
SELECT row_id, condition, location, model, carrier_status, storage_gb, seller_feedback_pct,
       seller_feedback_count, product_stars, product_ratings_count, sealed, battery_health_pct, {target} AS label
FROM ({CLEAN_SNAPSHOTS_SQL}) WHERE {target} IS NOT NULL
"""


def _holdout(target: str) -> str:
    return f"""
WITH t AS ({_target_rows(target)}),
r AS (SELECT row_id, row_number() OVER (
        ORDER BY (('0x' || substr(md5('42:split:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0,
                 row_id) AS rn FROM t)
SELECT row_id, CASE WHEN rn <= (SELECT (count(*) + 4) // 5 FROM t) THEN 'test' ELSE 'train' END AS split FROM r
"""


HOLDOUT_SPLIT_PRICE_SQL = _holdout("price_cad")

KFOLD_ASSIGN_PRICE_SQL = f"""
WITH tr AS (SELECT row_id FROM ({HOLDOUT_SPLIT_PRICE_SQL}) WHERE split = 'train'),
sz AS (SELECT count(*) // 3 + CASE WHEN count(*) % 3 > 0 THEN 1 ELSE 0 END AS s0,
              count(*) // 3 + CASE WHEN count(*) % 3 > 1 THEN 1 ELSE 0 END AS s1 FROM tr),
r AS (SELECT row_id, row_number() OVER (ORDER BY row_id) AS rn FROM tr)
SELECT row_id, CAST(CASE WHEN rn <= s0 THEN 0 WHEN rn <= s0 + s1 THEN 1 ELSE 2 END AS INT) AS fold FROM r, sz
"""

_NUMERIC = ["storage_gb", "seller_feedback_pct", "seller_feedback_count", "product_stars",
            "product_ratings_count", "sealed", "battery_health_pct"]
_CATEGORICAL = ["condition", "location", "model", "carrier_status"]


def _stats_rows() -> str:
    parts = []
    for i, c in enumerate(_NUMERIC, start=1):
        parts.append(f"""
SELECT '{c}' AS feature, {i} AS position, 'numeric' AS kind, m AS median,
       avg(COALESCE({c}::DOUBLE, m)) AS mean,
       CASE WHEN stddev_pop(COALESCE({c}::DOUBLE, m)) = 0 OR stddev_pop(COALESCE({c}::DOUBLE, m)) IS NULL
            THEN 1.0 ELSE stddev_pop(COALESCE({c}::DOUBLE, m)) END AS std,
       CAST(NULL AS VARCHAR[]) AS categories
FROM t, (SELECT COALESCE(median({c}::DOUBLE), 0.0) AS m FROM t) GROUP BY m""")
    for j, c in enumerate(_CATEGORICAL, start=len(_NUMERIC) + 1):
        parts.append(f"""
SELECT '{c}', {j}, 'categorical', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       list_sort(list_distinct(list({c}))) FROM t""")
    return " UNION ALL ".join(parts)


FIT_FEATURE_STATS_PRICE_SQL = f"""
WITH t AS ({_target_rows('price_cad')})
SELECT feature, CAST(position AS INT) AS position, kind, median, mean, std, categories
FROM ({_stats_rows()}) ORDER BY position
"""


def _band(target: str) -> str:
    return f"""
SELECT '{target}' AS target, count(*) AS rows, p10, p90,
       avg(CASE WHEN res >= p10 AND res <= p90 THEN 1.0 ELSE 0.0 END) AS coverage
FROM (
  SELECT res, quantile_cont(res, 0.1) OVER () AS p10, quantile_cont(res, 0.9) OVER () AS p90
  FROM (
    SELECT ln(1 + label) - ln(1 + CASE WHEN oof < 0 THEN 0 ELSE oof END) AS res
    FROM (
      SELECT f.label, COALESCE(pm.m, pa.m) AS oof
      FROM folds_{target} f
      LEFT JOIN (SELECT ff.k AS for_fold, f.model, median(f.label) AS m
                 FROM folds_{target} f, (VALUES (0), (1), (2)) ff(k) WHERE f.fold <> ff.k GROUP BY 1, 2) pm
        ON pm.for_fold = f.fold AND pm.model = f.model
      LEFT JOIN (SELECT ff.k AS for_fold, median(f.label) AS m
                 FROM folds_{target} f, (VALUES (0), (1), (2)) ff(k) WHERE f.fold <> ff.k GROUP BY 1) pa
        ON pa.for_fold = f.fold)))
GROUP BY p10, p90
"""


def _folds(target: str) -> str:
    return f"""
folds_{target} AS (
  SELECT t.row_id, t.model, t.label,
         CASE WHEN rn <= s0 THEN 0 WHEN rn <= s0 + s1 THEN 1 ELSE 2 END AS fold
  FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS rn FROM ({_target_rows(target)})) t,
       (SELECT count(*) // 3 + CASE WHEN count(*) % 3 > 0 THEN 1 ELSE 0 END AS s0,
               count(*) // 3 + CASE WHEN count(*) % 3 > 1 THEN 1 ELSE 0 END AS s1
        FROM ({_target_rows(target)})) sz)"""


BAND_CALIBRATION_SQL = f"""
WITH {_folds('price_cad')}, {_folds('shipping_cad')}
SELECT * FROM ({_band('price_cad')}) UNION ALL SELECT * FROM ({_band('shipping_cad')})
"""


def _bins(target: str) -> str:
    """Raw equal-width bins, then the small-bin merge unrolled (five bins merge at most four times)."""
    edges = " + ".join(f"CASE WHEN label > lo + {k} * (hi - lo) / 5 THEN 1 ELSE 0 END" for k in range(1, 5))
    steps = []
    for i in range(4):
        steps.append(f"""
c{i} AS (SELECT m.cur AS b, sum(r.n) AS n FROM map{i} m JOIN raw_counts r ON m.raw = r.b GROUP BY m.cur),
s{i} AS (SELECT CASE WHEN (SELECT count(*) FROM c{i}) > 1 AND (SELECT min(n) FROM c{i}) < 8
                     THEN (SELECT b FROM c{i} ORDER BY n, b LIMIT 1) END AS small),
g{i} AS (SELECT small, (SELECT c.b FROM c{i} c WHERE c.b <> s.small
                        ORDER BY abs(c.b - s.small), c.n DESC, c.b LIMIT 1) AS target FROM s{i} s),
map{i + 1} AS (SELECT raw, CASE WHEN cur = (SELECT small FROM g{i}) THEN (SELECT target FROM g{i}) ELSE cur END AS cur
              FROM map{i})""")
    return f"""
WITH t AS ({_target_rows(target)}),
e AS (SELECT min(label) AS lo, max(label) AS hi FROM t),
binned AS (SELECT row_id, CAST(CASE WHEN hi = lo THEN 0 ELSE {edges} END AS INT) AS raw_bin FROM t, e),
raw_counts AS (SELECT raw_bin AS b, count(*) AS n FROM binned GROUP BY raw_bin),
map0 AS (SELECT b AS raw, b AS cur FROM raw_counts),
{",".join(steps)}
SELECT b.row_id, b.raw_bin, CAST(m.cur AS INT) AS bin FROM binned b JOIN map4 m ON b.raw_bin = m.raw
"""


TARGET_BINS_PRICE_SQL = _bins("price_cad")

BALANCE_QUOTA_PRICE_SQL = f"""
WITH c AS (SELECT bin, count(*) AS rows FROM ({TARGET_BINS_PRICE_SQL}) GROUP BY bin)
SELECT CAST(bin AS INT) AS bin, rows, least((SELECT max(rows) FROM c), 3 * rows) AS quota FROM c ORDER BY bin
"""

_FEATURES = ("condition, location, model, carrier_status, storage_gb, seller_feedback_pct, seller_feedback_count, "
             "product_stars, product_ratings_count, sealed, battery_health_pct")


def _uniform(salt: str, key: str) -> str:
    return f"((('0x' || substr(md5('42:{salt}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0)"


def _draws(target: str) -> str:
    return f"""
rows_b AS (SELECT t.*, b.bin FROM ({_target_rows(target)}) t JOIN ({_bins(target)}) b USING (row_id)),
q AS (SELECT bin, count(*) AS n FROM rows_b GROUP BY bin),
qq AS (SELECT bin, n, least((SELECT max(n) FROM q), 3 * n) - n AS wanted FROM q),
qs AS (SELECT bin, n, wanted, COALESCE(sum(wanted) OVER (ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM qq),
ranked AS (SELECT row_id, bin, row_number() OVER (PARTITION BY bin ORDER BY row_id) - 1 AS rk FROM rows_b),
draws AS (SELECT qs.bin, qs.start + g.i AS draw_id, qs.n FROM qs, LATERAL range(qs.wanted) g(i)),
picked AS (SELECT d.draw_id, d.bin, r.row_id
           FROM draws d JOIN ranked r ON r.bin = d.bin
            AND r.rk = least(CAST(floor({_uniform('over', 'd.draw_id')} * d.n) AS BIGINT), d.n - 1))"""


RANDOM_OVERSAMPLE_PRICE_SQL = f"""
WITH {_draws('price_cad')}
SELECT row_id AS source_row_id, bin, false AS is_synthetic, {_FEATURES}, label FROM rows_b
UNION ALL
SELECT p.row_id, p.bin, true, {", ".join("r." + c.strip() for c in _FEATURES.split(","))}, r.label
FROM picked p JOIN rows_b r USING (row_id)
"""


def _jittered(col: str) -> str:
    u1, u2 = _uniform(f"jitter:{col}:n1", "p.draw_id"), _uniform(f"jitter:{col}:n2", "p.draw_id")
    noise = f"sqrt(-2 * ln({u1})) * cos({2 * 3.141592653589793!r} * {u2})"
    value = f"r.{col}::DOUBLE + 0.05 * sd.{col} * {noise}"
    return (f"CASE WHEN sd.{col} IS NULL OR sd.{col} = 0 OR isnan(sd.{col}) THEN r.{col}::DOUBLE "
            f"WHEN {value} < 0 THEN 0.0 ELSE {value} END AS {col}")


_NUMERIC_COLS = ["storage_gb", "seller_feedback_pct", "seller_feedback_count", "product_stars",
                 "product_ratings_count", "sealed", "battery_health_pct", "label"]

GAUSSIAN_JITTER_PRICE_SQL = f"""
WITH {_draws('price_cad')},
sd AS (SELECT {", ".join(f"stddev_samp({c}::DOUBLE) AS {c}" for c in _NUMERIC_COLS)} FROM rows_b)
SELECT row_id AS source_row_id, bin, false AS is_synthetic, condition, location, model, carrier_status,
       {", ".join(f"{c}::DOUBLE AS {c}" for c in _NUMERIC_COLS)} FROM rows_b
UNION ALL
SELECT p.row_id, p.bin, true, r.condition, r.location, r.model, r.carrier_status,
       {", ".join(_jittered(c) for c in _NUMERIC_COLS)}
FROM picked p JOIN rows_b r USING (row_id), sd
"""
