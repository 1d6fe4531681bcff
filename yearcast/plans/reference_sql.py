"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the raw tables, registered as
views under their own names (``song_lines``, ``bank_lines``,
``fresh_song_lines``, ``search_grid``, ``year_bands``).  The SQL restates
the rules field by field with list functions, independently of the
whole-line regular expressions the Spark jobs use, and the tests compare
the two.
"""

from __future__ import annotations

# A number field: optional low characters, sign, digits, fraction, exponent.
_CORE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_FIELD = r"[\x00-\x20]*" + _CORE + r"[\x00-\x20]*"

SONG_PARSE_CTE = f"""
WITH song_once AS (
    SELECT line_id, any_value(value) AS value, any_value(source_file) AS source_file,
           any_value(line_no) AS line_no
    FROM song_lines GROUP BY line_id
),
song_fields AS (
    SELECT *,
        CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM song_once
),
song_checked AS (
    SELECT *,
        len(fields) > 0
          AND list_bool_and(list_transform(fields, lambda x: regexp_full_match(x, '{_FIELD}'))) AS all_num,
        TRY_CAST(regexp_extract(fields[1], '{_CORE}') AS FLOAT) AS year_f
    FROM song_fields
),
song_status AS (
    SELECT *,
        CASE WHEN regexp_full_match(value, '[\\x00-\\x20]*') THEN 'empty'
             WHEN NOT all_num THEN 'bad_field'
             WHEN NOT coalesce(year_f >= -2147483648.0 AND year_f < 2147483648.0, false) THEN 'year_range'
        END AS reason
    FROM song_checked
),
songs AS (
    SELECT line_id, CAST(trunc(year_f) AS INTEGER) AS year,
           list_transform(fields[2:4], lambda x: CAST(regexp_extract(x, '{_CORE}') AS FLOAT)) AS features,
           fields
    FROM song_status WHERE reason IS NULL
)
"""

SONG_LINES_TYPED_SQL = SONG_PARSE_CTE + "SELECT line_id, year, features FROM songs"

SONG_LINES_QUARANTINE_SQL = SONG_PARSE_CTE + """
SELECT line_id, source_file, line_no, value, reason FROM song_status WHERE reason IS NOT NULL
"""

SONG_PROFILE_SQL = SONG_PARSE_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE year BETWEEN 1998 AND 2000) AS BIGINT) AS n_1998_2000,
       CAST(count(*) FILTER (WHERE year BETWEEN 2000 AND 2010) AS BIGINT) AS n_2000_2010,
       min(year) AS min_year, avg(year) AS mean_year, max(year) AS max_year
FROM songs
"""

SONG_YEAR_HISTOGRAM_SQL = SONG_PARSE_CTE + """
SELECT year, CAST(count(*) AS BIGINT) AS n FROM songs GROUP BY year
"""

SONGS_IN_YEAR_RANGE_SQL = SONG_PARSE_CTE + """
SELECT line_id, year, features FROM songs WHERE year BETWEEN 1998 AND 2000
"""

YEAR_BAND_COUNTS_SQL = SONG_PARSE_CTE + """
SELECT b.band_id, b.band_name, CAST(count(s.year) AS BIGINT) AS n
FROM year_bands b LEFT JOIN songs s ON s.year BETWEEN b.year_lo AND b.year_hi
GROUP BY b.band_id, b.band_name
"""

SONG_PREVIEW_SQL = SONG_PARSE_CTE + """
SELECT line_id, year, features FROM songs ORDER BY line_id LIMIT 5
"""

FEATURE_PROFILE_SQL = SONG_PARSE_CTE + f"""
, vals AS (
    SELECT line_id, unnest(generate_series(1, len(fields) - 1)) AS position,
           unnest(list_transform(fields[2:], lambda x: CAST(regexp_extract(x, '{_CORE}') AS DOUBLE))) AS v
    FROM songs WHERE len(fields) > 1
)
SELECT CAST(position AS INTEGER) AS position, CAST(count(v) AS BIGINT) AS n,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_pop(v) AS stddev_value
FROM vals GROUP BY position
"""

SONG_LOAD_AUDIT_SQL = SONG_PARSE_CTE + """
, per_line AS (
    SELECT source_file, line_id, count(*) AS copies, max(loaded_at) AS loaded_at
    FROM song_lines GROUP BY source_file, line_id
)
SELECT p.source_file, max(p.loaded_at) AS loaded_at,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE s.reason IS NULL) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE s.reason IS NOT NULL) AS BIGINT) AS invalid_lines,
       CAST(sum(p.copies) - count(*) AS BIGINT) AS repeated_rows
FROM per_line p JOIN song_status s USING (line_id)
GROUP BY p.source_file
"""

SONG_LINE_FIELDS_SQL = SONG_PARSE_CTE + "SELECT line_id, fields FROM song_fields"

SONG_TOKENS_SQL = SONG_PARSE_CTE + """
SELECT line_id, list_filter(string_split(lower(value), ','), lambda x: x <> '') AS tokens FROM song_once
"""

NOTEBOOK_TOKEN_VECTORS_SQL = SONG_PARSE_CTE + f"""
, toks AS (
    SELECT line_id, list_filter(string_split(lower(value), ','), lambda x: x <> '') AS tokens FROM song_once
)
SELECT line_id, list_transform(tokens, lambda x: CAST(regexp_extract(x, '{_CORE}') AS DOUBLE)) AS vector
FROM toks
WHERE len(tokens) > 0
  AND list_bool_and(list_transform(tokens, lambda x: regexp_full_match(x, '{_FIELD}')))
"""

NOTEBOOK_SONGS_VIEW_SQL = SONG_PARSE_CTE + f"""
, raw AS (
    SELECT line_id, list_transform(string_split(value, ','), lambda x: replace(x, '"', '')) AS f
    FROM song_once
)
SELECT line_id,
       CAST(regexp_extract(f[1], '{_CORE}') AS DOUBLE) AS year,
       CAST(regexp_extract(f[2], '{_CORE}') AS DOUBLE) AS f1,
       CAST(regexp_extract(f[3], '{_CORE}') AS DOUBLE) AS f2,
       CAST(regexp_extract(f[4], '{_CORE}') AS DOUBLE) AS f3
FROM raw
WHERE len(f) >= 4
  AND list_bool_and(list_transform(f[1:4], lambda x: regexp_full_match(x, '{_FIELD}')))
"""

PREPARED_CTE = SONG_PARSE_CTE + f"""
, min_year AS (SELECT min(year) AS m FROM songs),
prepared AS (
    SELECT s.line_id,
           CAST(regexp_extract(s.fields[1], '{_CORE}') AS DOUBLE) - m.m AS label,
           list_transform(s.fields[2:4], lambda x: CAST(regexp_extract(x, '{_CORE}') AS DOUBLE)) AS features
    FROM songs s, min_year m
    WHERE len(s.fields) >= 4
),
split AS (
    SELECT *,
        CAST(('0x' || substr(md5('split:1:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT)
            < 0.8 * 4294967296 AS is_train,
        CAST(CAST(('0x' || substr(md5('fold:1:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10 AS INTEGER)
            AS fold_all
    FROM prepared
)
"""

SONG_LABEL_FEATURES_SQL = PREPARED_CTE + "SELECT line_id, label, features FROM prepared"

SONG_POLY_FEATURES_SQL = PREPARED_CTE + """
SELECT line_id, [f[1], f[1] * f[1], f[2], f[1] * f[2], f[2] * f[2], f[3], f[1] * f[3], f[2] * f[3], f[3] * f[3]] AS poly
FROM (SELECT line_id, features AS f FROM prepared)
"""

SONG_FEATURE_DOT_SQL = PREPARED_CTE + """
SELECT line_id, ((0.0 + features[1] * 0.5) + features[2] * -1.0) + features[3] * 2.0 AS dot FROM prepared
"""

SONG_KEYED_SPLIT_SQL = PREPARED_CTE + """
SELECT line_id, is_train, CASE WHEN is_train THEN fold_all END AS fold FROM split
"""

CV_FOLD_SIZES_SQL = PREPARED_CTE + """
SELECT CAST(g.fold AS INTEGER) AS fold, CAST(count(s.line_id) AS BIGINT) AS n
FROM range(10) g(fold) LEFT JOIN split s ON s.is_train AND s.fold_all = g.fold
GROUP BY g.fold
"""

LINEAR_PREDICT_FIXED_SQL = PREPARED_CTE + """
SELECT line_id, label, ((0.0 + features[1] * 1.0) + features[2] * 2.0) + features[3] * 3.0 AS prediction
FROM prepared
"""

GRADIENT_TERMS_SQL = PREPARED_CTE + """
, r AS (
    SELECT line_id, features AS x,
           (((0.0 + features[1] * 1.0) + features[2] * 2.0) + features[3] * 3.0) - label AS res
    FROM split WHERE is_train
)
SELECT line_id, [res * x[1], res * x[2], res * x[3]] AS term FROM r
"""

GRADIENT_SUM_SQL = PREPARED_CTE + """
, r AS (
    SELECT features AS x,
           (((0.0 + features[1] * 1.0) + features[2] * 2.0) + features[3] * 3.0) - label AS res
    FROM split WHERE is_train
),
s AS (SELECT sum(res * x[1]) AS g0, sum(res * x[2]) AS g1, sum(res * x[3]) AS g2 FROM r)
SELECT 0 AS idx, coalesce(g0, 0.0) AS gradient FROM s
UNION ALL SELECT 1, coalesce(g1, 0.0) FROM s
UNION ALL SELECT 2, coalesce(g2, 0.0) FROM s
"""

FRESH_PARSE_CTE = f"""
WITH fresh_once AS (
    SELECT request_id, any_value(received_at) AS received_at, any_value(source) AS source,
           any_value(value) AS value
    FROM fresh_song_lines GROUP BY request_id
),
fresh_fields AS (
    SELECT *,
        CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
             ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS fields
    FROM fresh_once
),
fresh_checked AS (
    SELECT *,
        regexp_full_match(coalesce(fields[1], ''), '[\\x00-\\x20]*') AS first_blank,
        regexp_full_match(coalesce(fields[1], ''), '{_FIELD}') AS first_num,
        TRY_CAST(regexp_extract(fields[1], '{_CORE}') AS FLOAT) AS year_f,
        len(fields) >= 4
          AND list_bool_and(list_transform(fields[2:], lambda x: regexp_full_match(x, '{_FIELD}'))) AS rest_ok
    FROM fresh_fields
),
requests AS (
    SELECT request_id, received_at, source,
           CASE WHEN first_num THEN CAST(trunc(year_f) AS INTEGER) END AS year,
           list_transform(fields[2:4], lambda x: CAST(regexp_extract(x, '{_CORE}') AS DOUBLE)) AS features
    FROM fresh_checked
    WHERE rest_ok AND (first_blank
                       OR (first_num AND coalesce(year_f >= -2147483648.0 AND year_f < 2147483648.0, false)))
)
"""

FRESH_LINES_TYPED_SQL = FRESH_PARSE_CTE + "SELECT request_id, received_at, source, year, features FROM requests"

BANK_PARSE_CTE = """
WITH bank_once AS (
    SELECT line_id, any_value(value) AS value, any_value(source_file) AS source_file,
           any_value(line_no) AS line_no
    FROM bank_lines GROUP BY line_id
),
bank_fields AS (
    SELECT *, string_split(value, ';') AS f FROM bank_once
),
bank_checked AS (
    SELECT *,
        f[1] = '"age"' AS is_header,
        regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AS age_ok,
        regexp_full_match(coalesce(replace(f[6], '"', ''), ''), '[+-]?[0-9]+')
          AND TRY_CAST(replace(f[6], '"', '') AS INTEGER) IS NOT NULL AS balance_ok
    FROM bank_fields
),
bank_status AS (
    SELECT *,
        CASE WHEN is_header THEN NULL
             WHEN regexp_full_match(value, '[\\x00-\\x20]*') THEN 'empty'
             WHEN len(f) < 6 THEN 'short'
             WHEN NOT age_ok THEN 'bad_age'
             WHEN NOT balance_ok THEN 'bad_balance'
        END AS reason
    FROM bank_checked
),
bank AS (
    SELECT line_id, CAST(f[1] AS INTEGER) AS age, replace(f[2], '"', '') AS job,
           replace(f[3], '"', '') AS marital, replace(f[4], '"', '') AS education,
           CAST(replace(f[6], '"', '') AS INTEGER) AS balance
    FROM bank_status WHERE NOT is_header AND reason IS NULL
)
"""

BANK_TYPED_SQL = BANK_PARSE_CTE + "SELECT line_id, age, job, marital, education, balance FROM bank"

BANK_LINES_QUARANTINE_SQL = BANK_PARSE_CTE + """
SELECT line_id, source_file, line_no, value, reason FROM bank_status WHERE reason IS NOT NULL
"""

BANK_LOAD_AUDIT_SQL = BANK_PARSE_CTE + """
, per_line AS (
    SELECT source_file, line_id, count(*) AS copies FROM bank_lines GROUP BY source_file, line_id
)
SELECT p.source_file,
       CAST(count(*) FILTER (WHERE s.is_header) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE NOT s.is_header AND s.reason IS NULL) AS BIGINT) AS valid_lines,
       CAST(count(*) FILTER (WHERE s.reason IS NOT NULL) AS BIGINT) AS invalid_lines,
       CAST(sum(p.copies) - count(*) AS BIGINT) AS repeated_rows
FROM per_line p JOIN bank_status s USING (line_id)
GROUP BY p.source_file
"""

BANK_AGE_HISTOGRAM_SQL = BANK_PARSE_CTE + """
SELECT age, CAST(count(*) AS BIGINT) AS n FROM bank WHERE age < 70 GROUP BY age ORDER BY age
"""

BANK_AGE_HISTOGRAM_TOP20_SQL = BANK_AGE_HISTOGRAM_SQL + " LIMIT 20"

BANK_JOB_COUNTS_SQL = BANK_PARSE_CTE + """
SELECT job, CAST(count(*) AS BIGINT) AS n FROM bank GROUP BY job
"""

BANK_BALANCE_BY_JOB_SQL = BANK_PARSE_CTE + """
SELECT job, CAST(count(*) AS BIGINT) AS n, min(balance) AS min_balance,
       avg(balance) AS mean_balance, max(balance) AS max_balance
FROM bank GROUP BY job
"""


# --- regression --------------------------------------------------------------
#
# The statements below restate the fits over the prepared, split rows.  Per
# row set (training rows, or training rows outside fold k) they aggregate
# means and population covariances, then iterate in a recursive CTE:
# coordinate descent on the elastic-net objective (one coordinate per step,
# enough sweeps to converge), or the gradient-descent recurrence.

# Monomials of the degree-two expansion of (x, y, z), in expansion order.
_POLY_TERMS = [(1,), (1, 1), (2,), (1, 2), (2, 2), (3,), (1, 3), (2, 3), (3, 3)]


def _xs(degree: int) -> list[str]:
    if degree == 1:
        return ["features[1]", "features[2]", "features[3]"]
    return [" * ".join(f"features[{i}]" for i in t) for t in _POLY_TERMS]


def _rows_cte(degree: int) -> str:
    xs = _xs(degree)
    cols = ", ".join(f"{e} AS x{j}" for j, e in enumerate(xs, start=1))
    return f"""
, tr AS (SELECT line_id, fold_all AS fold, label AS y, {cols} FROM split WHERE is_train),
te AS (SELECT line_id, label AS y, {cols} FROM split WHERE NOT is_train)
"""


def _moment_cols(d: int) -> str:
    parts = ["count(*) AS n", "avg(y) AS my", "var_pop(y) AS vy"]
    parts += [f"avg(x{j}) AS m{j}" for j in range(1, d + 1)]
    parts += [f"covar_pop(x{j}, y) AS c{j}y" for j in range(1, d + 1)]
    parts += [f"covar_pop(x{i}, x{j}) AS c{i}_{j}" for i in range(1, d + 1) for j in range(i, d + 1)]
    return ", ".join(parts)


def _cov(i: int, j: int) -> str:
    a, b = min(i, j), max(i, j)
    return f"m.c{a}_{b}"


def _en_update(j: int, d: int) -> str:
    r = f"m.c{j}y" + "".join(f" - {_cov(j, k)} * e.w{k}" for k in range(1, d + 1) if k != j)
    cjj = _cov(j, j)
    return (
        f"CASE WHEN {cjj} <= 0 OR m.vy <= 0 THEN 0.0 ELSE "
        f"sign({r}) * greatest(abs({r}) - e.reg * e.alpha * sqrt({cjj}), 0.0)"
        f" / ({cjj} * (1.0 + e.reg * (1.0 - e.alpha) / sqrt(m.vy))) END"
    )


def _en_chain(d: int, key: str, sweeps: int) -> str:
    """Recursive CTE ``en`` over chains (``key``, reg, alpha) joined to moments ``mom``."""
    zeros = ", ".join("0.0::DOUBLE" for _ in range(d))
    ws = ", ".join(f"w{j}" for j in range(1, d + 1))
    upd = ",\n           ".join(
        f"CASE WHEN e.step % {d} = {j - 1} THEN {_en_update(j, d)} ELSE e.w{j} END" for j in range(1, d + 1)
    )
    return f"""
, en({key}, reg, alpha, step, {ws}) AS (
    SELECT {key}, reg, alpha, 0, {zeros} FROM chains
    UNION ALL
    SELECT e.{key}, e.reg, e.alpha, e.step + 1,
           {upd}
    FROM en e JOIN mom m ON m.{key} = e.{key}
    WHERE e.step < {d * sweeps}
),
fit AS (
    SELECT e.{key}, e.reg, e.alpha, {", ".join(f"e.w{j}" for j in range(1, d + 1))},
           m.my - ({" + ".join(f"e.w{j} * m.m{j}" for j in range(1, d + 1))}) AS b
    FROM en e JOIN mom m ON m.{key} = e.{key}
    WHERE e.step = {d * sweeps}
)
"""


def _pred(d: int, r: str = "r", f: str = "f") -> str:
    return f"{f}.b + " + " + ".join(f"{f}.w{j} * {r}.x{j}" for j in range(1, d + 1))


def _recursive(sql: str) -> str:
    return sql.replace("WITH song_once AS", "WITH RECURSIVE song_once AS", 1)


def _fit_on_training(degree: int, regs_sql: str, sweeps: int) -> str:
    """Prefix ending in ``fit`` (one row per reg) over all training rows."""
    d = len(_xs(degree))
    return _recursive(
        PREPARED_CTE
        + _rows_cte(degree)
        + f"""
, mom AS (SELECT 0 AS g, {_moment_cols(d)} FROM tr),
chains AS (SELECT 0 AS g, reg, alpha FROM ({regs_sql}))
"""
        + _en_chain(d, "g", sweeps)
    )


_EN_DEFAULT = "SELECT 0.1::DOUBLE AS reg, 0.1::DOUBLE AS alpha"
_EN_GRID_REGS = "SELECT DISTINCT reg_param AS reg, 0.1::DOUBLE AS alpha FROM search_grid"

ELASTIC_NET_COEFFICIENTS_SQL = _fit_on_training(1, _EN_DEFAULT, 300) + """
SELECT 'intercept' AS term, b AS value FROM fit
UNION ALL SELECT 'f1', w1 FROM fit
UNION ALL SELECT 'f2', w2 FROM fit
UNION ALL SELECT 'f3', w3 FROM fit
"""

ELASTIC_NET_TRAIN_RMSE_SQL = _fit_on_training(1, _EN_DEFAULT, 300) + f"""
SELECT sqrt(avg(power(r.y - ({_pred(3)}), 2))) AS train_rmse FROM tr r, fit f
"""

ELASTIC_NET_TEST_RMSE_SQL = _fit_on_training(1, _EN_DEFAULT, 300) + f"""
SELECT (SELECT sqrt(avg(power(r.y - ({_pred(3)}), 2))) FROM te r, fit f) AS test_rmse
"""

ELASTIC_NET_HOLDOUT_SQL = _fit_on_training(1, _EN_DEFAULT, 300) + f"""
SELECT r.line_id, r.y AS label, {_pred(3)} AS prediction FROM te r, fit f
"""

ELASTIC_NET_PATH_SQL = _fit_on_training(1, _EN_GRID_REGS, 300) + f"""
SELECT f.reg AS reg_param, f.b AS intercept, f.w1, f.w2, f.w3,
       (SELECT sqrt(avg(power(r.y - ({_pred(3)}), 2))) FROM tr r) AS train_rmse,
       (SELECT sqrt(avg(power(r.y - ({_pred(3)}), 2))) FROM te r) AS test_rmse
FROM fit f
"""

RESIDUALS_BY_YEAR_BAND_SQL = _fit_on_training(1, _EN_DEFAULT, 300) + f"""
, scored AS (
    SELECT s.year, power(r.y - ({_pred(3)}), 2) AS se
    FROM te r JOIN songs s USING (line_id), fit f
)
SELECT b.band_id, b.band_name, CAST(count(sc.se) AS BIGINT) AS n, sqrt(avg(sc.se)) AS rmse
FROM year_bands b LEFT JOIN scored sc ON sc.year BETWEEN b.year_lo AND b.year_hi
GROUP BY b.band_id, b.band_name
"""

POLYNOMIAL_ELASTIC_NET_FIT_SQL = _fit_on_training(2, _EN_DEFAULT, 3000) + "SELECT 'intercept' AS term, b AS value FROM fit\n" + "".join(
    f"UNION ALL SELECT 'p{j}', w{j} FROM fit\n" for j in range(1, 10)
) + f"UNION ALL SELECT 'train_rmse', (SELECT sqrt(avg(power(r.y - ({_pred(9)}), 2))) FROM tr r, fit f)\n"


def _grid_cv(degree: int, sweeps: int) -> str:
    """Prefix ending in ``fold_scores`` (candidate_id, fold, rmse) and ``scores``."""
    d = len(_xs(degree))
    return _recursive(
        PREPARED_CTE
        + _rows_cte(degree)
        + f"""
, mom AS (
    SELECT k.k AS g, {_moment_cols(d)}
    FROM tr, range(10) k(k) WHERE tr.fold <> k.k GROUP BY k.k
),
chains AS (
    SELECT DISTINCT m.g, c.reg_param AS reg, c.elastic_net_param AS alpha FROM mom m, search_grid c
)
"""
        + _en_chain(d, "g", sweeps)
        + f"""
, fold_err AS (
    SELECT f.g AS fold, f.reg, f.alpha, sqrt(avg(power(r.y - ({_pred(d)}), 2))) AS rmse
    FROM fit f JOIN tr r ON r.fold = f.g
    GROUP BY f.g, f.reg, f.alpha
),
fold_scores AS (
    SELECT c.candidate_id, CAST(k.k AS INTEGER) AS fold, e.rmse
    FROM search_grid c CROSS JOIN range(10) k(k)
    LEFT JOIN fold_err e ON e.fold = k.k AND e.reg = c.reg_param AND e.alpha = c.elastic_net_param
),
scores AS (
    SELECT c.candidate_id, c.max_iter, c.reg_param, c.elastic_net_param, avg(s.rmse) AS cv_rmse
    FROM search_grid c JOIN fold_scores s USING (candidate_id)
    GROUP BY c.candidate_id, c.max_iter, c.reg_param, c.elastic_net_param
),
best AS (
    SELECT reg_param, elastic_net_param FROM scores ORDER BY cv_rmse, candidate_id LIMIT 1
)
"""
    )


ELASTIC_NET_GRID_CV_SQL = _grid_cv(1, 300) + "SELECT candidate_id, max_iter, reg_param, cv_rmse FROM scores"

CV_FOLD_RMSE_SQL = _grid_cv(1, 300) + "SELECT candidate_id, fold, rmse FROM fold_scores"

POLYNOMIAL_GRID_CV_SQL = _grid_cv(2, 3000) + "SELECT candidate_id, max_iter, reg_param, cv_rmse FROM scores"

_BEST_REG = "SELECT reg_param AS reg, 0.1::DOUBLE AS alpha FROM best"


def _best_refit(degree: int, sweeps: int) -> str:
    """The grid search, then a refit of the best penalty on all training rows."""
    d = len(_xs(degree))
    grid = _grid_cv(degree, sweeps)
    return grid + f"""
, mom_all AS (SELECT 0 AS g, {_moment_cols(d)} FROM tr),
chains_all AS (SELECT 0 AS g, reg, alpha FROM ({_BEST_REG}))
""" + _en_chain(d, "g", sweeps).replace("en(", "en_all(").replace("FROM en e", "FROM en_all e").replace(
        "FROM chains", "FROM chains_all"
    ).replace("JOIN mom m", "JOIN mom_all m").replace("fit AS", "fit_all AS")


ELASTIC_NET_BEST_MODEL_SQL = _best_refit(1, 300) + f"""
, tr_rmse AS (SELECT sqrt(avg(power(r.y - ({_pred(3)}), 2))) AS train_rmse FROM tr r, fit_all f)
SELECT t.term, t.value, f.reg AS reg_param, x.train_rmse
FROM fit_all f, tr_rmse x,
     (SELECT 'intercept' AS term, b AS value FROM fit_all
      UNION ALL SELECT 'f1', w1 FROM fit_all
      UNION ALL SELECT 'f2', w2 FROM fit_all
      UNION ALL SELECT 'f3', w3 FROM fit_all) t
"""

POLYNOMIAL_BEST_MODEL_SQL = _best_refit(2, 3000) + f"""
SELECT f.reg AS reg_param, (SELECT sqrt(avg(power(r.y - ({_pred(9)}), 2))) FROM tr r) AS train_rmse
FROM fit_all f
"""


def _gd(steps: int) -> str:
    """Prefix ending in ``gd`` (step, w1..w3, err) over all training rows."""
    return _recursive(
        PREPARED_CTE
        + _rows_cte(1)
        + """
, raw AS (
    SELECT avg(x1 * x1) AS a11, avg(x1 * x2) AS a12, avg(x1 * x3) AS a13, avg(x2 * x2) AS a22,
           avg(x2 * x3) AS a23, avg(x3 * x3) AS a33, avg(x1 * y) AS b1, avg(x2 * y) AS b2,
           avg(x3 * y) AS b3, avg(y * y) AS c
    FROM tr
),
gd(step, w1, w2, w3) AS (
    SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
    UNION ALL
    SELECT g.step + 1,
           g.w1 - (r.a11 * g.w1 + r.a12 * g.w2 + r.a13 * g.w3 - r.b1) / sqrt(g.step + 1.0),
           g.w2 - (r.a12 * g.w1 + r.a22 * g.w2 + r.a23 * g.w3 - r.b2) / sqrt(g.step + 1.0),
           g.w3 - (r.a13 * g.w1 + r.a23 * g.w2 + r.a33 * g.w3 - r.b3) / sqrt(g.step + 1.0)
    FROM gd g, raw r WHERE g.step < """
        + str(steps)
        + """
),
final AS (SELECT w1, w2, w3 FROM gd WHERE step = """
        + str(steps)
        + ")\n"
    )


GD_WEIGHTS_SQL = _gd(100) + """
SELECT 0 AS idx, w1 AS weight FROM final
UNION ALL SELECT 1, w2 FROM final
UNION ALL SELECT 2, w3 FROM final
"""

GD_ERROR_TRACE_SQL = _gd(100) + """
SELECT CAST(g.step AS INTEGER) AS iteration,
       sqrt(greatest(
           g.w1 * (r.a11 * g.w1 + r.a12 * g.w2 + r.a13 * g.w3)
         + g.w2 * (r.a12 * g.w1 + r.a22 * g.w2 + r.a23 * g.w3)
         + g.w3 * (r.a13 * g.w1 + r.a23 * g.w2 + r.a33 * g.w3)
         - 2 * (g.w1 * r.b1 + g.w2 * r.b2 + g.w3 * r.b3) + r.c, 0.0)) AS rmse
FROM gd g, raw r WHERE g.step < 100
"""

GD_TEST_RMSE_SQL = _gd(100) + """
SELECT (SELECT sqrt(avg(power(t.y - (f.w1 * t.x1 + f.w2 * t.x2 + f.w3 * t.x3), 2))) FROM te t, final f) AS test_rmse
"""

GRADIENT_DESCENT_HOLDOUT_SQL = _gd(100) + """
SELECT t.line_id, t.y AS label, f.w1 * t.x1 + f.w2 * t.x2 + f.w3 * t.x3 AS prediction FROM te t, final f
"""

_FRESH_SCORING_TAIL = FRESH_PARSE_CTE.replace("WITH fresh_once AS", ", fresh_once AS", 1)

FRESH_SONG_SCORING_SQL = ELASTIC_NET_COEFFICIENTS_SQL[: ELASTIC_NET_COEFFICIENTS_SQL.rindex("SELECT 'intercept'")] + (
    _FRESH_SCORING_TAIL
    + """
SELECT q.request_id, q.received_at, f.b + f.w1 * q.features[1] + f.w2 * q.features[2] + f.w3 * q.features[3] AS prediction
FROM requests q, fit f
"""
)

GD_FRESH_SCORING_SQL = _gd(100) + _FRESH_SCORING_TAIL + """
SELECT q.request_id, q.received_at, f.w1 * q.features[1] + f.w2 * q.features[2] + f.w3 * q.features[3] AS prediction
FROM requests q, final f
"""

FRESH_SONG_TEST_RMSE_SQL = ELASTIC_NET_COEFFICIENTS_SQL[: ELASTIC_NET_COEFFICIENTS_SQL.rindex("SELECT 'intercept'")] + (
    _FRESH_SCORING_TAIL
    + """
, known AS (
    SELECT CAST(q.year - m.m AS DOUBLE) - (f.b + f.w1 * q.features[1] + f.w2 * q.features[2] + f.w3 * q.features[3]) AS e
    FROM requests q, fit f, min_year m WHERE q.year IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg(e * e)) AS rmse FROM known
"""
)


def _gd_iteration_cv(max_steps: int) -> str:
    return _recursive(
        PREPARED_CTE
        + _rows_cte(1)
        + """
, raw AS (
    SELECT k.k AS g, avg(x1 * x1) AS a11, avg(x1 * x2) AS a12, avg(x1 * x3) AS a13, avg(x2 * x2) AS a22,
           avg(x2 * x3) AS a23, avg(x3 * x3) AS a33, avg(x1 * y) AS b1, avg(x2 * y) AS b2, avg(x3 * y) AS b3
    FROM tr, range(10) k(k) WHERE tr.fold <> k.k GROUP BY k.k
),
gd(g, step, w1, w2, w3) AS (
    SELECT g, 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM raw
    UNION ALL
    SELECT d.g, d.step + 1,
           d.w1 - (r.a11 * d.w1 + r.a12 * d.w2 + r.a13 * d.w3 - r.b1) / sqrt(d.step + 1.0),
           d.w2 - (r.a12 * d.w1 + r.a22 * d.w2 + r.a23 * d.w3 - r.b2) / sqrt(d.step + 1.0),
           d.w3 - (r.a13 * d.w1 + r.a23 * d.w2 + r.a33 * d.w3 - r.b3) / sqrt(d.step + 1.0)
    FROM gd d JOIN raw r ON r.g = d.g WHERE d.step < """
        + str(max_steps)
        + """
),
fold_err AS (
    SELECT d.g, d.step, sqrt(avg(power(t.y - (d.w1 * t.x1 + d.w2 * t.x2 + d.w3 * t.x3), 2))) AS rmse
    FROM gd d JOIN tr t ON t.fold = d.g
    WHERE d.step IN (SELECT max_iter FROM search_grid)
    GROUP BY d.g, d.step
)
SELECT CAST(m.max_iter AS INTEGER) AS max_iter, avg(e.rmse) AS cv_rmse
FROM (SELECT DISTINCT max_iter FROM search_grid) m LEFT JOIN fold_err e ON e.step = m.max_iter
GROUP BY m.max_iter
"""
    )


GD_ITERATION_CV_SQL = _gd_iteration_cv(20)


ELASTIC_NET_FOLD_COEFFICIENTS_SQL = _recursive(
    PREPARED_CTE
    + _rows_cte(1)
    + f"""
, mom AS (
    SELECT k.k AS g, {_moment_cols(3)}
    FROM tr, range(10) k(k) WHERE tr.fold <> k.k GROUP BY k.k
),
chains AS (SELECT g, 0.1::DOUBLE AS reg, 0.1::DOUBLE AS alpha FROM mom)
"""
    + _en_chain(3, "g", 300)
    + f"""
SELECT CAST(f.g AS INTEGER) AS fold, f.reg AS reg_param, f.b AS intercept, f.w1, f.w2, f.w3,
       CAST(m.n AS BIGINT) AS n_train,
       (SELECT sqrt(avg(power(r.y - ({_pred(3)}), 2))) FROM tr r WHERE r.fold = f.g) AS fold_rmse
FROM fit f JOIN mom m ON m.g = f.g
"""
)

SONG_REPEATED_TEXTS_SQL = SONG_PARSE_CTE + """
, valid AS (SELECT line_id, source_file, line_no, value FROM song_status WHERE reason IS NULL),
shared AS (SELECT value, count(*) AS n FROM valid GROUP BY value HAVING count(*) > 1)
SELECT v.line_id, v.source_file, v.line_no, v.value, CAST(s.n AS BIGINT) AS n_ids
FROM valid v JOIN shared s USING (value)
"""

BANK_REASON_SUMMARY_SQL = BANK_PARSE_CTE + """
SELECT source_file, reason, CAST(count(*) AS BIGINT) AS n
FROM bank_status WHERE reason IS NOT NULL GROUP BY source_file, reason
"""

SONG_TEXT_FILES_SCAN_SQL = """
SELECT DISTINCT source_file, line_no, regexp_replace(value, '\\r$', '') AS value FROM song_lines
"""
