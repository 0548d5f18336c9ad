"""SQL statements (DuckDB dialect) of the named queries that plain SQL can state.

They run over the stored tables registered as views under their own names and return the same
rows as the Spark queries in `queries.py`; the tests compare the two.  They are independent
statements of the same rules, not used by the Spark jobs.
"""

# A decimal number: optional sign, digits with optional fraction or a fraction alone, optional
# exponent, white space allowed at both ends; anything else and non-finite values give NULL.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _num(c: str) -> str:
    v = f"TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({c}, '{_NUMBER_PATTERN}') AND isfinite({v}) THEN {v} END)"


_SERIES_SOURCES = [
    ("EM310", "distance", "distance_readings", "device_name"),
    ("EM500_CO2", "co2", "air_readings", "device_name"),
    ("EM500_TEMP", "temperature", "air_readings", "device_name"),
    ("EM500_HUM", "humidity", "air_readings", "device_name"),
    ("EM500_PRES", "pressure", "air_readings", "device_name"),
    ("WS302_LAeq", "LAeq", "sound_readings", "tenant_name"),
    ("WS302_LAI", "LAI", "sound_readings", "tenant_name"),
    ("WS302_LAImax", "LAImax", "sound_readings", "tenant_name"),
]

_SERIES_CTE = "raw_series AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS series, id, CAST(epoch(time) AS BIGINT) AS timestamp_num, {d} AS device, "
    f"{_num(c)} AS label FROM {t} WHERE time IS NOT NULL" for s, c, t, d in _SERIES_SOURCES
) + "), series AS (SELECT * FROM raw_series WHERE label IS NOT NULL)"

_CATALOG = "catalog(series, source_table) AS (VALUES " + ", ".join(
    f"('{s}', '{t}')" for s, _, t, _ in _SERIES_SOURCES) + ")"

_CLEAN_CTE = _SERIES_CTE + """,
stats AS (SELECT series, count(*) AS n, avg(label) AS mean, stddev_samp(label) AS sd FROM series GROUP BY series),
flagged AS (
  SELECT s.*, (st.sd IS NULL OR st.sd = 0 OR (s.label >= st.mean - 3 * st.sd AND s.label <= st.mean + 3 * st.sd)) AS inside
  FROM series s JOIN stats st USING (series)),
clean AS (SELECT series, id, timestamp_num, device, label FROM flagged WHERE inside)"""

_ELIGIBLE_CTE = _CLEAN_CTE + ", " + _CATALOG + """,
table_counts AS (
  SELECT 'distance_readings' AS source_table, count(*) AS table_rows FROM distance_readings
  UNION ALL SELECT 'air_readings', count(*) FROM air_readings
  UNION ALL SELECT 'sound_readings', count(*) FROM sound_readings),
eligible AS (
  SELECT c.series, coalesce(t.table_rows, 0) AS table_rows,
         (SELECT count(*) FROM series s WHERE s.series = c.series) AS series_rows,
         (SELECT count(*) FROM clean k WHERE k.series = c.series) AS clean_rows
  FROM catalog c LEFT JOIN table_counts t USING (source_table))"""

_PREPARED_CTE = _ELIGIBLE_CTE + """,
prepared AS (
  SELECT k.*, (('0x' || substr(md5('42:' || CAST(k.id AS VARCHAR)), 1, 8))::BIGINT % 100 < 80) AS is_train
  FROM clean k JOIN eligible e USING (series) WHERE e.table_rows >= 10 AND e.clean_rows >= 5)"""

_FIT_CTE = _PREPARED_CTE + """,
fits AS (
  SELECT series,
         CASE WHEN var_pop(timestamp_num) = 0 THEN 0 ELSE regr_slope(label, timestamp_num) END AS slope,
         CASE WHEN var_pop(timestamp_num) = 0 THEN avg(label) ELSE regr_intercept(label, timestamp_num) END AS intercept,
         count(*) AS train_rows
  FROM prepared WHERE is_train GROUP BY series),
scored AS (
  SELECT p.series, p.id, p.timestamp_num, p.label, f.intercept + f.slope * p.timestamp_num AS prediction
  FROM prepared p JOIN fits f USING (series) WHERE NOT p.is_train),
cuts AS (
  SELECT series, quantile_cont(label, 0.33) AS p33, quantile_cont(label, 0.66) AS p66 FROM scored GROUP BY series),
banded AS (
  SELECT s.series, s.id,
         CASE WHEN s.label < c.p33 THEN 'low' WHEN s.label < c.p66 THEN 'medium' ELSE 'high' END AS true_band,
         CASE WHEN s.prediction < c.p33 THEN 'low' WHEN s.prediction < c.p66 THEN 'medium' ELSE 'high' END AS predicted_band
  FROM scored s JOIN cuts c USING (series)),
grid AS (
  SELECT l.series, t.step, l.last + t.step * 3600 AS forecast_seconds
  FROM (SELECT series, max(timestamp_num) AS last FROM prepared GROUP BY series) l
  CROSS JOIN range(1, 25) t(step))"""

BUILD_SERIES = "WITH " + _SERIES_CTE + " SELECT series, id, timestamp_num, label FROM series"

SERIES_STATS = "WITH " + _SERIES_CTE + """
SELECT series, count(*) AS rows, avg(label) AS mean, stddev_samp(label) AS sd FROM series GROUP BY series"""

REMOVE_OUTLIERS = "WITH " + _CLEAN_CTE + " SELECT series, id, timestamp_num, label FROM clean"

OUTLIER_COUNTS = "WITH " + _CLEAN_CTE + """
SELECT series, count(*) AS rows, count(*) FILTER (WHERE NOT inside) AS removed,
       count(*) FILTER (WHERE inside) AS kept FROM flagged GROUP BY series"""

SPLIT_TRAIN_TEST = "WITH " + _CLEAN_CTE + """
SELECT series, id, (('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT % 100 < 80) AS is_train FROM clean"""

ELIGIBLE_SERIES = "WITH " + _ELIGIBLE_CTE + """
SELECT series, table_rows, series_rows, clean_rows, (table_rows >= 10 AND clean_rows >= 5) AS eligible FROM eligible"""

FIT_LINEAR = "WITH " + _FIT_CTE + " SELECT series, slope, intercept, train_rows FROM fits"

SCORE_LINEAR = "WITH " + _FIT_CTE + " SELECT series, id, label, prediction FROM scored"

LINEAR_TEST_METRICS = "WITH " + _FIT_CTE + """
SELECT series, count(*) AS test_rows,
       CASE WHEN var_pop(label) = 0 THEN NULL ELSE 1 - avg((prediction - label) ^ 2) / var_pop(label) END AS r2,
       sqrt(avg((prediction - label) ^ 2)) AS rmse, avg(abs(prediction - label)) AS mae,
       100 * avg(CASE WHEN label <> 0 THEN abs((prediction - label) / label) END) AS mape
FROM scored GROUP BY series"""

BAND_THRESHOLDS = "WITH " + _FIT_CTE + " SELECT series, p33, p66 FROM cuts"

LINEAR_BAND_ASSIGNMENTS = "WITH " + _FIT_CTE + " SELECT series, id, true_band, predicted_band FROM banded"

LINEAR_CONFUSION_MATRIX = "WITH " + _FIT_CTE + """,
pairs(true_label, predicted_label) AS (VALUES ('low','low'), ('low','medium'), ('low','high'),
  ('medium','low'), ('medium','medium'), ('medium','high'), ('high','low'), ('high','medium'), ('high','high'))
SELECT c.series, 'LinearRegression' AS model, p.true_label, p.predicted_label,
       (SELECT count(*) FROM banded b WHERE b.series = c.series AND b.true_band = p.true_label
          AND b.predicted_band = p.predicted_label) AS count
FROM cuts c CROSS JOIN pairs p"""

FUTURE_GRID = "WITH " + _FIT_CTE + """
SELECT series, CAST(step AS INTEGER) AS step, to_timestamp(forecast_seconds) AS forecast_time FROM grid"""

LINEAR_FORECAST_RUN = "WITH " + _FIT_CTE + """
SELECT g.series, CAST(g.step AS INTEGER) AS step, to_timestamp(g.forecast_seconds) AS forecast_time,
       f.intercept + f.slope * g.forecast_seconds AS prediction
FROM grid g JOIN fits f USING (series)"""

COERCE_AIR_NUMERIC = f"""
SELECT id, {_num('co2')} AS co2, {_num('temperature')} AS temperature, {_num('humidity')} AS humidity,
       {_num('pressure')} AS pressure FROM air_readings"""

DEVICE_SERIES_STATS = "WITH " + _SERIES_CTE + """
SELECT series, device, count(*) AS rows, avg(label) AS mean, stddev_samp(label) AS sd, min(label) AS min,
       max(label) AS max FROM series GROUP BY series, device"""

DEVICE_OUTLIER_COUNTS = "WITH " + _SERIES_CTE + """,
st AS (SELECT series, device, avg(label) AS mean, stddev_samp(label) AS sd FROM series GROUP BY series, device),
f AS (SELECT s.series, s.device, NOT (st.sd IS NULL OR st.sd = 0 OR (s.label >= st.mean - 3 * st.sd
        AND s.label <= st.mean + 3 * st.sd)) AS out
      FROM series s JOIN st ON s.series = st.series AND s.device IS NOT DISTINCT FROM st.device)
SELECT series, device, count(*) AS rows, count(*) FILTER (WHERE out) AS removed,
       count(*) FILTER (WHERE NOT out) AS kept FROM f GROUP BY series, device"""

DEVICE_LINEAR_FORECAST = "WITH " + _SERIES_CTE + """,
big AS (
  SELECT 'distance_readings' AS t FROM distance_readings HAVING count(*) >= 10
  UNION ALL SELECT 'air_readings' FROM air_readings HAVING count(*) >= 10
  UNION ALL SELECT 'sound_readings' FROM sound_readings HAVING count(*) >= 10),
""" + _CATALOG + """,
s2 AS (SELECT s.* FROM series s JOIN catalog c USING (series) WHERE c.source_table IN (SELECT t FROM big)),
st AS (SELECT series, device, avg(label) AS mean, stddev_samp(label) AS sd FROM s2 GROUP BY series, device),
k AS (SELECT s.* FROM s2 s JOIN st ON s.series = st.series AND s.device IS NOT DISTINCT FROM st.device
      WHERE st.sd IS NULL OR st.sd = 0 OR (s.label >= st.mean - 3 * st.sd AND s.label <= st.mean + 3 * st.sd)),
enough AS (SELECT series, device, max(timestamp_num) AS last FROM k GROUP BY series, device HAVING count(*) >= 5),
tr AS (SELECT k.* FROM k JOIN enough e ON k.series = e.series AND k.device IS NOT DISTINCT FROM e.device
       WHERE (('0x' || substr(md5('42:' || CAST(k.id AS VARCHAR)), 1, 8))::BIGINT % 100 < 80)),
fits AS (SELECT series, device,
         CASE WHEN var_pop(timestamp_num) = 0 THEN 0 ELSE regr_slope(label, timestamp_num) END AS slope,
         CASE WHEN var_pop(timestamp_num) = 0 THEN avg(label) ELSE regr_intercept(label, timestamp_num) END AS intercept
         FROM tr GROUP BY series, device)
SELECT e.series, e.device, CAST(t.step AS INTEGER) AS step, to_timestamp(e.last + t.step * 3600) AS forecast_time,
       f.intercept + f.slope * (e.last + t.step * 3600) AS prediction
FROM enough e JOIN fits f ON e.series = f.series AND e.device IS NOT DISTINCT FROM f.device
CROSS JOIN range(1, 25) t(step)"""

TABLE_COUNTS = """
SELECT (SELECT count(*) FROM distance_readings) AS distance_count, (SELECT count(*) FROM air_readings) AS air_count,
       (SELECT count(*) FROM sound_readings) AS sound_count, (SELECT count(*) FROM forecasts) AS forecast_count"""


def _latest(table: str, cols: str, n: int = 100) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY time DESC NULLS LAST, id DESC) AS INTEGER) AS pos, id, time, {cols}
FROM {table} ORDER BY time DESC NULLS LAST, id DESC LIMIT {n}"""


LATEST_DISTANCE_READINGS = _latest("distance_readings", "device_name, distance, status")
LATEST_AIR_READINGS = _latest("air_readings", "device_name, co2, temperature, humidity, pressure")
LATEST_SOUND_READINGS = _latest("sound_readings", "tenant_name, LAeq, LAI, LAImax, status")

_RECENT_DISTANCE = ("WITH l AS (" + LATEST_DISTANCE_READINGS + "), c AS (SELECT pos, id, time, device_name, "
                    + _num("distance") + " AS distance, status FROM l), k AS (SELECT * FROM c WHERE distance IS NOT NULL)")
_RECENT_AIR = ("WITH l AS (" + LATEST_AIR_READINGS + "), c AS (SELECT pos, id, time, device_name, "
               + ", ".join(f"{_num(m)} AS {m}" for m in ("co2", "temperature", "humidity", "pressure"))
               + " FROM l), k AS (SELECT * FROM c WHERE co2 IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL)")
_RECENT_SOUND = ("WITH l AS (" + LATEST_SOUND_READINGS + "), c AS (SELECT pos, id, time, tenant_name, "
                 + ", ".join(f"{_num(m)} AS {m}" for m in ("LAeq", "LAI", "LAImax"))
                 + ", status FROM l), k AS (SELECT * FROM c WHERE LAeq IS NOT NULL)")

RECENT_VALID_DISTANCE = _RECENT_DISTANCE + """
SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS pos, id, time, device_name, distance, status FROM k ORDER BY pos LIMIT 20"""
RECENT_VALID_AIR = _RECENT_AIR + """
SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS pos, id, time, device_name, co2, temperature, humidity, pressure
FROM k ORDER BY pos LIMIT 20"""
RECENT_VALID_SOUND = _RECENT_SOUND + """
SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS pos, id, time, tenant_name, LAeq, LAI, LAImax, status
FROM k ORDER BY pos LIMIT 20"""

_OLDEST = "CAST(row_number() OVER (ORDER BY time ASC NULLS LAST, id ASC) AS INTEGER) AS pos"
RECENT_HISTORY_DISTANCE = _RECENT_DISTANCE + f" SELECT {_OLDEST}, id, time, device_name, distance FROM k"
RECENT_HISTORY_AIR = _RECENT_AIR + f" SELECT {_OLDEST}, id, time, device_name, co2, temperature, humidity, pressure FROM k"
RECENT_HISTORY_SOUND = _RECENT_SOUND + f" SELECT {_OLDEST}, id, time, tenant_name, LAeq, LAI, LAImax FROM k"

DISTANCE_SUMMARY = _RECENT_DISTANCE + """
SELECT count(*) AS rows, avg(distance) AS mean_distance, max(distance) AS max_distance, min(distance) AS min_distance FROM k"""
SOUND_SUMMARY = _RECENT_SOUND + """
SELECT count(*) AS rows, avg(LAeq) AS mean_laeq, avg(LAI) AS mean_lai, avg(LAImax) AS mean_laimax FROM k"""

FORECAST_SERIES = """
SELECT CAST(row_number() OVER (ORDER BY forecast_time, run_id) AS INTEGER) AS pos, run_id, forecast_time, prediction, model
FROM forecasts WHERE series = 'EM310'"""

FORECAST_SUMMARY = """
SELECT series, count(*) AS forecasts, first(model ORDER BY forecast_time, run_id) AS model FROM forecasts GROUP BY series"""

METRICS_HISTORY = """
SELECT CAST(row_number() OVER (ORDER BY generated_at DESC, run_id DESC, series, model) AS INTEGER) AS pos,
       run_id, generated_at, series, model, r2, rmse, mae, mape
FROM model_metrics ORDER BY generated_at DESC, run_id DESC, series, model LIMIT 20"""

COMPARE_MODELS = """
SELECT series, model, count(*) AS evaluations, avg(CASE WHEN NOT isnan(r2) THEN r2 END) AS mean_r2,
       avg(CASE WHEN NOT isnan(rmse) THEN rmse END) AS mean_rmse, avg(CASE WHEN NOT isnan(mae) THEN mae END) AS mean_mae
FROM model_metrics GROUP BY series, model"""

EVALUATED_SERIES = """
SELECT CAST(row_number() OVER (ORDER BY series) AS INTEGER) AS pos, series FROM (SELECT DISTINCT series FROM confusion_cells)"""

_LATEST_CELLS = """WITH g AS (SELECT series, max(generated_at) AS g FROM confusion_cells GROUP BY series),
r AS (SELECT c.series, max(c.run_id) AS run_id FROM confusion_cells c JOIN g ON c.series = g.series AND c.generated_at = g.g
      GROUP BY c.series),
latest AS (SELECT c.* FROM confusion_cells c JOIN g ON c.series = g.series AND c.generated_at = g.g
           JOIN r ON c.series = r.series AND c.run_id = r.run_id)"""

LATEST_CONFUSION = _LATEST_CELLS + " SELECT series, run_id, model, true_label, predicted_label, count FROM latest"

PIVOT_CONFUSION = _LATEST_CELLS + """,
t(true_label) AS (VALUES ('low'), ('medium'), ('high'))
SELECT s.series, t.true_label,
       coalesce(sum(l.count) FILTER (WHERE l.predicted_label = 'low'), 0)::BIGINT AS low,
       coalesce(sum(l.count) FILTER (WHERE l.predicted_label = 'medium'), 0)::BIGINT AS medium,
       coalesce(sum(l.count) FILTER (WHERE l.predicted_label = 'high'), 0)::BIGINT AS high
FROM (SELECT DISTINCT series FROM latest) s CROSS JOIN t
LEFT JOIN latest l ON l.series = s.series AND l.true_label = t.true_label
GROUP BY s.series, t.true_label"""

BAND_ACCURACY = _LATEST_CELLS + """
SELECT series, sum(count)::BIGINT AS total, coalesce(sum(count) FILTER (WHERE true_label = predicted_label), 0)::BIGINT AS correct,
       CASE WHEN sum(count) = 0 THEN 0.0 ELSE 100.0 * coalesce(sum(count) FILTER (WHERE true_label = predicted_label), 0) / sum(count) END AS accuracy
FROM latest GROUP BY series"""

SELECT_BEST_MODEL = """
SELECT run_id, series, model, r2 FROM (
  SELECT run_id, series, model, r2, row_number() OVER (PARTITION BY run_id, series ORDER BY r2 DESC,
    CASE model WHEN 'LinearRegression' THEN 1 WHEN 'RandomForest' THEN 2 WHEN 'GradientBoosting' THEN 3 ELSE 4 END) AS rk
  FROM model_metrics WHERE r2 IS NOT NULL AND NOT isnan(r2) AND r2 <> '-infinity'::DOUBLE)
WHERE rk = 1"""

# Missing-value spellings of the CSV exports, matched exactly.
_NA = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', "
       "'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")

_EXPORT_COLUMNS = {
    "distance_export": ["time", "device_name", "dev_eui", "address", "location", "distance", "status", "f_cnt"],
    "air_export": ["time", "device_name", "dev_eui", "address", "location"]
    + [c for m in ("co2", "temperature", "humidity", "pressure") for c in (m, f"{m}_status", f"{m}_message")]
    + ["battery", "f_cnt"],
    "sound_export": ["time", "tenant_name", "address", "location", "laeq", "lai", "laimax", "status", "f_cnt"],
}


def _read_export(table: str) -> str:
    cols = ", ".join(f"CASE WHEN {c} IN ({_NA}) THEN NULL ELSE {c} END AS {c}" for c in _EXPORT_COLUMNS[table])
    return f"SELECT {cols} FROM {table}"


READ_DISTANCE_EXPORT = _read_export("distance_export")
READ_AIR_EXPORT = _read_export("air_export")
READ_SOUND_EXPORT = _read_export("sound_export")

EXPORT_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{t}' AS export, count(*) AS rows_read, count(*) FILTER (WHERE "
    + " AND ".join(f"({c} IS NULL OR {c} IN ({_NA}))" for c in cols)
    + ") AS blank_rows, count(*) - count(*) FILTER (WHERE "
    + " AND ".join(f"({c} IS NULL OR {c} IN ({_NA}))" for c in cols) + f") AS messages FROM {t}"
    for t, cols in _EXPORT_COLUMNS.items())

_READING_TABLES = (("EM310", "distance_readings", "device_name"), ("EM500", "air_readings", "device_name"),
                   ("WS302", "sound_readings", "tenant_name"))

DEVICE_SILENCE = "WITH heard AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS family, {d} AS device, time, lead(time) OVER (PARTITION BY {d} ORDER BY time) AS next "
    f"FROM {t} WHERE time IS NOT NULL" for f, t, d in _READING_TABLES) + """),
longest AS (
  SELECT family, device, time, epoch(next) - epoch(time) AS gap,
    row_number() OVER (PARTITION BY family, device ORDER BY epoch(next) - epoch(time) DESC NULLS LAST, time) AS place
  FROM heard)
SELECT h.family, h.device, count(*), min(h.time), max(h.time), max(l.gap)::DOUBLE, max(CASE WHEN l.gap IS NOT NULL THEN l.time END)
FROM heard h JOIN longest l ON l.family = h.family AND l.device IS NOT DISTINCT FROM h.device AND l.place = 1
GROUP BY h.family, h.device
"""

UNIQUE_READINGS = " UNION ALL ".join(
    f"SELECT '{f}', first_id, copies FROM (SELECT COLUMNS(* EXCLUDE (id, created_at)), min(id) AS first_id, count(*) AS copies "
    f"FROM {t} GROUP BY ALL)" for f, t, _ in _READING_TABLES)

FORECAST_ERRORS = "WITH " + _CLEAN_CTE + """,
actual AS (SELECT series, timestamp_num // 3600 AS hour, avg(label) AS actual FROM flagged WHERE inside GROUP BY ALL),
made AS (SELECT *, row_number() OVER (PARTITION BY run_id, series ORDER BY forecast_time) AS step FROM forecasts),
off AS (
  SELECT m.series, m.model, m.step, CASE WHEN isfinite(m.prediction) THEN m.prediction - a.actual END AS error
  FROM made m LEFT JOIN actual a ON a.series = m.series AND a.hour = epoch(m.forecast_time)::BIGINT // 3600)
SELECT series, model, step::INT, count(*), count(error), avg(abs(error)), sqrt(avg(error * error)), avg(error)
FROM off GROUP BY series, model, step
"""

DEVICE_BAND_ACCURACY = "WITH " + _FIT_CTE + """
SELECT series, device, count(*), count(*) FILTER (true_band = predicted_band), 100.0::DOUBLE * count(*) FILTER (true_band = predicted_band) / count(*)
FROM banded JOIN (SELECT series, id, device FROM prepared) USING (series, id) GROUP BY series, device"""

CURRENT_VALUES = "WITH " + _SERIES_CTE + """,
newest AS (SELECT *, row_number() OVER (PARTITION BY series, device ORDER BY timestamp_num DESC, id DESC) AS place FROM series)
SELECT n.series, n.device, n.id, r.time, n.label, r."Address", r."Location" FROM newest n JOIN (""" + " UNION ALL ".join(
    f"""SELECT '{s}' AS series, id, time, "Address", "Location" FROM {t}""" for s, _, t, _ in _SERIES_SOURCES) + """) r
ON r.series = n.series AND r.id = n.id WHERE n.place = 1"""

_STATUS_SOURCES = [(s if t == "air_readings" else f, t, d, f"{c}_status" if t == "air_readings" else "status")
                   for s, c, t, d in _SERIES_SOURCES for f, table, _ in _READING_TABLES if table == t]

STATUS_EPISODES = "WITH heard AS (" + " UNION ALL ".join(
    f"SELECT '{s}' AS source, {d} AS device, id, time, lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS status FROM {t} WHERE time IS NOT NULL"
    for s, t, d, c in dict.fromkeys(_STATUS_SOURCES)) + """),
ordered AS (
  SELECT *, status <> 'normal' AS bad, count(*) FILTER (status = 'normal') OVER (PARTITION BY source, device ORDER BY time, id) AS run,
    min(CASE WHEN status = 'normal' THEN time END) OVER (PARTITION BY source, device ORDER BY time, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
  FROM heard WHERE status NOT IN ('', 'null'))
SELECT source, device, arg_min(id, (time, id)), min(time), max(time), count(*), min(ended) FROM ordered WHERE bad GROUP BY source, device, run"""
