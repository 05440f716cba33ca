"""Reference SQL (DuckDB dialect) that states what the jobs return.

Each constant is a complete query over the input tables registered as views
under their table names.  Shared steps are written once as common table
expressions and joined into each query.  The SQL favours plain statement of
the rules over speed: windows run over whole recordings.  Tests run a job and
its SQL on the same tables and compare the rows.
"""

from __future__ import annotations

# A decimal number with optional sign, fraction and exponent.
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_EXPORT_NAME = r"^([^_]+)_([^_]+)_([^_]+)(?:_([1-9][0-9]*))?\.txt$"
_HMS = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
_MMSS = r"^([0-9]+):([0-5][0-9])$"
_BEAT_FILE = r"IBIs_from_(.+)_([^_]+)_BVP\.txt"
_CORRECTED_FILE = r"^IBI_artifactCorrected_ibi_(.+)_([^_]+)_([0-9]+)\.txt\.csv$"
_RESULT_FILE = r"^(.+)_([^_]+)_([0-9]+)_hrvResults\.txt$"


def _num(text: str) -> str:
    return f"CASE WHEN regexp_matches(trim({text}), '{_NUM}') THEN TRY_CAST(trim({text}) AS DOUBLE) END"


# ---------------------------------------------------------------- exports

EXPORT_LINES = f"""
ex_lines AS (
  SELECT file_path, line_no, any_value(line) AS line FROM raw_exports GROUP BY file_path, line_no
),
ex_text AS (
  SELECT file_path, line_no,
         rtrim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS text,
         starts_with(file_path, 'tsv/') AS tab
  FROM ex_lines
),
ex_split AS (
  SELECT file_path, line_no, text, tab,
         CASE WHEN strpos(text, CASE WHEN tab THEN chr(9) ELSE ',' END) > 0
              THEN substr(text, 1, strpos(text, CASE WHEN tab THEN chr(9) ELSE ',' END) - 1) ELSE text END AS t_txt,
         CASE WHEN strpos(text, CASE WHEN tab THEN chr(9) ELSE ',' END) > 0
              THEN substr(text, strpos(text, CASE WHEN tab THEN chr(9) ELSE ',' END) + 1) END AS v_txt
  FROM ex_text
),
ex_parsed AS (
  SELECT file_path, line_no, text,
         {_num("CASE WHEN tab THEN replace(t_txt, ',', '.') ELSE t_txt END")} AS time,
         {_num("CASE WHEN tab THEN replace(v_txt, ',', '.') ELSE v_txt END")} AS value
  FROM ex_split
),
ex_files AS (
  SELECT file_path,
         NULLIF(regexp_extract(file_path, '^([^/]*)/', 1), '') AS folder,
         NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_EXPORT_NAME}', 1), '') AS id,
         NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_EXPORT_NAME}', 2), '') AS session,
         NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_EXPORT_NAME}', 3), '') AS measurement,
         TRY_CAST(NULLIF(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '{_EXPORT_NAME}', 4), '') AS INTEGER) AS piece
  FROM (SELECT DISTINCT file_path FROM raw_exports)
)"""

SIGNALS = EXPORT_LINES + """,
sig_data AS (
  SELECT p.file_path, p.line_no, p.time, p.value, f.id, f.session, f.measurement, coalesce(f.piece, 0) AS p0
  FROM ex_parsed p JOIN ex_files f USING (file_path)
  WHERE p.line_no > 8 AND f.id IS NOT NULL
),
sig_files AS (
  SELECT file_path, id, session, measurement, p0, count(*) AS n,
         arg_max(time, line_no) FILTER (WHERE time IS NOT NULL) AS last_t
  FROM sig_data GROUP BY file_path, id, session, measurement, p0
),
sig_offsets AS (
  SELECT file_path,
         coalesce(sum(n) OVER (PARTITION BY id, session, measurement ORDER BY p0, file_path
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_idx,
         coalesce(sum(last_t) OVER (PARTITION BY id, session, measurement ORDER BY p0
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS shift
  FROM sig_files
),
signals AS (
  SELECT d.id, d.session, d.measurement,
         CAST(o.first_idx + row_number() OVER (PARTITION BY d.file_path ORDER BY d.line_no) - 1 AS BIGINT) AS idx,
         d.time + o.shift AS time, d.value
  FROM sig_data d JOIN sig_offsets o USING (file_path)
)"""

UNIFY_RECORDINGS = "WITH " + SIGNALS + """
SELECT id, session, measurement, idx, time, value FROM signals
"""

EXPORT_BAD_LINES = "WITH " + EXPORT_LINES + """
SELECT p.file_path, p.line_no, p.text AS line,
       CASE WHEN p.time IS NULL AND p.value IS NULL THEN 'unparsable'
            WHEN p.time IS NULL THEN 'no_time' ELSE 'no_value' END AS reason
FROM ex_parsed p JOIN ex_files f USING (file_path)
WHERE p.line_no > 8 AND f.id IS NOT NULL AND (p.time IS NULL OR p.value IS NULL)
"""

EXPORT_FILE_INVENTORY = "WITH " + EXPORT_LINES + """
SELECT p.file_path, any_value(f.folder) AS folder, any_value(f.id) AS id, any_value(f.session) AS session,
       any_value(f.measurement) AS measurement, any_value(f.piece) AS piece,
       count(*) AS n_lines,
       count(*) FILTER (WHERE p.line_no > 8) AS n_data,
       count(*) FILTER (WHERE p.line_no > 8 AND (p.time IS NULL OR p.value IS NULL)) AS n_bad,
       min(p.line_no) AS first_line, max(p.line_no) AS last_line,
       arg_max(p.time, p.line_no) FILTER (WHERE p.line_no > 8 AND p.time IS NOT NULL) AS last_time
FROM ex_parsed p JOIN ex_files f USING (file_path)
GROUP BY p.file_path
"""

RECORDING_QUALITY = "WITH " + SIGNALS + """,
steps AS (
  SELECT *, lag(value) OVER (PARTITION BY id, session, measurement ORDER BY idx) AS pv,
         time - last_value(time IGNORE NULLS) OVER (PARTITION BY id, session, measurement ORDER BY idx
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS step
  FROM signals
),
runs AS (
  SELECT *, sum(CASE WHEN value IS NULL OR pv IS NULL OR value <> pv THEN 1 ELSE 0 END)
              OVER (PARTITION BY id, session, measurement ORDER BY idx
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM steps
),
longest AS (
  SELECT id, session, measurement, max(len) AS longest_flat_run
  FROM (SELECT id, session, measurement, run, count(*) AS len FROM runs WHERE value IS NOT NULL
        GROUP BY id, session, measurement, run)
  GROUP BY id, session, measurement
)
SELECT r.id, r.session, r.measurement, count(*) AS n_samples,
       count(*) FILTER (WHERE r.time IS NULL) AS n_missing_time,
       count(*) FILTER (WHERE r.value IS NULL) AS n_missing_value,
       count(*) FILTER (WHERE r.step <= 0) AS n_repeated_times,
       count(*) FILTER (WHERE r.step > 1.5 / 256.0) AS n_time_gaps,
       coalesce(any_value(l.longest_flat_run), 0) AS longest_flat_run,
       max(r.time) AS last_time
FROM runs r LEFT JOIN longest l USING (id, session, measurement)
GROUP BY r.id, r.session, r.measurement
"""

# ---------------------------------------------------------------- markers

CLEAN_MARKERS_CTE = f"""
cl_parsed AS (
  SELECT id,
         CASE WHEN regexp_matches(biograph_length, '{_MMSS}')
              THEN CAST(regexp_extract(biograph_length, '{_MMSS}', 1) AS DOUBLE) * 60
                   + CAST(regexp_extract(biograph_length, '{_MMSS}', 2) AS DOUBLE) END AS biograph_s,
         CASE WHEN regexp_matches(sound_file_length, '{_MMSS}')
              THEN CAST(regexp_extract(sound_file_length, '{_MMSS}', 1) AS DOUBLE) * 60
                   + CAST(regexp_extract(sound_file_length, '{_MMSS}', 2) AS DOUBLE) END AS sound_s
  FROM clock_lengths
),
cl_usable AS (
  SELECT DISTINCT id, biograph_s, sound_s, biograph_s / sound_s AS factor
  FROM cl_parsed WHERE id IS NOT NULL AND biograph_s IS NOT NULL AND sound_s > 0
),
cl_factor AS (SELECT id, min(factor) AS factor FROM cl_usable GROUP BY id),
ms_parsed AS (
  SELECT sheet, row_idx, id, upper(session) AS session, marker,
         CASE WHEN regexp_matches(time, '{_HMS}')
              THEN CAST(regexp_extract(time, '{_HMS}', 1) AS DOUBLE) * 3600
                   + CAST(regexp_extract(time, '{_HMS}', 2) AS DOUBLE) * 60
                   + CAST(regexp_extract(time, '{_HMS}', 3) AS DOUBLE) END AS t
  FROM marker_sheets WHERE id IS NOT NULL
),
ms_numbered AS (
  SELECT m.*, CASE WHEN m.sheet = 'puzzle' THEN coalesce(c.factor, 1.0) ELSE 1.0 END AS f,
         row_number() OVER (PARTITION BY m.id, m.session
                            ORDER BY CASE m.sheet WHEN 'aap' THEN 0 WHEN 'puzzle' THEN 1 ELSE 2 END,
                                     CASE WHEN m.sheet = 'aap' THEN coalesce(m.t, 1e18) ELSE 0 END,
                                     m.row_idx) AS ordinal
  FROM ms_parsed m LEFT JOIN cl_factor c USING (id)
),
clean_markers AS (
  SELECT id, session, CAST(round_even(t * f, 0) AS INTEGER) AS time,
         regexp_replace(marker, '^\\s+|\\s+$', '', 'g') AS marker_name, CAST(ordinal AS INTEGER) AS marker
  FROM ms_numbered WHERE marker IS NOT NULL
),
resolved_markers AS (
  SELECT id, session, time, max(marker) AS marker, arg_max(marker_name, marker) AS marker_name
  FROM clean_markers WHERE time IS NOT NULL GROUP BY id, session, time
)"""

CLEAN_MARKERS = "WITH " + CLEAN_MARKERS_CTE + """
SELECT id, session, time, marker_name, marker FROM clean_markers
"""

PUZZLE_CLOCK_FACTORS = "WITH " + CLEAN_MARKERS_CTE + """
SELECT id, biograph_s, sound_s, factor FROM cl_usable
"""

# ------------------------------------------------------------------ beats

BEATS_CTE = CLEAN_MARKERS_CTE + f""",
bi_lines AS (
  SELECT file_name, line_no, any_value(ibi) AS ibi FROM beat_intervals GROUP BY file_name, line_no
),
bi_keyed AS (
  SELECT *, NULLIF(regexp_extract(file_name, '{_BEAT_FILE}', 1), '') AS id,
            NULLIF(regexp_extract(file_name, '{_BEAT_FILE}', 2), '') AS session
  FROM bi_lines
),
bi_running AS (
  SELECT id, session, ibi,
         row_number() OVER w - 1 AS idx,
         sum(ibi) OVER w AS s,
         sum(CASE WHEN ibi IS NULL THEN 1 ELSE 0 END) OVER w AS nn
  FROM bi_keyed WHERE id IS NOT NULL AND session IS NOT NULL
  WINDOW w AS (PARTITION BY id, session ORDER BY line_no, file_name ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
beats AS (
  SELECT id, session, CAST(idx AS BIGINT) AS idx, ibi,
         CASE WHEN nn = 0 THEN CAST(round_even(s / 1000.0, 0) AS BIGINT) END AS time
  FROM bi_running
),
exact_labelled AS (
  SELECT b.*, r.marker AS m, r.marker_name AS mn
  FROM beats b LEFT JOIN resolved_markers r ON b.id = r.id AND b.session = r.session AND b.time = r.time
),
exact_filled AS (
  SELECT *, last_value(m IGNORE NULLS) OVER w AS fm, last_value(mn IGNORE NULLS) OVER w AS fmn
  FROM exact_labelled
  WINDOW w AS (PARTITION BY id, session ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
exact_segments AS (
  SELECT id, session, fm AS marker, regexp_replace(fmn, ' start', '') AS marker_name, idx, ibi, time
  FROM exact_filled WHERE fm IS NOT NULL AND contains(fmn, 'start')
),
asof_labelled AS (
  SELECT b.*, r.marker AS fm, r.marker_name AS fmn
  FROM (SELECT * FROM beats WHERE time IS NOT NULL) b
  ASOF LEFT JOIN resolved_markers r ON b.id = r.id AND b.session = r.session AND b.time >= r.time
),
asof_segments AS (
  SELECT id, session, fm AS marker, regexp_replace(fmn, ' start', '') AS marker_name, idx, ibi, time
  FROM asof_labelled WHERE fm IS NOT NULL AND contains(fmn, 'start')
)"""

SEGMENT_BEATS = "WITH " + BEATS_CTE + """
SELECT id, session, marker, marker_name, idx, ibi, time FROM exact_segments
"""

SEGMENT_BEATS_ASOF = "WITH " + BEATS_CTE + """
SELECT id, session, marker, marker_name, idx, ibi, time FROM asof_segments
"""

UNMATCHED_MARKERS = "WITH " + BEATS_CTE + """
SELECT m.id, m.session, m.marker, m.marker_name, m.time FROM clean_markers m
WHERE EXISTS (SELECT 1 FROM beats b WHERE b.id = m.id AND b.session = m.session)
  AND NOT EXISTS (SELECT 1 FROM beats b WHERE b.id = m.id AND b.session = m.session AND b.time = m.time)
"""

EVENT_HRV_FROM_BEATS = "WITH " + BEATS_CTE + """,
big AS (SELECT id, session, marker FROM asof_segments GROUP BY id, session, marker HAVING count(*) >= 30),
d AS (
  SELECT s.*, s.ibi - lag(s.ibi) OVER (PARTITION BY s.id, s.session, s.marker ORDER BY s.idx) AS diff
  FROM asof_segments s JOIN big USING (id, session, marker)
),
m AS (
  SELECT id, session, marker, any_value(marker_name) AS marker_name,
         sqrt(avg(diff * diff)) AS rmssd, 60000.0 / avg(ibi) AS meanhr
  FROM d GROUP BY id, session, marker
),
st AS (SELECT avg(rmssd) AS mu, stddev_samp(rmssd) AS sd FROM m)
SELECT m.id, m.session, m.marker, m.marker_name, m.rmssd, m.meanhr
FROM m, st WHERE st.sd > 0 AND abs((m.rmssd - st.mu) / st.sd) < 3
"""

BEAT_FILE_INVENTORY = f"""
WITH b AS (
  SELECT file_name, line_no, any_value(ibi) AS ibi FROM beat_intervals GROUP BY file_name, line_no
),
med AS (SELECT file_name, quantile_cont(ibi, 0.5) AS med FROM b WHERE ibi IS NOT NULL GROUP BY file_name)
SELECT b.file_name,
       NULLIF(regexp_extract(b.file_name, '{_BEAT_FILE}', 1), '') AS id,
       NULLIF(regexp_extract(b.file_name, '{_BEAT_FILE}', 2), '') AS session,
       count(*) AS n_beats,
       count(*) FILTER (WHERE b.ibi IS NULL) AS n_null,
       count(*) FILTER (WHERE b.ibi IS NOT NULL AND (b.ibi < med.med / 2 OR b.ibi > med.med * 2)) AS n_extreme,
       sum(b.ibi) / 1000.0 AS duration_s,
       max(b.line_no) AS last_line
FROM b LEFT JOIN med USING (file_name)
GROUP BY b.file_name
"""

# -------------------------------------------------------- corrected beats

CORRECTED_CTE = CLEAN_MARKERS_CTE + f""",
cb_lines AS (
  SELECT file_name, line_no, any_value(ibi) AS ibi FROM corrected_beats GROUP BY file_name, line_no
),
cb_keyed AS (
  SELECT file_name, line_no, ibi,
         NULLIF(regexp_extract(file_name, '{_CORRECTED_FILE}', 1), '') AS id,
         NULLIF(regexp_extract(file_name, '{_CORRECTED_FILE}', 2), '') AS session,
         TRY_CAST(NULLIF(regexp_extract(file_name, '{_CORRECTED_FILE}', 3), '') AS INTEGER) AS marker
  FROM cb_lines
),
cb_valid AS (SELECT * FROM cb_keyed WHERE id IS NOT NULL AND session IS NOT NULL AND marker IS NOT NULL),
cb_big AS (SELECT id, session, marker FROM cb_valid GROUP BY id, session, marker HAVING count(*) >= 30),
filtered AS (
  SELECT v.id, v.session, v.marker,
         CAST(row_number() OVER (PARTITION BY v.id, v.session, v.marker ORDER BY v.line_no, v.file_name) - 1 AS BIGINT) AS idx,
         v.ibi
  FROM cb_valid v JOIN cb_big USING (id, session, marker)
),
seg_metrics AS (
  SELECT id, session, marker, count(*) AS n_beats,
         sqrt(avg(diff * diff)) AS rmssd, 60000.0 / avg(ibi) AS meanhr,
         stddev_samp(ibi) AS sdnn, sum(ibi) / 1000.0 AS recordingtime_s
  FROM (SELECT *, ibi - lag(ibi) OVER (PARTITION BY id, session, marker ORDER BY idx) AS diff FROM filtered)
  GROUP BY id, session, marker
),
labelled_metrics AS (
  SELECT s.id, s.session, s.marker, s.rmssd, s.meanhr, regexp_replace(c.marker_name, ' start', '') AS marker_name
  FROM seg_metrics s LEFT JOIN clean_markers c USING (id, session, marker)
),
summary_stats AS (SELECT avg(rmssd) AS mu, stddev_samp(rmssd) AS sd FROM labelled_metrics),
hrv_summary AS (
  SELECT l.* FROM labelled_metrics l, summary_stats st
  WHERE st.sd > 0 AND abs((l.rmssd - st.mu) / st.sd) < 3
),
second_stats AS (SELECT avg(rmssd) AS mu, stddev_samp(rmssd) AS sd FROM hrv_summary),
second_pass AS (
  SELECT h.* FROM hrv_summary h, second_stats st WHERE st.sd > 0 AND (h.rmssd - st.mu) / st.sd < 3
)"""

FILTERED_SEGMENTS = "WITH " + CORRECTED_CTE + """
SELECT id, session, marker, idx, ibi FROM filtered
"""

CORRECTED_SEGMENT_SIZES = "WITH " + CORRECTED_CTE + """
SELECT id, session, marker, count(*) AS n_beats, count(*) FILTER (WHERE ibi IS NULL) AS n_null, count(*) >= 30 AS kept
FROM cb_valid GROUP BY file_name, id, session, marker
"""

HRV_TIME_DOMAIN = "WITH " + CORRECTED_CTE + """
SELECT id, session, marker, n_beats, rmssd, meanhr, sdnn, recordingtime_s FROM seg_metrics
"""

HRV_SUMMARY = "WITH " + CORRECTED_CTE + """
SELECT id, session, marker, rmssd, meanhr, marker_name FROM hrv_summary
"""

HRV_SEGMENT_COUNTS = "WITH " + CORRECTED_CTE + """
SELECT session, marker_name, count(*) AS n FROM second_pass GROUP BY session, marker_name
"""

HRV_EVENT_MEAN_SE = "WITH " + CORRECTED_CTE + """,
long AS (
  SELECT 'rmssd' AS metric, session, marker_name, rmssd AS v FROM second_pass
  UNION ALL SELECT 'meanhr', session, marker_name, meanhr FROM second_pass
),
g AS (
  SELECT metric, session, marker_name, count(*) AS n,
         CASE WHEN count(v) = count(*) THEN avg(v) END AS mean,
         CASE WHEN count(v) = count(*) AND count(*) > 1 THEN stddev_samp(v) / sqrt(count(*)) END AS se
  FROM long GROUP BY metric, session, marker_name
)
SELECT * FROM g WHERE marker_name IS NOT NULL AND mean IS NOT NULL AND se IS NOT NULL
"""

# ------------------------------------------------------- external results

RESULTS_CTE = CLEAN_MARKERS_CTE + f""",
res_long AS (
  SELECT NULLIF(regexp_extract(file_name, '{_RESULT_FILE}', 1), '') AS id,
         NULLIF(regexp_extract(file_name, '{_RESULT_FILE}', 2), '') AS session,
         TRY_CAST(NULLIF(regexp_extract(file_name, '{_RESULT_FILE}', 3), '') AS INTEGER) AS marker,
         line_no,
         regexp_replace(regexp_replace(regexp_replace(lower(split_part(line, chr(9), 1)), '%', 'percent', 'g'),
                                       '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS variable,
         {_num("CASE WHEN strpos(line, chr(9)) > 0 THEN split_part(line, chr(9), 2) END")} AS value
  FROM hrv_results
),
res_valid AS (SELECT * FROM res_long WHERE id IS NOT NULL AND session IS NOT NULL AND marker IS NOT NULL),
res_wide AS (
  SELECT id, session, marker,
         max(value) FILTER (WHERE variable = 'rmssd') AS rmssd,
         max(value) FILTER (WHERE variable = 'meanhr') AS meanhr,
         max(value) FILTER (WHERE variable = 'sdnn') AS sdnn,
         max(value) FILTER (WHERE variable = 'hf_abs') AS hf_abs,
         max(value) FILTER (WHERE variable = 'lf_abs') AS lf_abs,
         max(value) FILTER (WHERE variable = 'hf_percent') AS hf_percent,
         max(value) FILTER (WHERE variable = 'lf_percent') AS lf_percent,
         max(value) FILTER (WHERE variable = 'recordingtime_s') AS recordingtime_s,
         max(value) FILTER (WHERE variable = 'pnn50_percent') AS pnn50_percent
  FROM res_valid GROUP BY id, session, marker
),
res_labelled AS (
  SELECT w.*, regexp_replace(c.marker_name, ' start', '') AS marker_name
  FROM res_wide w LEFT JOIN clean_markers c USING (id, session, marker)
),
res_stats AS (SELECT avg(rmssd) AS mu, stddev_samp(rmssd) AS sd FROM res_labelled),
imported AS (
  SELECT r.* FROM res_labelled r, res_stats st WHERE st.sd > 0 AND abs((r.rmssd - st.mu) / st.sd) < 3
)"""

HRV_RESULTS_LONG = "WITH " + RESULTS_CTE + """
SELECT id, session, marker, line_no, variable, value FROM res_valid
"""

IMPORT_HRV_RESULTS = "WITH " + RESULTS_CTE + """
SELECT id, session, marker, marker_name, rmssd, meanhr, sdnn, hf_abs, lf_abs, hf_percent, lf_percent,
       recordingtime_s, pnn50_percent
FROM imported
"""

HRV_METRIC_CORRELATIONS = "WITH " + RESULTS_CTE + """,
pairs AS (
  SELECT * FROM (VALUES
    (1, 'rmssd', 'hf_abs'), (2, 'rmssd', 'lf_abs'), (3, 'rmssd', 'hf_percent'), (4, 'rmssd', 'meanhr'),
    (5, 'rmssd', 'sdnn'), (6, 'rmssd', 'recordingtime_s'), (7, 'hf_abs', 'lf_abs'), (8, 'hf_abs', 'hf_percent'),
    (9, 'hf_abs', 'meanhr'), (10, 'hf_abs', 'sdnn'), (11, 'hf_abs', 'recordingtime_s'), (12, 'lf_abs', 'hf_percent'),
    (13, 'lf_abs', 'meanhr'), (14, 'lf_abs', 'sdnn'), (15, 'lf_abs', 'recordingtime_s'), (16, 'hf_percent', 'meanhr'),
    (17, 'hf_percent', 'sdnn'), (18, 'hf_percent', 'recordingtime_s'), (19, 'meanhr', 'sdnn'),
    (20, 'meanhr', 'recordingtime_s'), (21, 'sdnn', 'recordingtime_s')) t(k, var1, var2)
),
long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, rmssd, hf_abs, lf_abs, hf_percent, meanhr, sdnn, recordingtime_s
           FROM imported)
  ON rmssd, hf_abs, lf_abs, hf_percent, meanhr, sdnn, recordingtime_s INTO NAME variable VALUE v
),
joined AS (
  SELECT p.var1, p.var2, a.v AS y, b.v AS x
  FROM pairs p JOIN long a ON a.variable = p.var1 JOIN long b ON b.variable = p.var2 AND b.rid = a.rid
)
SELECT p.var1, p.var2, coalesce(g.n, 0) AS n,
       CASE WHEN g.n >= 2 AND g.sxx > 0 AND g.syy > 0 THEN g.sxy / sqrt(g.sxx * g.syy) END AS r
FROM pairs p LEFT JOIN (
  SELECT var1, var2, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM joined GROUP BY var1, var2
) g USING (var1, var2)
"""

# ------------------------------------------------------------ participants

PARTICIPANTS_CLEAN = """
WITH p AS (SELECT DISTINCT * FROM participants WHERE regexp_replace(KOD, '\\s', '', 'g') <> ''),
k AS (SELECT *, regexp_replace(KOD, '^\\s+|\\s+$', '', 'g') AS code FROM p)
SELECT CASE WHEN length(code) < 3 THEN lpad(code, 3, '0') ELSE code END || 'S' AS id,
       CASE WHEN sex_0_1 = 0 THEN 'female' WHEN sex_0_1 IS NOT NULL THEN 'male' END AS sex,
       eletkor AS age, TotTrauma_all_GY AS trauma_sum,
       minRT, meanRT, Alert, Ori, Exec, Incong_acc, FAC1_6, FAC2_6, FAC3_6
FROM k
"""

# ---------------------------------------------------------- skin conductance

SCR_CTE = SIGNALS + "," + CLEAN_MARKERS_CTE + """,
scr32 AS (
  SELECT id, session, idx // 8 AS idx, (idx // 8) / 32.0 AS time, avg(value) AS value
  FROM signals WHERE measurement = 'SCR' GROUP BY id, session, idx // 8
),
scr_marked AS (
  SELECT s.*, r.marker AS m, r.marker_name AS mn
  FROM scr32 s LEFT JOIN resolved_markers r
    ON s.id = r.id AND s.session = r.session AND s.idx = CAST(r.time AS BIGINT) * 32
),
scr_filled AS (
  SELECT *, last_value(m IGNORE NULLS) OVER w AS fm, last_value(mn IGNORE NULLS) OVER w AS fmn
  FROM scr_marked
  WINDOW w AS (PARTITION BY id, session ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
scr_labelled AS (
  SELECT id, session, idx, time, value, fm AS marker, regexp_replace(fmn, ' start', '') AS marker_name
  FROM scr_filled WHERE fm IS NOT NULL AND NOT contains(fmn, ' end')
),
scr_seg AS (
  SELECT id, session, marker_name, marker,
         avg(CASE WHEN d < 0 THEN 0 ELSE d END) AS pos_change
  FROM (SELECT *, value - lag(value) OVER (PARTITION BY id, session, marker ORDER BY idx) AS d FROM scr_labelled)
  GROUP BY id, session, marker_name, marker
),
scr_events AS (
  SELECT id, session, marker_name, avg(pos_change) AS scr_increase, min(marker) AS first_marker
  FROM scr_seg GROUP BY id, session, marker_name
),
scr_id_stats AS (SELECT id, avg(scr_increase) AS mu, stddev_samp(scr_increase) AS sd FROM scr_events GROUP BY id),
scr_reactivity AS (
  SELECT e.id, e.session, e.marker_name, e.scr_increase,
         e.scr_increase - last_value(CASE WHEN e.marker_name = 'Baseline' THEN e.scr_increase END IGNORE NULLS)
             OVER (PARTITION BY e.id, e.session ORDER BY e.first_marker
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS scr_reactivity,
         CASE WHEN st.sd > 0 THEN (e.scr_increase - st.mu) / st.sd END AS scr_increase_std,
         CAST(row_number() OVER (PARTITION BY e.id, e.session ORDER BY e.scr_increase DESC NULLS LAST, e.first_marker)
              AS INTEGER) AS order_scr_increase
  FROM scr_events e JOIN scr_id_stats st USING (id)
),
scr_largest AS (
  SELECT id, session, marker_name AS largest_scr_increase FROM scr_reactivity WHERE order_scr_increase = 1
),
scr_cat_events AS (
  SELECT *, CASE
      WHEN marker_name IN ('Picture three', 'Picture five', 'Picture six') THEN 'aap_dyadic'
      WHEN marker_name IN ('Picture two', 'Picture four', 'Picture seven', 'Picture eight') THEN 'aap_single'
      WHEN session = 'AAP' AND marker_name = 'Baseline' THEN 'aap_baseline'
      WHEN contains(marker_name, 'Puzzle') THEN 'puzzle_task'
      WHEN session = 'PUZZLE' AND marker_name = 'Baseline' THEN 'puzzle_baseline' END AS aggregated_marker
  FROM scr_events
),
scr_cat AS (
  SELECT id, session, aggregated_marker, avg(scr_increase) AS scr_increase
  FROM scr_cat_events WHERE aggregated_marker IS NOT NULL GROUP BY id, session, aggregated_marker
),
scr_cat_stats AS (
  SELECT id, session, avg(scr_increase) AS mu, stddev_samp(scr_increase) AS sd FROM scr_cat GROUP BY id, session
),
scr_by_category AS (
  SELECT c.id, c.session, c.aggregated_marker, c.scr_increase,
         c.scr_increase - last_value(CASE WHEN contains(c.aggregated_marker, 'baseline') THEN c.scr_increase END IGNORE NULLS)
             OVER (PARTITION BY c.id, c.session ORDER BY c.aggregated_marker
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS scr_reactivity,
         CASE WHEN st.sd > 0 THEN (c.scr_increase - st.mu) / st.sd END AS scr_increase_std
  FROM scr_cat c JOIN scr_cat_stats st USING (id, session)
)"""

SCR_DOWNSAMPLED = "WITH " + SCR_CTE + """
SELECT id, session, idx, time, value FROM scr32
"""

SCR_LABELLED_SAMPLES = "WITH " + SCR_CTE + """
SELECT id, session, idx, time, value, marker, marker_name FROM scr_labelled
"""

SCR_BY_EVENT = "WITH " + SCR_CTE + """
SELECT id, session, marker_name, scr_increase FROM scr_events
"""

SCR_REACTIVITY = "WITH " + SCR_CTE + """
SELECT id, session, marker_name, scr_increase, scr_reactivity, scr_increase_std, order_scr_increase
FROM scr_reactivity
"""

SCR_LARGEST = "WITH " + SCR_CTE + """
SELECT id, session, largest_scr_increase FROM scr_largest
"""

SCR_LARGEST_COUNTS = "WITH " + SCR_CTE + """
SELECT right(id, 1) AS role, session, largest_scr_increase, count(*) AS n
FROM scr_largest GROUP BY right(id, 1), session, largest_scr_increase
"""

SCR_EVENT_MEAN_SE = "WITH " + SCR_CTE + """
SELECT session, right(id, 1) AS role, marker_name, count(*) AS n,
       CASE WHEN count(scr_increase) = count(*) THEN avg(scr_increase) END AS mean_increase,
       CASE WHEN count(scr_increase) = count(*) AND count(*) > 1
            THEN stddev_samp(scr_increase) / sqrt(count(*)) END AS se
FROM scr_events GROUP BY session, right(id, 1), marker_name
"""

SCR_BY_CATEGORY = "WITH " + SCR_CTE + """
SELECT id, session, aggregated_marker, scr_increase, scr_reactivity, scr_increase_std FROM scr_by_category
"""

SCR_CATEGORY_MEAN_SE = "WITH " + SCR_CTE + """
SELECT session, aggregated_marker, count(*) AS n,
       CASE WHEN count(scr_increase_std) = count(*) THEN avg(scr_increase_std) END AS mean_increase,
       CASE WHEN count(scr_increase_std) = count(*) AND count(*) > 1
            THEN stddev_samp(scr_increase_std) / sqrt(count(*)) END AS se
FROM scr_by_category GROUP BY session, aggregated_marker
"""

# ------------------------------------------------------------------ pulse

PULSE_DRIFT_TREND = "WITH " + SIGNALS + """
SELECT id, session, idx, time, value,
       avg(value) OVER w AS trend,
       value - avg(value) OVER w AS corrected
FROM signals WHERE measurement = 'BVP'
WINDOW w AS (PARTITION BY id, session ORDER BY idx ROWS BETWEEN 127 PRECEDING AND 128 FOLLOWING)
"""

CONDITION_PULSE = "WITH " + SIGNALS + """,
trend AS (
  SELECT id, session, idx, value - avg(value) OVER w AS corrected
  FROM signals WHERE measurement = 'BVP'
  WINDOW w AS (PARTITION BY id, session ORDER BY idx ROWS BETWEEN 127 PRECEDING AND 128 FOLLOWING)
)
SELECT id, session, idx // 2 AS idx, (idx // 2) / 128.0 AS time, avg(corrected) AS value
FROM trend GROUP BY id, session, idx // 2
"""

# --------------------------------------------------------------- analysis

ANALYSIS_CTE = CORRECTED_CTE + """,
pc_rows AS (SELECT DISTINCT * FROM participants WHERE regexp_replace(KOD, '\\s', '', 'g') <> ''),
pc_codes AS (SELECT *, regexp_replace(KOD, '^\\s+|\\s+$', '', 'g') AS code FROM pc_rows),
covariates AS (
  SELECT CASE WHEN length(code) < 3 THEN lpad(code, 3, '0') ELSE code END || 'S' AS id,
         CASE WHEN sex_0_1 = 0 THEN 'female' WHEN sex_0_1 IS NOT NULL THEN 'male' END AS sex,
         eletkor AS age, TotTrauma_all_GY AS trauma_sum,
         minRT, meanRT, Alert, Ori, Exec, Incong_acc, FAC1_6, FAC2_6, FAC3_6
  FROM pc_codes
),
hrv_cells AS (
  SELECT id, 'rmssd' AS measure, session AS task, marker AS trial, rmssd AS value FROM second_pass WHERE rmssd IS NOT NULL
  UNION ALL
  SELECT id, 'meanhr', session, marker, meanhr FROM second_pass WHERE meanhr IS NOT NULL
),
analysis_long AS (
  SELECT c.id, c.sex, c.age, c.trauma_sum, c.minRT, c.meanRT, c.Alert, c.Ori, c.Exec, c.Incong_acc,
         c.FAC1_6, c.FAC2_6, c.FAC3_6, h.measure, h.task, h.trial, h.value
  FROM covariates c JOIN hrv_cells h USING (id)
),
analysis_tidy AS (
  SELECT c.*, s.session AS task, s.marker AS trial, s.rmssd, s.meanhr
  FROM covariates c JOIN second_pass s USING (id)
  WHERE s.rmssd IS NOT NULL OR s.meanhr IS NOT NULL
),
analysis_baseline AS (SELECT * FROM analysis_tidy WHERE task = 'AAP' AND trial = 1)"""

ANALYSIS_LONG = "WITH " + ANALYSIS_CTE + """
SELECT * FROM analysis_long
"""

ANALYSIS_TIDY = "WITH " + ANALYSIS_CTE + """
SELECT * FROM analysis_tidy
"""

ANALYSIS_BASELINE = "WITH " + ANALYSIS_CTE + """
SELECT * FROM analysis_baseline
"""

PARTICIPANT_TASK_MEANS = "WITH " + ANALYSIS_CTE + """
SELECT id, task, trauma_sum, age, sex,
       CASE WHEN count(rmssd) = count(*) THEN avg(rmssd) END AS avg_rmssd,
       CASE WHEN count(meanhr) = count(*) THEN avg(meanhr) END AS avg_hr
FROM analysis_tidy WHERE trauma_sum IS NOT NULL
GROUP BY id, task, trauma_sum, age, sex
"""

TASK_TRIAL_MEAN_SE = "WITH " + ANALYSIS_CTE + """
SELECT measure, task, trial, count(*) AS n,
       CASE WHEN count(value) = count(*) THEN avg(value) END AS avg_metric,
       CASE WHEN count(value) = count(*) AND count(*) > 1 THEN stddev_samp(value) / sqrt(count(*)) END AS se_metric
FROM analysis_long GROUP BY measure, task, trial
"""

BASELINE_CORRELATION_MATRIX = "WITH " + ANALYSIS_CTE + """,
pairs AS (SELECT * FROM (VALUES BASE_PAIRS) t(k, var1, var2)),
long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, trauma_sum, minRT, meanRT, Alert, Ori, Exec, Incong_acc, rmssd, meanhr
           FROM analysis_baseline)
  ON trauma_sum, minRT, meanRT, Alert, Ori, Exec, Incong_acc, rmssd, meanhr INTO NAME variable VALUE v
),
joined AS (
  SELECT p.var1, p.var2, a.v AS y, b.v AS x
  FROM pairs p JOIN long a ON a.variable = p.var1 JOIN long b ON b.variable = p.var2 AND b.rid = a.rid
)
SELECT p.var1, p.var2, coalesce(g.n, 0) AS n,
       CASE WHEN g.n >= 2 AND g.sxx > 0 AND g.syy > 0 THEN g.sxy / sqrt(g.sxx * g.syy) END AS r
FROM pairs p LEFT JOIN (
  SELECT var1, var2, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM joined GROUP BY var1, var2
) g USING (var1, var2)
""".replace("BASE_PAIRS", "(1, 'trauma_sum', 'minRT'), (2, 'trauma_sum', 'meanRT'), (3, 'trauma_sum', 'Alert'), (4, 'trauma_sum', 'Ori'), (5, 'trauma_sum', 'Exec'), (6, 'trauma_sum', 'Incong_acc'), (7, 'trauma_sum', 'rmssd'), (8, 'trauma_sum', 'meanhr'), (9, 'minRT', 'meanRT'), (10, 'minRT', 'Alert'), (11, 'minRT', 'Ori'), (12, 'minRT', 'Exec'), (13, 'minRT', 'Incong_acc'), (14, 'minRT', 'rmssd'), (15, 'minRT', 'meanhr'), (16, 'meanRT', 'Alert'), (17, 'meanRT', 'Ori'), (18, 'meanRT', 'Exec'), (19, 'meanRT', 'Incong_acc'), (20, 'meanRT', 'rmssd'), (21, 'meanRT', 'meanhr'), (22, 'Alert', 'Ori'), (23, 'Alert', 'Exec'), (24, 'Alert', 'Incong_acc'), (25, 'Alert', 'rmssd'), (26, 'Alert', 'meanhr'), (27, 'Ori', 'Exec'), (28, 'Ori', 'Incong_acc'), (29, 'Ori', 'rmssd'), (30, 'Ori', 'meanhr'), (31, 'Exec', 'Incong_acc'), (32, 'Exec', 'rmssd'), (33, 'Exec', 'meanhr'), (34, 'Incong_acc', 'rmssd'), (35, 'Incong_acc', 'meanhr'), (36, 'rmssd', 'meanhr')")


def _histogram_sql(values: str, bins: int, keyed: bool) -> str:
    key = "metric, " if keyed else ""
    key_join = "USING (metric)" if keyed else "ON TRUE"
    return f"""
hist_values AS ({values}),
hist_stats AS (SELECT {key}min(v) AS lo, max(v) AS hi FROM hist_values WHERE v IS NOT NULL {"GROUP BY metric" if keyed else ""}),
hist_binned AS (
  SELECT {"h.metric, " if keyed else ""}
         CASE WHEN s.hi = s.lo THEN 1
              ELSE least(CAST(floor((h.v - s.lo) / ((s.hi - s.lo) / {bins})) AS INTEGER) + 1, {bins}) END AS bin
  FROM hist_values h JOIN hist_stats s {key_join} WHERE h.v IS NOT NULL
),
hist_counts AS (SELECT {key}bin, count(*) AS n FROM hist_binned GROUP BY {key}bin),
hist_grid AS (
  SELECT {"s.metric, " if keyed else ""}CAST(b.bin AS INTEGER) AS bin,
         CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (b.bin - 1) * ((s.hi - s.lo) / {bins}) END AS lo,
         CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + b.bin * ((s.hi - s.lo) / {bins}) END AS hi
  FROM hist_stats s, range(1, {bins + 1}) b(bin)
)
SELECT {"g.metric, " if keyed else ""}g.bin, g.lo, g.hi, coalesce(c.n, 0) AS n
FROM hist_grid g LEFT JOIN hist_counts c ON {"g.metric = c.metric AND " if keyed else ""}g.bin = c.bin
"""


_REPORT_LONG = " UNION ALL ".join(
    f"SELECT '{m}' AS metric, {m} AS v FROM upper_pass" for m in ['rmssd', 'hf_abs', 'lf_abs', 'hf_percent', 'meanhr', 'sdnn', 'recordingtime_s']
)

HRV_METRIC_HISTOGRAMS = "WITH " + RESULTS_CTE + """,
imported_stats AS (SELECT avg(rmssd) AS mu, stddev_samp(rmssd) AS sd FROM imported),
upper_pass AS (SELECT i.* FROM imported i, imported_stats st WHERE st.sd > 0 AND (i.rmssd - st.mu) / st.sd < 3),
""" + _histogram_sql(_REPORT_LONG, 30, True)

LOG_HF_HISTOGRAM = "WITH " + RESULTS_CTE + """,
""" + _histogram_sql("SELECT ln(hf_abs) AS v FROM imported WHERE hf_abs > 0", 60, False)

HRV_METRIC_BOX_STATS = "WITH " + RESULTS_CTE + """,
long AS (
  SELECT 'rmssd' AS metric, rmssd AS v FROM imported UNION ALL
  SELECT 'hf_abs', hf_abs FROM imported UNION ALL
  SELECT 'hf_percent', hf_percent FROM imported
),
q AS (
  SELECT metric, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM long WHERE v IS NOT NULL GROUP BY metric
)
SELECT q.metric, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(l.v) FILTER (WHERE l.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(l.v) FILTER (WHERE l.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE l.v < q.q1 - 1.5 * (q.q3 - q.q1) OR l.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN long l ON l.metric = q.metric AND l.v IS NOT NULL
GROUP BY q.metric, q.n, q.q1, q.median, q.q3
"""

IBI_ARTIFACT_FLAGS = "WITH " + BEATS_CTE + """,
diffs AS (
  SELECT *, abs(ibi - lag(ibi) OVER (PARTITION BY id, session, marker ORDER BY idx)) AS diff FROM exact_segments
),
crit AS (
  SELECT id, session, marker,
         ((3.32 * (quantile_cont(diff, 0.75) - quantile_cont(diff, 0.25)) / 2
           + (any_value(med) - 2.9 * (quantile_cont(diff, 0.75) - quantile_cont(diff, 0.25)) / 2) / 3) / 2) AS criterion
  FROM diffs JOIN (SELECT id, session, marker, quantile_cont(ibi, 0.5) AS med FROM diffs GROUP BY id, session, marker)
       USING (id, session, marker)
  WHERE diff IS NOT NULL
  GROUP BY id, session, marker
)
SELECT d.id, d.session, d.marker, d.idx, d.ibi, d.diff, c.criterion, coalesce(d.diff > c.criterion, false) AS flagged
FROM diffs d LEFT JOIN crit c USING (id, session, marker)
"""


BASELINE_DENSITY = "WITH " + ANALYSIS_CTE + """,
dens_values AS (
  UNPIVOT (SELECT trauma_sum, minRT, meanRT, Alert, Ori, Exec, Incong_acc, rmssd, meanhr FROM analysis_baseline)
  ON trauma_sum, minRT, meanRT, Alert, Ori, Exec, Incong_acc, rmssd, meanhr INTO NAME variable VALUE v
),
dens_stats AS (
  SELECT variable, count(*) AS n, stddev_samp(v) AS sd, min(v) AS vmin, max(v) AS vmax,
         quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM dens_values WHERE v IS NOT NULL GROUP BY variable
),
dens_bw AS (
  SELECT *, 0.9 * (CASE WHEN q3 - q1 > 0 THEN least(sd, (q3 - q1) / 1.34) ELSE sd END) * pow(n, -0.2) AS bw
  FROM dens_stats WHERE n >= 2 AND sd > 0
),
dens_grid AS (
  SELECT variable, CAST(k AS INTEGER) AS k, n, bw,
         (vmin - 3 * bw) + k * ((vmax + 3 * bw) - (vmin - 3 * bw)) / 511 AS x
  FROM dens_bw, range(0, 512) t(k)
)
SELECT g.variable, g.k, g.x,
       sum(exp(-((g.x - d.v) / g.bw) * ((g.x - d.v) / g.bw) / 2) / (g.bw * sqrt(2 * pi()))) / any_value(g.n) AS density
FROM dens_grid g JOIN dens_values d ON d.variable = g.variable AND d.v IS NOT NULL
GROUP BY g.variable, g.k, g.x
"""

EVENT_TIME_COURSE = "WITH " + SIGNALS + "," + BEATS_CTE + """,
scr_32 AS (
  SELECT id, session, idx // 8 AS idx, avg(value) AS value FROM signals WHERE measurement = 'SCR' GROUP BY id, session, idx // 8
),
levels AS (
  SELECT 'scr' AS measure, id, session, idx // 32 AS at, avg(value) AS level FROM scr_32 GROUP BY id, session, idx // 32
  UNION ALL
  SELECT 'hr', id, session, time, 60000 / avg(ibi) FROM beats WHERE time IS NOT NULL GROUP BY id, session, time
),
event_levels AS (
  SELECT l.measure, m.id, m.session, m.marker, regexp_replace(m.marker_name, ' start', '') AS marker_name,
         CAST(k AS INTEGER) AS second, l.level
  FROM clean_markers m, range(-5, 21) r(k), levels l
  WHERE contains(m.marker_name, ' start') AND l.id = m.id AND l.session = m.session AND l.at = m.time + k
),
rest AS (
  SELECT measure, id, session, marker, avg(level) AS rest FROM event_levels WHERE second < 0 GROUP BY ALL
),
people AS (
  SELECT measure, id, session, marker_name, second, avg(level - rest) AS change
  FROM event_levels JOIN rest USING (measure, id, session, marker) GROUP BY ALL
)
SELECT measure, session, marker_name, second, count(*) AS n, avg(change) AS mean_change,
       stddev_samp(change) / sqrt(count(*)) AS se
FROM people WHERE change IS NOT NULL GROUP BY measure, session, marker_name, second
"""

MOTHER_CHILD_SYNCHRONY = "WITH " + BEATS_CTE + """,
chosen AS (SELECT id, session, marker_name, min(marker) AS marker FROM asof_segments GROUP BY id, session, marker_name),
rates AS (
  SELECT regexp_extract(a.id, '^[0-9]+') AS family, right(a.id, 1) AS role, a.session, a.marker_name,
         a.time - m.time AS second, 60000 / avg(a.ibi) AS rate
  FROM asof_segments a JOIN chosen c USING (id, session, marker_name, marker) JOIN clean_markers m USING (id, session, marker)
  WHERE regexp_full_match(a.id, '[0-9]+[SM]')
  GROUP BY a.id, a.session, a.marker_name, a.time, m.time
)
SELECT s.family, s.session, s.marker_name, CAST(lag AS INTEGER) AS lag, count(*) AS n,
       CASE WHEN count(*) > 1 AND min(s.rate) < max(s.rate) AND min(m.rate) < max(m.rate) THEN corr(s.rate, m.rate) END AS r
FROM rates s, range(-5, 6) l(lag), rates m
WHERE s.role = 'S' AND m.role = 'M' AND s.family = m.family AND s.session = m.session AND s.marker_name = m.marker_name
  AND m.second = s.second + lag AND s.rate IS NOT NULL AND m.rate IS NOT NULL
GROUP BY s.family, s.session, s.marker_name, lag
"""


def oracle_queries() -> dict[str, str]:
    """Map of query name to its reference SQL."""
    return {
        "unify_recordings": UNIFY_RECORDINGS,
        "export_bad_lines": EXPORT_BAD_LINES,
        "export_file_inventory": EXPORT_FILE_INVENTORY,
        "recording_quality": RECORDING_QUALITY,
        # Incremental jobs end equal to their batch jobs over the whole inputs.
        "export_stream_ingest": UNIFY_RECORDINGS,
        "marker_table_upsert": CLEAN_MARKERS,
        "scr_event_upsert": SCR_REACTIVITY,
        "hrv_summary_incremental": HRV_SUMMARY,
        "clean_markers": CLEAN_MARKERS,
        "puzzle_clock_factors": PUZZLE_CLOCK_FACTORS,
        "segment_beats": SEGMENT_BEATS,
        "segment_beats_asof": SEGMENT_BEATS_ASOF,
        "unmatched_markers": UNMATCHED_MARKERS,
        "event_hrv_from_beats": EVENT_HRV_FROM_BEATS,
        "beat_file_inventory": BEAT_FILE_INVENTORY,
        "filtered_segments": FILTERED_SEGMENTS,
        "corrected_segment_sizes": CORRECTED_SEGMENT_SIZES,
        "hrv_time_domain": HRV_TIME_DOMAIN,
        "hrv_summary": HRV_SUMMARY,
        "hrv_segment_counts": HRV_SEGMENT_COUNTS,
        "hrv_event_mean_se": HRV_EVENT_MEAN_SE,
        "hrv_results_long": HRV_RESULTS_LONG,
        "import_hrv_results": IMPORT_HRV_RESULTS,
        "hrv_metric_correlations": HRV_METRIC_CORRELATIONS,
        "participants_clean": PARTICIPANTS_CLEAN,
        "scr_downsampled": SCR_DOWNSAMPLED,
        "scr_labelled_samples": SCR_LABELLED_SAMPLES,
        "scr_by_event": SCR_BY_EVENT,
        "scr_reactivity": SCR_REACTIVITY,
        "scr_largest": SCR_LARGEST,
        "scr_largest_counts": SCR_LARGEST_COUNTS,
        "scr_event_mean_se": SCR_EVENT_MEAN_SE,
        "scr_by_category": SCR_BY_CATEGORY,
        "scr_category_mean_se": SCR_CATEGORY_MEAN_SE,
        "analysis_long": ANALYSIS_LONG,
        "analysis_tidy": ANALYSIS_TIDY,
        "analysis_baseline": ANALYSIS_BASELINE,
        "participant_task_means": PARTICIPANT_TASK_MEANS,
        "task_trial_mean_se": TASK_TRIAL_MEAN_SE,
        "baseline_correlation_matrix": BASELINE_CORRELATION_MATRIX,
        "baseline_density": BASELINE_DENSITY,
        "hrv_metric_histograms": HRV_METRIC_HISTOGRAMS,
        "log_hf_histogram": LOG_HF_HISTOGRAM,
        "hrv_metric_box_stats": HRV_METRIC_BOX_STATS,
        "ibi_artifact_flags": IBI_ARTIFACT_FLAGS,
        "pulse_drift_trend": PULSE_DRIFT_TREND,
        "condition_pulse": CONDITION_PULSE,
        "event_time_course": EVENT_TIME_COURSE,
        "mother_child_synchrony": MOTHER_CHILD_SYNCHRONY,
    }
