"""Reference SQL (DuckDB) for the sheet jobs, stated directly over ``sheet_rows`` and
``series_specs``.  DuckDB lists are 1-based, so cell ``i`` is ``cells[i + 1]``."""

from __future__ import annotations

from annexa.plans.sql_common import NUMERIC_RE, strip_sql


def _s(x: str) -> str:
    return strip_sql(x)


def _num(x: str) -> str:
    return f"coalesce(regexp_full_match({_s(x)}, '{NUMERIC_RE}'), false)"


def _value(x: str) -> str:
    return f"CASE WHEN {_num(x)} THEN CAST({_s(x)} AS DOUBLE) END"


def _int(x: str) -> str:
    return f"CASE WHEN {_num(x)} THEN TRY_CAST(trunc(CAST({_s(x)} AS DOUBLE)) AS INTEGER) END"


def _quarter(x: str) -> str:
    return f"CASE {_s(x)} WHEN 'I' THEN 1 WHEN 'II' THEN 2 WHEN 'III' THEN 3 WHEN 'IV' THEN 4 END"


def _month(x: str) -> str:
    names = ["Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]
    whens = " ".join(f"WHEN '{n}' THEN {i + 1}" for i, n in enumerate(names))
    return f"CASE {_s(x)} {whens} END"


MARKER = "Clasificación Cuentas Nacionales"
TEST_Q = f"({_s('cells[1]')} = '{MARKER}' AND {_s('cells[2]')} = 'Concepto' AND {_num('cells[3]')} AND row_idx < 80)"
TEST_M = f"({_s('cells[1]')} = 'Concepto' AND {_num('cells[2]')})"
TEST_P = f"({_s('cells[2]')} = 'Año' AND {_s('cells[3]')} = 'Trimestre')"

DISTINCT_ROWS = "dr AS (SELECT DISTINCT ON (path, sheet, row_idx) path, sheet, row_idx, cells FROM sheet_rows)"

TARGETS = f"""{DISTINCT_ROWS},
sh AS (SELECT path, sheet, max(row_idx) AS last_row, max(len(cells)) AS max_width,
              min(row_idx) FILTER (WHERE {TEST_Q}) AS hq, min(row_idx) FILTER (WHERE {TEST_M}) AS hm,
              min(row_idx) FILTER (WHERE {TEST_P}) AS hp
       FROM dr GROUP BY path, sheet),
t AS (SELECT s.spec_id, s.layout, sh.path, sh.sheet,
             CASE s.layout WHEN 'quarters_across' THEN hq WHEN 'months_across' THEN hm ELSE hp END AS h,
             sh.last_row, sh.max_width, s.row_code, s.row_label, s.measure_pos,
             s.indicator, s.source, s.unit, s.frequency
      FROM series_specs s JOIN sh ON sh.sheet = s.sheet)"""

LOCATED = f"""{TARGETS},
j AS (SELECT t.*, d.row_idx AS r, d.cells FROM t JOIN dr d ON d.path = t.path AND d.sheet = t.sheet
      WHERE t.layout IN ('quarters_across', 'months_across') AND t.h IS NOT NULL),
a AS (SELECT spec_id, layout, path, sheet, h, last_row, indicator, source, unit, frequency,
        any_value(cells) FILTER (WHERE r = h) AS hc,
        any_value(cells) FILTER (WHERE r = h + 1) AS pc,
        min(r) FILTER (WHERE layout = 'quarters_across' AND r > h + 2 AND {_s('cells[1]')} = '{MARKER}') AS marker,
        count(*) FILTER (WHERE layout = 'quarters_across' AND r > h + 2 AND {_s('cells[1]')} = '{MARKER}') AS n_markers,
        min(r) FILTER (WHERE layout = 'quarters_across' AND r >= h + 2 AND {_s('cells[1]')} = row_code
                       AND contains(lower({_s('cells[2]')}), lower(row_label))) AS lab,
        min(r) FILTER (WHERE layout = 'quarters_across' AND r >= h + 2 AND {_s('cells[1]')} = row_code) AS cod,
        min(r) FILTER (WHERE layout = 'months_across' AND r > h + 1 AND {_s('cells[1]')} = row_label) AS mon
      FROM j GROUP BY spec_id, layout, path, sheet, h, last_row, indicator, source, unit, frequency),
loc AS (SELECT *, CASE WHEN layout = 'quarters_across' THEN coalesce(marker, last_row + 1) END AS block_end,
          CASE WHEN layout = 'months_across' THEN mon
               WHEN lab < coalesce(marker, last_row + 1) THEN lab
               WHEN cod < coalesce(marker, last_row + 1) THEN cod END AS value_row,
          CASE WHEN layout = 'months_across' AND mon IS NOT NULL THEN 'label'
               WHEN layout = 'quarters_across' AND lab < coalesce(marker, last_row + 1) THEN 'label'
               WHEN layout = 'quarters_across' AND cod < coalesce(marker, last_row + 1) THEN 'code' END AS match
        FROM a)"""

POSITIONS = f"""{LOCATED},
lv AS (SELECT loc.*, v.cells AS vc FROM loc LEFT JOIN dr v
       ON v.path = loc.path AND v.sheet = loc.sheet AND v.row_idx = loc.value_row),
px AS (SELECT lv.*, p AS position FROM lv,
       LATERAL (SELECT unnest(generate_series(CASE WHEN layout = 'quarters_across' THEN 2 ELSE 1 END,
                greatest(coalesce(len(hc), 0), coalesce(len(pc), 0)) - 1)) AS p)),
pos AS (SELECT *, last_value({_int('hc[position + 1]')} IGNORE NULLS) OVER (
            PARTITION BY spec_id, path, sheet ORDER BY position
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year,
          CASE WHEN layout = 'quarters_across' THEN {_quarter('pc[position + 1]')}
               ELSE {_month('pc[position + 1]')} END AS period,
          {_value('vc[position + 1]')} AS value
        FROM px)"""

QUARTERLY_WIDE = f"""
SELECT spec_id, path, sheet, CAST(position AS INTEGER) AS position,
       last_day(make_date(year, period * 3, 1)) AS date, value, indicator, source, unit, frequency
FROM (SELECT *, row_number() OVER (PARTITION BY spec_id, path, sheet, year, period ORDER BY position) AS rn
      FROM pos WHERE layout = 'quarters_across' AND match IS NOT NULL
        AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL)
WHERE rn = 1"""

MONTHLY_WIDE = """
SELECT spec_id, path, sheet, CAST(position AS INTEGER) AS position,
       make_date(year, period, 1) AS date, value, indicator, source, unit, frequency
FROM pos WHERE layout = 'months_across' AND match IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL"""

LONG_ROWS = f"""
lt AS (SELECT * FROM t WHERE layout = 'periods_down' AND h IS NOT NULL AND max_width >= 9),
ls AS (SELECT DISTINCT path, sheet, h FROM lt),
dd AS (SELECT d.path, d.sheet, d.row_idx, d.cells, {_int('d.cells[2]')} AS yn
       FROM dr d JOIN ls ON d.path = ls.path AND d.sheet = ls.sheet WHERE d.row_idx >= ls.h + 2),
fl AS (SELECT *, last_value(yn IGNORE NULLS) OVER (PARTITION BY path, sheet ORDER BY row_idx
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yr,
              {_quarter('cells[3]')} AS q FROM dd),
long_rows AS (
  SELECT lt.spec_id, fl.path, fl.sheet, fl.row_idx AS position, last_day(make_date(yr, q * 3, 1)) AS date,
         {_value('list_extract(fl.cells, lt.measure_pos + 1)')} AS value,
         lt.indicator, lt.source, lt.unit, lt.frequency
  FROM fl JOIN lt ON lt.path = fl.path AND lt.sheet = fl.sheet
  WHERE yr IS NOT NULL AND q IS NOT NULL)"""

BUILT = f"""WITH {POSITIONS},
{LONG_ROWS},
ext AS ({QUARTERLY_WIDE} UNION ALL {MONTHLY_WIDE} UNION ALL SELECT * FROM long_rows),
built AS (SELECT date, value, {_s('indicator')} AS indicator, source, unit, frequency,
                 spec_id, path, sheet, position FROM ext WHERE value IS NOT NULL)"""

STATUS = """
SELECT t.spec_id, t.path, t.sheet, t.layout,
       CASE WHEN t.h IS NULL THEN 'header_not_found'
            WHEN t.layout IN ('quarters_across', 'months_across') AND loc.match IS NULL THEN 'row_not_found'
            WHEN t.layout = 'periods_down' AND t.max_width < 9 THEN 'too_narrow'
            ELSE 'ok' END AS status
FROM t LEFT JOIN loc ON loc.spec_id = t.spec_id AND loc.path = t.path AND loc.sheet = t.sheet"""

HEADER_ROWS_SQL = f"""WITH {DISTINCT_ROWS}
SELECT path, sheet, 'quarters_across' AS layout, min(row_idx) AS header_row, count(*) AS n_matches
FROM dr WHERE {TEST_Q} GROUP BY path, sheet
UNION ALL
SELECT path, sheet, 'months_across', min(row_idx), count(*) FROM dr WHERE {TEST_M} GROUP BY path, sheet
UNION ALL
SELECT path, sheet, 'periods_down', min(row_idx), count(*) FROM dr WHERE {TEST_P} GROUP BY path, sheet
"""

ROW_DENSITY_SQL = f"""WITH {DISTINCT_ROWS}
SELECT path, sheet, row_idx, CAST(len(cells) AS INTEGER) AS n_cells,
       CAST(len(list_filter(cells, lambda x: x IS NOT NULL)) AS INTEGER) AS n_nonnull FROM dr
"""

SHEET_PREVIEW_SQL = f"""WITH {DISTINCT_ROWS},
dense AS (SELECT *, CAST(len(list_filter(cells, lambda x: x IS NOT NULL)) AS INTEGER) AS n_nonnull FROM dr
          WHERE row_idx < 120 AND len(list_filter(cells, lambda x: x IS NOT NULL)) >= 3)
SELECT path, sheet, row_idx, n_nonnull, head, preview_rank FROM (
  SELECT path, sheet, row_idx, n_nonnull, cells[1:12] AS head,
         CAST(row_number() OVER (PARTITION BY path, sheet ORDER BY row_idx) AS INTEGER) AS preview_rank
  FROM dense) WHERE preview_rank <= 25
"""

SHEET_SHAPE_PROFILE_SQL = f"""WITH {DISTINCT_ROWS}
SELECT path, sheet, count(*) AS n_rows, max(row_idx) AS last_row, CAST(max(len(cells)) AS INTEGER) AS max_width,
       count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) = 0) AS blank_rows,
       count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) >= 3) AS dense_rows,
       sum(len(list_filter(cells, lambda x: x IS NOT NULL))) AS nonnull_cells,
       sum(len(list_filter(cells, lambda x: {_num('x')}))) AS numeric_cells
FROM dr GROUP BY path, sheet
"""

REPEATED_SHEET_ROWS_SQL = """
SELECT path, sheet, row_idx, count(*) AS n_copies, count(DISTINCT to_json(cells)) = 1 AS identical
FROM sheet_rows GROUP BY path, sheet, row_idx HAVING count(*) > 1
"""

CELL_TEXT_VOCABULARY_SQL = f"""WITH {DISTINCT_ROWS},
c AS (SELECT path, sheet, unnest(cells) AS raw FROM dr),
tk AS (SELECT path, sheet, raw, {_s('raw')} AS token FROM c WHERE raw IS NOT NULL AND NOT {_num('raw')})
SELECT token, count(*) AS n_cells, count(DISTINCT (path, sheet)) AS n_sheets,
       count(*) FILTER (WHERE raw <> token) AS n_padded
FROM tk WHERE token <> '' GROUP BY token
"""

LAYOUT_CHECK_SQL = f"WITH {LOCATED}{STATUS}"

SERIES_ROW_MATCHES_SQL = f"""WITH {LOCATED}
SELECT spec_id, path, sheet, h AS header_row, value_row, match FROM loc WHERE match IS NOT NULL
"""

BLOCK_BOUNDS_SQL = f"""WITH {LOCATED},
b AS (SELECT DISTINCT path, sheet, h, block_end, n_markers FROM loc WHERE layout = 'quarters_across')
SELECT b.path, b.sheet, b.h AS header_row, b.h + 2 AS block_start, b.block_end,
       (SELECT count(*) FROM dr WHERE dr.path = b.path AND dr.sheet = b.sheet
          AND dr.row_idx >= b.h + 2 AND dr.row_idx < b.block_end) AS n_block_rows,
       b.n_markers
FROM b
"""

_HEADER_POSITIONS = f"""
hp AS (SELECT DISTINCT path, sheet, layout, hc, pc FROM loc),
hx AS (SELECT hp.*, p AS position FROM hp,
       LATERAL (SELECT unnest(generate_series(CASE WHEN layout = 'quarters_across' THEN 2 ELSE 1 END,
                greatest(coalesce(len(hc), 0), coalesce(len(pc), 0)) - 1)) AS p)),
hy AS (SELECT path, sheet, layout, CAST(position AS INTEGER) AS position,
              hc[position + 1] AS year_label, pc[position + 1] AS period_label,
              last_value({_int('hc[position + 1]')} IGNORE NULLS) OVER (
                PARTITION BY path, sheet, layout ORDER BY position
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year,
              CASE WHEN layout = 'quarters_across' THEN {_quarter('pc[position + 1]')}
                   ELSE {_month('pc[position + 1]')} END AS period
       FROM hx)"""

PERIOD_COLUMNS_SQL = f"""WITH {LOCATED},{_HEADER_POSITIONS}
SELECT path, sheet, layout, position, year_label, period_label, year, period,
       CASE WHEN year IS NULL OR period IS NULL THEN NULL
            WHEN layout = 'quarters_across' THEN last_day(make_date(year, period * 3, 1))
            ELSE make_date(year, period, 1) END AS date
FROM hy
"""

YEAR_LABEL_ANOMALIES_SQL = f"""WITH {LOCATED},{_HEADER_POSITIONS}
SELECT path, sheet, layout, position AS col_idx, year_label AS label, year AS inherited_year
FROM hy WHERE year_label IS NOT NULL AND NOT {_num('year_label')}
"""

HEADER_LAYOUT_DRIFT_SQL = f"""WITH {TARGETS}
SELECT sheet, layout, h AS header_row, count(*) AS n_paths, min(path) AS first_path
FROM (SELECT DISTINCT sheet, layout, path, h FROM t) GROUP BY sheet, layout, h
"""

EXTRACT_QUARTERLY_WIDE_SQL = f"WITH {POSITIONS}{QUARTERLY_WIDE}"

EXTRACT_MONTHLY_WIDE_SQL = f"WITH {POSITIONS}{MONTHLY_WIDE}"

EXTRACT_QUARTERLY_LONG_SQL = f"WITH {TARGETS},{LONG_ROWS} SELECT * FROM long_rows"

BUILD_INDICATORS_SQL = f"{BUILT} SELECT * FROM built"

BUILT_YEARLY_MEAN_SQL = f"""{BUILT}
SELECT CAST(year(date) AS INTEGER) AS year, indicator, avg(value) AS value FROM built GROUP BY 1, 2
"""

RELEASE_CONFLICTS_SQL = f"""{BUILT}
SELECT date, indicator, count(DISTINCT path) AS n_paths, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM built GROUP BY date, indicator HAVING count(DISTINCT path) >= 2 AND count(DISTINCT value) >= 2
"""

EXTRACTION_SUMMARY_SQL = f"""{BUILT},
st AS ({STATUS}),
ck AS (SELECT spec_id, count(*) AS n_sheets, count(*) FILTER (WHERE status = 'ok') AS n_ok FROM st GROUP BY spec_id),
br AS (SELECT spec_id, count(*) AS n_rows, count(DISTINCT date) AS n_dates, min(date) AS min_date,
              max(date) AS max_date FROM built GROUP BY spec_id)
SELECT s.spec_id, s.indicator, coalesce(n_sheets, 0) AS n_sheets, coalesce(n_ok, 0) AS n_ok,
       coalesce(n_sheets, 0) - coalesce(n_ok, 0) AS n_failed, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_dates, 0) AS n_dates, min_date, max_date
FROM series_specs s LEFT JOIN ck USING (spec_id) LEFT JOIN br USING (spec_id)
"""


def _period_date(year: str) -> str:
    return (f"CASE WHEN {year} IS NULL OR period IS NULL THEN NULL "
            f"WHEN layout = 'quarters_across' THEN last_day(make_date({year}, period * 3, 1)) "
            f"ELSE make_date({year}, period, 1) END")


_DIGITS = "TRY_CAST(regexp_extract(" + _s("hc[position + 1]") + ", '^([0-9]{4})', 1) AS INTEGER)"

YEAR_LABEL_VARIANTS_SQL = f"""WITH {LOCATED},
hx AS (SELECT loc.*, p AS position FROM loc,
       LATERAL (SELECT unnest(generate_series(CASE WHEN layout = 'quarters_across' THEN 2 ELSE 1 END,
                greatest(coalesce(len(hc), 0), coalesce(len(pc), 0)) - 1)) AS p)
       WHERE match IS NOT NULL),
hy AS (SELECT spec_id, path, sheet, layout, CAST(position AS INTEGER) AS position, hc[position + 1] AS year_label,
              last_value({_int('hc[position + 1]')} IGNORE NULLS) OVER w AS y_strict,
              last_value(coalesce({_int('hc[position + 1]')}, {_DIGITS}) IGNORE NULLS) OVER w AS y_digits,
              CASE WHEN layout = 'quarters_across' THEN {_quarter('pc[position + 1]')}
                   ELSE {_month('pc[position + 1]')} END AS period
       FROM hx
       WINDOW w AS (PARTITION BY spec_id, path, sheet ORDER BY position
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT spec_id, path, sheet, layout, position, year_label,
       {_period_date('y_strict')} AS strict_date, {_period_date('y_digits')} AS leading_digits_date
FROM hy WHERE ({_period_date('y_strict')}) IS DISTINCT FROM ({_period_date('y_digits')})
"""


SHEET_HEADER_CANDIDATES_SQL = f"""WITH {DISTINCT_ROWS},
c AS (SELECT path, sheet, 'quarters_across' AS layout, row_idx FROM dr WHERE {TEST_Q}
      UNION ALL SELECT path, sheet, 'months_across', row_idx FROM dr WHERE {TEST_M}
      UNION ALL SELECT path, sheet, 'periods_down', row_idx FROM dr WHERE {TEST_P}),
e AS (SELECT path, sheet, max(row_idx) AS last_row FROM sheet_rows GROUP BY path, sheet)
SELECT c.path, c.sheet, c.layout, c.row_idx,
       CAST(row_number() OVER (PARTITION BY c.path, c.sheet, c.layout ORDER BY c.row_idx) AS INTEGER) AS candidate,
       coalesce(lead(c.row_idx) OVER (PARTITION BY c.path, c.sheet, c.layout ORDER BY c.row_idx), e.last_row + 1)
         AS block_end
FROM c JOIN e ON c.path = e.path AND c.sheet = e.sheet
"""

EXTRACT_ALL_SERIES_SQL = f"""WITH {DISTINCT_ROWS},
hs AS (SELECT path, sheet, 'quarters_across' AS layout, row_idx AS h, cells AS hc FROM dr WHERE {TEST_Q.replace(' AND row_idx < 80', '')}
  UNION ALL SELECT path, sheet, 'months_across', row_idx, cells FROM dr WHERE {TEST_M}
  UNION ALL SELECT path, sheet, 'periods_down', row_idx, cells FROM dr WHERE {TEST_P}),
hp AS (SELECT hs.*, p.cells AS pc, lead(h) OVER (PARTITION BY hs.path, hs.sheet, layout ORDER BY h) AS next_h
       FROM hs LEFT JOIN dr p ON p.path = hs.path AND p.sheet = hs.sheet AND p.row_idx = h + 1),
px AS (SELECT hp.*, p FROM hp, LATERAL (SELECT unnest(generate_series(CASE WHEN layout = 'quarters_across' THEN 2 ELSE 1 END,
         greatest(coalesce(len(hc), 0), coalesce(len(pc), 0)) - 1)) AS p) WHERE layout <> 'periods_down'),
py AS (SELECT *, last_value({_int('hc[p + 1]')} IGNORE NULLS) OVER (PARTITION BY path, sheet, layout, h ORDER BY p
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y,
         CASE WHEN layout = 'quarters_across' THEN 3 * {_quarter('pc[p + 1]')} ELSE {_month('pc[p + 1]')} END AS m FROM px),
dates AS (SELECT path, sheet, layout, h, p, CASE WHEN layout = 'quarters_across' THEN last_day(make_date(y, m, 1)) ELSE make_date(y, m, 1) END AS date
          FROM py WHERE y BETWEEN 1 AND 9999 AND m IS NOT NULL),
data AS (SELECT d.*, layout, h, hc, pc, len(list_filter(d.cells, lambda x: x IS NOT NULL)) = 1 AS alone, {_int('d.cells[2]')} AS yn
         FROM dr d JOIN hp ON hp.path = d.path AND hp.sheet = d.sheet AND d.row_idx >= h + 2 AND (next_h IS NULL OR d.row_idx < next_h)),
carried AS (SELECT *,
    last_value(CASE WHEN alone THEN {_s('list_filter(cells, lambda x: x IS NOT NULL)[1]')} END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS section,
    last_value(yn IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS yr
  FROM data WINDOW w AS (PARTITION BY path, sheet, layout, h ORDER BY row_idx)),
cell AS (SELECT *, unnest(generate_series(1, len(cells))) AS i FROM carried),
val AS (SELECT *, CAST(i - 1 AS INTEGER) AS position, {_value('cells[i]')} AS value FROM cell)
SELECT v.path, v.sheet, v.layout, v.h AS header_row, row_idx, position, section,
       CASE WHEN v.layout = 'quarters_across' THEN {_s('cells[1]')} END AS code,
       CASE v.layout WHEN 'quarters_across' THEN {_s('cells[2]')} WHEN 'months_across' THEN {_s('cells[1]')}
            ELSE coalesce(nullif({_s('pc[i]')}, ''), nullif({_s('hc[i]')}, '')) END AS label,
       CASE WHEN v.layout = 'periods_down' THEN last_day(make_date(yr, 3 * {_quarter('cells[3]')}, 1)) ELSE d.date END AS date, value
FROM val v LEFT JOIN dates d ON d.path = v.path AND d.sheet = v.sheet AND d.layout = v.layout AND d.h = v.h AND d.p = position
WHERE value IS NOT NULL AND CASE WHEN v.layout = 'periods_down' THEN position >= 3 AND yr IS NOT NULL AND {_quarter('cells[3]')} IS NOT NULL
      ELSE d.date IS NOT NULL AND coalesce({_s("cells[CASE WHEN v.layout = 'quarters_across' THEN 2 ELSE 1 END]")}, '') <> '' END
"""

PROPOSE_SPECS_SQL = f"""
WITH every AS ({EXTRACT_ALL_SERIES_SQL}), first_header AS ({HEADER_ROWS_SQL}),
x AS (SELECT e.layout, e.sheet, CASE WHEN e.layout = 'quarters_across' THEN code END AS code,
             CASE WHEN e.layout <> 'periods_down' THEN lower(label) END AS name,
             CASE WHEN e.layout = 'periods_down' THEN position END AS measure_pos, label, e.path, date
      FROM every e JOIN first_header USING (path, sheet, layout, header_row)
      WHERE e.layout <> 'quarters_across' OR coalesce(code, '') <> ''),
spelt AS (SELECT layout, sheet, code, name, measure_pos, label FROM x WHERE label IS NOT NULL
          GROUP BY layout, sheet, code, name, measure_pos, label
          QUALIFY row_number() OVER (PARTITION BY layout, sheet, code, name, measure_pos ORDER BY count(DISTINCT path) DESC, label) = 1),
found AS (SELECT layout, sheet, code, name, measure_pos, count(DISTINCT path) AS n_paths, count(DISTINCT date) AS n_dates,
                 min(date) AS first_date, max(date) AS last_date FROM x GROUP BY ALL)
SELECT f.layout, f.sheet, f.code, s.label, f.measure_pos, n_paths, n_dates, first_date, last_date
FROM found f LEFT JOIN spelt s ON s.layout = f.layout AND s.sheet = f.sheet AND s.code IS NOT DISTINCT FROM f.code
  AND s.name IS NOT DISTINCT FROM f.name AND s.measure_pos IS NOT DISTINCT FROM f.measure_pos
WHERE NOT EXISTS (SELECT 1 FROM series_specs p WHERE p.layout = f.layout AND p.sheet = f.sheet
  AND (f.layout <> 'quarters_across' OR p.row_code = f.code) AND (f.layout = 'periods_down' OR lower(p.row_label) = f.name)
  AND (f.layout <> 'periods_down' OR p.measure_pos = f.measure_pos))
"""
