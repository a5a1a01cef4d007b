"""Reference SQL (DuckDB dialect) for the diffusion-MRI jobs that need no
binary decoding: current headers, gradient tables, the design matrix and
the wide CSV series."""

CURRENT_HEADER_CTE = """
hdr AS (
  SELECT * FROM (SELECT DISTINCT * FROM dwi_headers)
  QUALIFY row_number() OVER (PARTITION BY subject ORDER BY revision DESC) = 1
)"""

DWI_HEADER_UPSERT = f"WITH {CURRENT_HEADER_CTE} SELECT * FROM hdr"

_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

GRADIENT_CTE = rf"""
files AS (
  SELECT DISTINCT ON (path) path, body FROM gradient_files
  WHERE path LIKE '%/dwi.bval' OR path LIKE '%/dwi.bvec'
),
side AS (
  SELECT string_split(path, '/')[-2] AS subject,
         CASE WHEN path LIKE '%.bval' THEN 'bval' ELSE 'bvec' END AS kind,
         list_filter(string_split(replace(body, chr(13), ''), chr(10)),
                     lambda s: length(trim(replace(s, chr(9), ' '))) > 0) AS lines
  FROM files
),
tok AS (
  SELECT subject, kind,
         list_transform(lines, lambda l: regexp_split_to_array(regexp_replace(l, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+')) AS rows
  FROM side
),
per AS (
  SELECT subject,
         count(*) FILTER (WHERE kind = 'bval') AS nb, count(*) FILTER (WHERE kind = 'bvec') AS ng,
         any_value(flatten(rows)) FILTER (WHERE kind = 'bval') AS b,
         any_value(rows) FILTER (WHERE kind = 'bvec') AS g
  FROM tok GROUP BY subject
),
good AS (
  SELECT * FROM per
  WHERE nb = 1 AND ng = 1 AND len(b) >= 7
    AND list_bool_and(list_transform(b, lambda t: regexp_full_match(t, {_NUM})))
    AND len(g) = 3
    AND list_bool_and(list_transform(g, lambda r: len(r) = len(b)
          AND list_bool_and(list_transform(r, lambda t: regexp_full_match(t, {_NUM})))))
),
gtab AS (
  SELECT subject, (i - 1)::INT AS vol, b[i]::DOUBLE AS bval, g[1][i]::DOUBLE AS gx, g[2][i]::DOUBLE AS gy,
         g[3][i]::DOUBLE AS gz, b[i]::DOUBLE <= 10 AS is_b0
  FROM good, LATERAL range(1, len(b) + 1) AS r(i)
)"""

GRADIENT_INGEST = f"WITH {GRADIENT_CTE} SELECT * FROM gtab"

DTI_DESIGN_MATRIX = f"""
WITH {GRADIENT_CTE}
SELECT subject, vol, -bval * gx * gx AS bxx, -2 * bval * gx * gy AS bxy, -bval * gy * gy AS byy,
       -2 * bval * gx * gz AS bxz, -2 * bval * gy * gz AS byz, -bval * gz * gz AS bzz, -1.0::DOUBLE AS c
FROM gtab
"""

SERIES_CSV_INGEST = rf"""
WITH {CURRENT_HEADER_CTE},
l AS (
  SELECT DISTINCT ON (path, line_no) path, line_no, line,
         regexp_replace(string_split(path, '/')[-1], '\.csv$', '') AS subject
  FROM series_csv
),
t AS (
  SELECT l.*, h.nx, h.ny, h.nz, h.n_vols,
         list_transform(string_split(line, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS toks
  FROM l JOIN hdr h USING (subject)
)
SELECT subject, (line_no // (ny * nz))::INT AS x, ((line_no // nz) % ny)::INT AS y, (line_no % nz)::INT AS z,
       list_transform(toks, lambda s: CASE WHEN lower(s) = 'nan' THEN 'nan'::FLOAT ELSE s::DOUBLE::FLOAT END) AS signal
FROM t
WHERE len(toks) = n_vols AND line_no >= 0 AND line_no < nx * ny * nz
  AND list_bool_and(list_transform(toks, lambda s: regexp_full_match(s, {_NUM}) OR lower(s) = 'nan'))
"""
