"""Reference SQL (DuckDB dialect) for the exposure, sky-map and CSV jobs.

Only jobs whose result needs no binary plane decoding are stated here; the
pixel jobs are checked against NumPy in the tests.
"""

CURRENT_META_CTE = """
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM exposure_meta)
  QUALIFY row_number() OVER (PARTITION BY visit, ccd ORDER BY received_at DESC) = 1
)"""

EXPOSURE_META_UPSERT = f"WITH {CURRENT_META_CTE} SELECT * FROM cur"

# Status of every exposure from tile byte lengths and pixel coverage.
STATUS_CTE = f"""
{CURRENT_META_CTE},
tiles AS (
  SELECT DISTINCT visit, ccd, y0, x0, h, w,
         coalesce(image IS NOT NULL AND mask IS NOT NULL AND variance IS NOT NULL
                  AND octet_length(image) = h * w * 4 AND octet_length(mask) = h * w * 4
                  AND octet_length(variance) = h * w * 4, false) AS readable
  FROM exposure_tiles
),
trow AS (SELECT visit, ccd, x0, w, unnest(range(y0, y0 + h)) AS py FROM tiles WHERE h > 0 AND w > 0),
tpix AS (SELECT visit, ccd, py, unnest(range(x0, x0 + w)) AS px FROM trow),
cover AS (
  SELECT visit, ccd,
         count(*) = 2048 AND count(DISTINCT (py, px)) = 2048
         AND min(py) >= 0 AND max(py) <= 31 AND min(px) >= 0 AND max(px) <= 63 AS covers
  FROM tpix GROUP BY ALL
),
tccd AS (SELECT visit, ccd, bool_and(readable) AS readable FROM tiles GROUP BY ALL),
status AS (
  SELECT coalesce(m.visit, t.visit) AS visit, coalesce(m.ccd, t.ccd) AS ccd,
    CASE WHEN m.visit IS NULL THEN 'no_metadata'
         WHEN t.visit IS NULL THEN 'missing_tiles'
         WHEN NOT t.readable THEN 'unreadable'
         WHEN NOT coalesce(c.covers, false) THEN 'incomplete'
         WHEN m.flux_mag0 IS NULL OR m.crval1 IS NULL OR m.crval2 IS NULL OR m.crpix1 IS NULL
              OR m.crpix2 IS NULL OR m.cd11 IS NULL OR m.cd12 IS NULL OR m.cd21 IS NULL
              OR m.cd22 IS NULL THEN 'no_calibration'
         ELSE 'ok' END AS status
  FROM cur m FULL OUTER JOIN tccd t ON m.visit = t.visit AND m.ccd = t.ccd
  LEFT JOIN cover c ON c.visit = coalesce(m.visit, t.visit) AND c.ccd = coalesce(m.ccd, t.ccd)
)"""

EXPOSURE_STATUS = f"WITH {STATUS_CTE} SELECT visit, ccd, status FROM status"

CCD_FLUX_SCALE = f"""
WITH {STATUS_CTE},
okm AS (SELECT s.visit, s.ccd, m.flux_mag0 FROM status s JOIN cur m USING (visit, ccd) WHERE s.status = 'ok'),
ref AS (SELECT visit, arg_min(ccd, ccd) AS ref_ccd, arg_min(flux_mag0, ccd) AS ref_flux FROM okm GROUP BY visit)
SELECT visit, ccd, ref_ccd, ref_flux / flux_mag0 AS scale FROM okm JOIN ref USING (visit)
"""

VISIT_ZERO_POINT_SCALE = f"""
WITH {CURRENT_META_CTE}
SELECT visit, ccd, pow(10.0, 0.4 * 27.0) / flux_mag0 AS scale FROM cur WHERE flux_mag0 IS NOT NULL
"""

META_DELIVERY_LATENCY = """
WITH m AS (SELECT DISTINCT * FROM exposure_meta),
v AS (SELECT visit, count(*)::BIGINT AS n_rows, count(DISTINCT ccd)::BIGINT AS n_ccds,
             min(received_at) AS first_received, max(received_at) AS last_received, min(obs_start) AS obs
      FROM m GROUP BY visit),
c AS (SELECT visit, ccd, min(received_at) AS f FROM m GROUP BY ALL)
SELECT v.visit, n_rows, n_ccds, n_rows - n_ccds AS n_redelivered, first_received, last_received,
       (epoch_us(last_received) - epoch_us(obs)) / 3600e6 AS max_latency_h,
       (SELECT count(*) FROM c WHERE c.visit = v.visit AND c.f > v.obs + INTERVAL 24 HOURS)::BIGINT AS n_late
FROM v
"""

EXPOSURE_MANIFEST = """
WITH v AS (SELECT visit FROM exposure_meta UNION SELECT visit FROM exposure_tiles),
m AS (SELECT DISTINCT visit, ccd FROM exposure_meta),
t AS (SELECT DISTINCT visit, ccd FROM exposure_tiles)
SELECT v.visit, c.ccd::INT AS ccd, 'instcal' || v.visit || '.' || c.ccd::VARCHAR || '.fits' AS path,
       m.visit IS NOT NULL AS has_meta, t.visit IS NOT NULL AS has_tiles
FROM v CROSS JOIN range(1, 61) AS c(ccd)
LEFT JOIN m ON m.visit = v.visit AND m.ccd = c.ccd
LEFT JOIN t ON t.visit = v.visit AND t.ccd = c.ccd
"""

SURVEY_VISIT_QC_COUNTS = f"""
WITH {STATUS_CTE}
SELECT visit,
  count(*) FILTER (WHERE status = 'ok')::INT AS n_ok,
  count(*) FILTER (WHERE status = 'unreadable')::INT AS n_unreadable,
  count(*) FILTER (WHERE status = 'missing_tiles')::INT AS n_missing_tiles,
  count(*) FILTER (WHERE status = 'no_calibration')::INT AS n_no_calibration,
  count(*) FILTER (WHERE status IN ('no_metadata', 'incomplete'))::INT AS n_other
FROM status GROUP BY visit
"""

TRACT_PATCH_GRID = """
WITH g AS (
  SELECT tract_id, patch_inner::BIGINT AS p, patch_border::BIGINT AS b,
         ceil(2 * ceil(radius_deg / (pixel_scale_arcsec / 3600.0)) / patch_inner)::INT AS n
  FROM tracts
),
e AS (SELECT g.*, px.i AS patch_x, py.j AS patch_y FROM g, LATERAL range(0, g.n) AS px(i), LATERAL range(0, g.n) AS py(j))
SELECT tract_id, patch_x::INT AS patch_x, patch_y::INT AS patch_y, (100 * patch_x + patch_y)::BIGINT AS patch_id,
       patch_x * p AS x0, patch_y * p AS y0, patch_x * p + p AS x1, patch_y * p + p AS y1,
       patch_x * p - b AS ox0, patch_y * p - b AS oy0, patch_x * p + p + b AS ox1, patch_y * p + p + b AS oy1
FROM e
"""

_WCS_OK = """
wcs AS (SELECT * FROM cur WHERE crval1 IS NOT NULL AND crval2 IS NOT NULL AND crpix1 IS NOT NULL
        AND crpix2 IS NOT NULL AND cd11 IS NOT NULL AND cd12 IS NOT NULL AND cd21 IS NOT NULL AND cd22 IS NOT NULL)"""


def _sky(xexpr: str, yexpr: str) -> tuple[str, str]:
    u = f"(({xexpr}) + 1 - crpix1)"
    v = f"(({yexpr}) + 1 - crpix2)"
    xi = f"radians(cd11 * {u} + cd12 * {v})"
    eta = f"radians(cd21 * {u} + cd22 * {v})"
    d0 = "radians(crval2)"
    den = f"(cos({d0}) - {eta} * sin({d0}))"
    dec = f"degrees(atan2(sin({d0}) + {eta} * cos({d0}), sqrt({xi} * {xi} + {den} * {den})))"
    ra = f"((degrees(radians(crval1) + atan2({xi}, {den})) % 360.0) + 360.0) % 360.0"
    return ra, dec


_RA, _DEC = _sky("cx", "cy")

CCD_SKY_CORNERS = f"""
WITH {CURRENT_META_CTE}, {_WCS_OK},
corners AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 63.0, 0.0), (2, 0.0, 31.0), (3, 63.0, 31.0)) AS t(corner, cx, cy))
SELECT visit, ccd, corner, {_RA} AS ra, {_DEC} AS dec FROM wcs CROSS JOIN corners
"""

_CRA, _CDEC = _sky("31.5", "15.5")

_OVERLAP = f"""
sky AS (SELECT visit, ccd, corner, {_RA} AS ra, {_DEC} AS dec FROM wcs CROSS JOIN corners),
centre AS (SELECT visit, ccd, {_CRA} AS ra, {_CDEC} AS dec FROM wcs),
tr AS (SELECT tract_id, ra AS ra0, dec AS dec0, pixel_scale_arcsec / 3600.0 AS s,
              ceil(radius_deg / (pixel_scale_arcsec / 3600.0)) AS r, patch_inner AS p,
              ceil(2 * ceil(radius_deg / (pixel_scale_arcsec / 3600.0)) / patch_inner) AS n FROM tracts),
near AS (
  SELECT c.visit, c.ccd, arg_min(tr.tract_id, 2 * asin(least(1.0, sqrt(
      pow(sin(radians(tr.dec0 - c.dec) / 2), 2)
      + cos(radians(c.dec)) * cos(radians(tr.dec0)) * pow(sin(radians(tr.ra0 - c.ra) / 2), 2))))) AS tract_id
  FROM centre c CROSS JOIN tr GROUP BY ALL
),
proj AS (
  SELECT k.visit, k.ccd, tr.tract_id, tr.n,
    floor((tr.r - degrees(kk * cos(radians(k.dec)) * sin(radians(k.ra - tr.ra0))) / tr.s) / tr.p) AS i,
    floor((tr.r + degrees(kk * (cos(radians(tr.dec0)) * sin(radians(k.dec))
        - sin(radians(tr.dec0)) * cos(radians(k.dec)) * cos(radians(k.ra - tr.ra0)))) / tr.s) / tr.p) AS j
  FROM (SELECT sky.*, near.tract_id FROM sky JOIN near USING (visit, ccd)) k
  JOIN tr USING (tract_id),
  LATERAL (SELECT 2.0 / (1 + sin(radians(tr.dec0)) * sin(radians(k.dec))
           + cos(radians(tr.dec0)) * cos(radians(k.dec)) * cos(radians(k.ra - tr.ra0))) AS kk)
),
box AS (SELECT visit, ccd, tract_id, greatest(min(i), 0)::INT AS li, least(max(i), any_value(n) - 1)::INT AS hi,
               greatest(min(j), 0)::INT AS lj, least(max(j), any_value(n) - 1)::INT AS hj FROM proj GROUP BY ALL),
overlap AS (
  SELECT visit, ccd, tract_id, px.i::INT AS patch_x, py.j::INT AS patch_y, (100 * px.i + py.j)::BIGINT AS patch_id
  FROM box, LATERAL range(li, hi + 1) AS px(i), LATERAL range(lj, hj + 1) AS py(j)
)"""

CCD_PATCH_OVERLAP = f"""
WITH {CURRENT_META_CTE}, {_WCS_OK},
corners AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 63.0, 0.0), (2, 0.0, 31.0), (3, 63.0, 31.0)) AS t(corner, cx, cy)),
{_OVERLAP}
SELECT * FROM overlap
"""

PATCH_CCD_MEMBERS = f"""
WITH {CURRENT_META_CTE}, {_WCS_OK},
corners AS (SELECT * FROM (VALUES (0, 0.0, 0.0), (1, 63.0, 0.0), (2, 0.0, 31.0), (3, 63.0, 31.0)) AS t(corner, cx, cy)),
{_OVERLAP}
SELECT tract_id, patch_id, count(DISTINCT (visit, ccd))::BIGINT AS n_ccds, count(DISTINCT visit)::BIGINT AS n_visits,
       list(DISTINCT visit ORDER BY visit) AS visits
FROM overlap GROUP BY ALL
"""

_FLUX_FIELDS = r"""
f AS (
  SELECT list_transform(string_split(line, ','), lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')) AS a
  FROM flux_csv
),
ok AS (SELECT a FROM f WHERE len(a) = 5 AND array_to_string(a, ',') <> 'visit,ccd_id,x,y,flux'),
cells AS (
  SELECT a[1] AS visit,
    coalesce(CASE WHEN regexp_full_match(a[2], '[+-]?[0-9]+') THEN TRY_CAST(a[2] AS BIGINT) END, 0)::BIGINT AS ccd,
    coalesce(CASE WHEN regexp_full_match(a[3], '[+-]?[0-9]+') THEN TRY_CAST(a[3] AS BIGINT) END, 0)::BIGINT AS x,
    coalesce(CASE WHEN regexp_full_match(a[4], '[+-]?[0-9]+') THEN TRY_CAST(a[4] AS BIGINT) END, 0)::BIGINT AS y,
    CASE WHEN lower(a[5]) = 'nan' THEN 'nan'::FLOAT
         WHEN regexp_full_match(a[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR lower(a[5]) IN ('inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity')
         THEN TRY_CAST(a[5] AS FLOAT) END AS flux
  FROM ok
)"""

FLUX_CSV_INGEST = f"WITH {_FLUX_FIELDS} SELECT * FROM cells"

FLUX_CELLS_REDIMENSION = f"""
WITH {_FLUX_FIELDS}
SELECT visit, ccd, x, y, min(flux) AS flux FROM cells
WHERE ccd BETWEEN 1 AND 60 AND x BETWEEN 0 AND 31 AND y BETWEEN 0 AND 63 AND flux IS NOT NULL AND NOT isnan(flux)
GROUP BY ALL
"""

LATE_META_TILE_JOIN = f"""
WITH {CURRENT_META_CTE},
t AS (SELECT DISTINCT visit, ccd, x0, y0 FROM exposure_tiles)
SELECT t.visit, t.ccd, t.x0, t.y0, m.band, m.flux_mag0, m.received_at AS meta_received_at
FROM t LEFT JOIN cur m USING (visit, ccd)
"""
