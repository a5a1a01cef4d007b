"""Reference SQL (DuckDB dialect) for the pixel-stack jobs.

Each constant states, over the raw ``stack_cells`` table, what the job of the
same name in :mod:`voxsky.plans.stack` returns.  Tests run them with DuckDB
and compare.
"""

# The clean stack: bounded, finite v, one row per cell (smallest v, then
# smallest variance with nulls last, then smallest mask).
CLEAN_STACK_CTE = """
clean AS (
  SELECT patch_id, t, x, y, v, variance, mask FROM (
    SELECT DISTINCT patch_id, t, x, y, v, variance, mask FROM stack_cells
    WHERE x BETWEEN 1 AND 20 AND y BETWEEN 1 AND 20 AND v IS NOT NULL AND isfinite(v)
  )
  QUALIFY row_number() OVER (PARTITION BY patch_id, t, x, y
                             ORDER BY v, variance NULLS LAST, mask) = 1
)"""

STACK_CELLS_REDIMENSION = f"WITH {CLEAN_STACK_CTE} SELECT * FROM clean"

STACK_PIXEL_STATS = f"""
WITH {CLEAN_STACK_CTE}
SELECT patch_id, x, y, count(*)::BIGINT AS n, avg(v::DOUBLE) AS mean_v,
       stddev_samp(v::DOUBLE) AS sd_samp, stddev_pop(v::DOUBLE) AS sd_pop
FROM clean GROUP BY patch_id, x, y
"""

STACK_PLAIN_COADD = f"""
WITH {CLEAN_STACK_CTE}
SELECT patch_id, x, y, count(*)::BIGINT AS n, sum(v::DOUBLE) AS total
FROM clean GROUP BY patch_id, x, y
"""

_CLIP_PASSES = """
s1 AS (SELECT patch_id, x, y, avg(v::DOUBLE) m, stddev_samp(v::DOUBLE) s FROM clean GROUP BY ALL),
p1 AS (SELECT c.* FROM clean c JOIN s1 USING (patch_id, x, y) WHERE c.v > m - 5 * s AND c.v < m + 5 * s),
s2 AS (SELECT patch_id, x, y, avg(v::DOUBLE) m, stddev_samp(v::DOUBLE) s FROM p1 GROUP BY ALL),
p2 AS (SELECT c.* FROM p1 c JOIN s2 USING (patch_id, x, y) WHERE c.v > m - 5 * s AND c.v < m + 5 * s)
"""

STACK_CLIPPED_COADD = f"""
WITH {CLEAN_STACK_CTE}, {_CLIP_PASSES}
SELECT patch_id, x, y, count(*)::BIGINT AS n_kept, sum(v::DOUBLE) AS total FROM p2 GROUP BY ALL
"""

STACK_CLIP_SURVIVORS = f"""
WITH {CLEAN_STACK_CTE}, {_CLIP_PASSES},
n0 AS (SELECT patch_id, count(*) n FROM clean GROUP BY ALL),
n1 AS (SELECT patch_id, count(*) n FROM p1 GROUP BY ALL),
n2 AS (SELECT patch_id, count(*) n FROM p2 GROUP BY ALL)
SELECT n0.patch_id, n0.n::BIGINT AS n_cells, coalesce(n1.n, 0)::BIGINT AS n_pass1, coalesce(n2.n, 0)::BIGINT AS n_pass2
FROM n0 LEFT JOIN n1 USING (patch_id) LEFT JOIN n2 USING (patch_id)
"""

STACK_CLIP_CONVERGE_COADD = f"""
WITH RECURSIVE {CLEAN_STACK_CTE},
px AS (SELECT patch_id, x, y, list(v::DOUBLE) AS a FROM clean GROUP BY ALL),
r(patch_id, x, y, a, p, done) AS (
  SELECT patch_id, x, y, a, 0, false FROM px
  UNION ALL
  SELECT patch_id, x, y, na, p + CASE WHEN len(na) < len(a) THEN 1 ELSE 0 END, len(na) = len(a)
  FROM (
    SELECT * EXCLUDE (f), CASE WHEN len(f) = 0 THEN a ELSE f END AS na
    FROM (SELECT *, list_filter(a, lambda e: e >= m - 5 * s AND e <= m + 5 * s) AS f
          FROM (SELECT *, list_avg(a) AS m, list_stddev_pop(a) AS s FROM r WHERE NOT done))
  )
)
SELECT patch_id, x, y, len(a)::BIGINT AS n_kept, list_sum(a) AS total, p::INT AS passes FROM r WHERE done
"""

_WEIGHTS = """
good AS (SELECT * FROM clean WHERE (mask & 287) = 0 AND variance IS NOT NULL AND isfinite(variance)),
g0 AS (SELECT patch_id, t, variance::DOUBLE AS var FROM good),
w1 AS (SELECT patch_id, t, avg(var) m, stddev_pop(var) s FROM g0 GROUP BY ALL),
g1 AS (SELECT g.* FROM g0 g JOIN w1 USING (patch_id, t) WHERE abs(var - m) <= 3 * s),
w2 AS (SELECT patch_id, t, avg(var) m, stddev_pop(var) s FROM g1 GROUP BY ALL),
g2 AS (SELECT g.* FROM g1 g JOIN w2 USING (patch_id, t) WHERE abs(var - m) <= 3 * s),
ng AS (SELECT patch_id, t, count(*)::BIGINT AS n_good FROM good GROUP BY ALL),
weights AS (
  SELECT patch_id, t, n_good, mean_var, 1.0 / mean_var AS weight
  FROM (SELECT patch_id, t, avg(var) AS mean_var FROM g2 GROUP BY ALL) JOIN ng USING (patch_id, t)
  WHERE mean_var > 0 AND isfinite(1.0 / mean_var)
)"""

STACK_VISIT_WEIGHTS = f"""
WITH {CLEAN_STACK_CTE}, {_WEIGHTS}
SELECT patch_id, t, n_good, mean_var, weight FROM weights
"""

_COADD = """
grid AS (SELECT patch_id, gx AS x, gy AS y FROM (SELECT DISTINCT patch_id FROM clean),
         range(1, 21) AS rx(gx), range(1, 21) AS ry(gy)),
inp AS (SELECT g.*, w.weight AS w FROM good g JOIN weights w USING (patch_id, t)),
agg AS (SELECT patch_id, x, y, sum(w * v) swv, sum(w * w * variance) swwvar, sum(w) sw, count(*) n
        FROM inp GROUP BY ALL),
coadd AS (
  SELECT patch_id, x, y,
         CASE WHEN n > 0 THEN swv / sw ELSE 'nan'::DOUBLE END AS v,
         CASE WHEN n > 0 THEN swwvar / (sw * sw) ELSE 'inf'::DOUBLE END AS variance,
         coalesce(n, 0)::BIGINT AS n_inputs, coalesce(n, 0) = 0 AS no_data
  FROM grid LEFT JOIN agg USING (patch_id, x, y)
)"""

STACK_WEIGHTED_COADD = f"""
WITH {CLEAN_STACK_CTE}, {_WEIGHTS}, {_COADD}
SELECT * FROM coadd
"""

COADD_MASK_UNION = f"""
WITH {CLEAN_STACK_CTE}, {_WEIGHTS}, {_COADD},
cw AS (SELECT c.*, w.weight AS w FROM clean c JOIN weights w USING (patch_id, t)),
used AS (SELECT patch_id, x, y, bit_or(mask) AS m, count(*) AS n FROM cw
         WHERE (mask & 287) = 0 AND variance IS NOT NULL AND isfinite(variance) GROUP BY ALL),
sat AS (SELECT patch_id, x, y, sum(CASE WHEN (mask & 2) <> 0 THEN w ELSE 0 END) / sum(w) AS share FROM cw GROUP BY ALL)
SELECT patch_id, x, y,
       (coalesce(u.m, 0)
        | CASE WHEN coalesce(s.share, 0) > 0.1 THEN 2 ELSE 0 END
        | CASE WHEN coalesce(u.n, 0) = 0 THEN 256 ELSE 0 END)::INT AS mask
FROM grid LEFT JOIN used u USING (patch_id, x, y) LEFT JOIN sat s USING (patch_id, x, y)
"""

_PROVENANCE = """
prov AS (
  SELECT c.patch_id, c.t, c.n_cells, coalesce(ng.n_good, 0)::BIGINT AS n_good, w.weight,
         (w.weight IS NOT NULL AND coalesce(ng.n_good, 0) > 0) AS used
  FROM (SELECT patch_id, t, count(*)::BIGINT AS n_cells FROM clean GROUP BY ALL) c
  LEFT JOIN ng USING (patch_id, t) LEFT JOIN weights w USING (patch_id, t)
)"""

COADD_PROVENANCE = f"""
WITH {CLEAN_STACK_CTE}, {_WEIGHTS}, {_PROVENANCE}
SELECT * FROM prov
"""

COADD_DEPTH_MAP = f"""
WITH {CLEAN_STACK_CTE}, {_WEIGHTS}, {_COADD}, {_PROVENANCE}
SELECT d.patch_id, coalesce(u.n, 0)::BIGINT AS n_visits, d.min_depth, d.max_depth, d.mean_depth
FROM (SELECT patch_id, min(n_inputs)::BIGINT AS min_depth, max(n_inputs)::BIGINT AS max_depth,
             avg(n_inputs::DOUBLE) AS mean_depth
      FROM coadd WHERE x BETWEEN 3 AND 18 AND y BETWEEN 3 AND 18 GROUP BY ALL) d
LEFT JOIN (SELECT patch_id, count(DISTINCT t) AS n FROM prov WHERE used GROUP BY ALL) u USING (patch_id)
"""

STITCH_STACK_PATCHES = f"""
WITH {CLEAN_STACK_CTE},
f AS (SELECT min(patch_id // 100) AS fx, min(patch_id % 100) AS fy FROM clean)
SELECT ((x - 3) + 1 + (patch_id // 100 - fx) * 16)::BIGINT AS gx,
       ((y - 3) + 1 + (patch_id % 100 - fy) * 16)::BIGINT AS gy, t, v, patch_id
FROM clean, f WHERE x BETWEEN 3 AND 18 AND y BETWEEN 3 AND 18
"""

# Footprints: 8-connected components by recursive minimum-label propagation.
_FOOTPRINTS = """
det AS (SELECT patch_id, x, y, v FROM coadd WHERE NOT no_data AND v / sqrt(variance) >= 5),
edges AS (SELECT a.patch_id, a.x, a.y, b.x AS nx, b.y AS ny FROM det a JOIN det b
          ON a.patch_id = b.patch_id AND abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
lab(patch_id, x, y, l) AS (
  SELECT patch_id, x, y, y * 1000 + x FROM det
  UNION
  SELECT e.patch_id, e.x, e.y, lab.l FROM edges e JOIN lab
    ON lab.patch_id = e.patch_id AND lab.x = e.nx AND lab.y = e.ny
),
comp AS (SELECT patch_id, x, y, min(l) AS label FROM lab GROUP BY ALL),
fp AS (
  SELECT d.patch_id, label,
         arg_max(struct_pack(x := d.x, y := d.y), struct_pack(v := d.v, ny := -d.y, nx := -d.x)) AS pk,
         max(d.v) AS peak_v, count(*)::BIGINT AS area, sum(d.v) AS flux,
         sum(d.v * d.x) / sum(d.v) AS cx, sum(d.v * d.y) / sum(d.v) AS cy
  FROM det d JOIN comp USING (patch_id, x, y) GROUP BY ALL
),
footprints AS (
  SELECT patch_id, pk.x::BIGINT AS peak_x, pk.y::BIGINT AS peak_y, peak_v, area, flux, cx, cy,
         (pk.x BETWEEN 3 AND 18 AND pk.y BETWEEN 3 AND 18) AS inner
  FROM fp
)"""

COADD_FOOTPRINTS = f"""
WITH RECURSIVE {CLEAN_STACK_CTE}, {_WEIGHTS}, {_COADD}, {_FOOTPRINTS}
SELECT * FROM footprints
"""

PATCH_SOURCE_COUNTS = f"""
WITH RECURSIVE {CLEAN_STACK_CTE}, {_WEIGHTS}, {_COADD}, {_FOOTPRINTS}
SELECT p.patch_id, coalesce(n, 0)::BIGINT AS n_sources
FROM (SELECT DISTINCT patch_id FROM coadd) p
LEFT JOIN (SELECT patch_id, count(*) AS n FROM footprints WHERE "inner" GROUP BY ALL) USING (patch_id)
"""
