"""voxsky: scientific image analytics on Spark DataFrames.

N-dimensional arrays (diffusion MRI volumes, CCD exposures, sky-patch pixel
stacks) are held as ordinary DataFrames in one of three layouts:

* cells  -- one row per array element: ``keys..., x, y[, z], value...``
* tiles  -- one row per dense block: ``keys..., origin, shape, values``
* series -- one row per voxel with its per-volume signal vector

Sub-packages:

* ``sources``   -- table readers with explicit schemas, text / binary / FITS /
  NIfTI decoders and writers
* ``functions`` -- Column-expression helpers (mask bits, lenient casts,
  coordinate packing, WCS projections)
* ``operators`` -- array operators (clipping, stencils, Otsu, least squares,
  connected components, upserts)
* ``plans``     -- the end-user jobs: sky-survey and diffusion-MRI stages
* ``streaming`` -- incremental versions of the ingest and co-add jobs
"""

__version__ = "0.1.0"
