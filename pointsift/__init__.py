"""Distance-based outlier detection and word statistics as Spark DataFrame jobs.

The package is organised by role:

* ``sources``   -- loaders that turn raw tables or files into clean inputs
                   (points, readings, documents, job arguments).
* ``functions`` -- column expressions shared by many operators (grid cells,
                   finiteness checks, line validation, tokenisation).
* ``operators`` -- DataFrame-to-DataFrame building blocks (grid histogram and
                   neighbourhoods, exact neighbour counting, word counts).
* ``plans``     -- end-to-end jobs and the named queries built from them.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
