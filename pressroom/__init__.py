"""pressroom: Spark jobs that prepare and audit the source tree of a large static website.

A static-site build reads a tree of content files (Markdown with YAML front
matter), static assets, an author list and layered config files, and turns
them into pages, indexes, feeds and reports.  This package expresses every
step of that build as Spark DataFrame or Structured Streaming jobs so the
same logic runs on a laptop sample and on a cluster holding the full tree.

Layout:

* ``sources``   - table readers with declared schemas and the scan stream.
* ``functions`` - Column expressions (text, paths, dates, links).
* ``operators`` - reusable DataFrame steps (current files, front matter,
  link graph, versioned tables).
* ``plans``     - one job per report or build product, each taking
  ``(spark, base_dir)`` and returning a DataFrame.
* ``streaming`` - incremental ingest and scan-rate jobs.
"""

__version__ = "0.1.0"
