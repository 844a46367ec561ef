"""Nearest neighbour search within each class, without materialising all pairs as rows.

Duplicate vectors are searched once. The distinct vectors of a class are partitioned into pages.
The approximate search compares each vector with its own pages, and the exact sparse search with
all pages. The dense search derives a radius from the query's home page, then probes only pages
that may contain a vector within that radius. Within a page, bounds prune most members before
their distance is computed. The same steps apply to classes of any size.

``search`` defines the shared steps, ``sparse`` and ``dense`` implement paging and pruning,
``tiles`` splits the work into tasks, and ``distances`` computes the distances for each task.

Broadcast data is limited to a few rows per label, and the labels have already been counted.
"""
