"""DataFrame transformations used to fit a model, each usable on its own.

They share the schemas below. ``keys`` is ``feature`` preceded by any grouping columns that identify
separate models, such as a station or a fold.

* rows: ``label, features``
* values: ``keys, value, label``
* edges: ``keys, pos, edge``
* counts: ``keys, bin, label, n``
* nodes: ``keys, lo, hi``, the half-open bin range ``[lo, hi)``
* cores: ``keys, cores``, an ascending array that is empty for a discarded feature
"""
