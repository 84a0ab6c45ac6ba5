"""Spark jobs for geolocated incident records: audit, cleaning, trends, grid cells, map layers and route scores.

Operators live in :mod:`blotter.operators` (``DataFrame -> DataFrame``), column expressions in
:mod:`blotter.functions`, readers and writers in :mod:`blotter.sources`, whole jobs over a table folder in
:mod:`blotter.plans` and their streaming versions in :mod:`blotter.streaming`.
"""
