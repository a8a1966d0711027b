"""Analyses of the vessel position reports received by shore stations.

``reports`` has the columns ``report_time``, ``station``, ``mmsi`` (the vessel id), ``longitude``, ``latitude``,
``speedoverground``, ``courseoverground``, ``heading`` and ``status``. ``positions`` has a ``day`` column in addition to
or instead of the timestamp. All columns are nullable and rows may be duplicated.
"""
