"""Batch evaluation of a request log, supporting any combination of filters per request.

Requests with identical conditions are deduplicated into one *selection* (``selections``).
Selections of pick-list values and ranges are computed from shared rollups (``choices``). All others
start from their most selective condition (``anchors``). Neither strategy cross joins rows with
requests. The result is the number of matching rows (``counts``) or their first page (``pages``).
"""
