"""Reports over the feeds, implemented as DataFrame transformations.

Per-instrument windows and arrays are used only after aggregating to one row per day or minute,
so their size is bounded by the date range. Ordered operations over raw ticks, raw bars or all
instruments on a given day use `OrderedGroups`.
"""
