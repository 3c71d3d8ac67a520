"""Business rules implemented as DataFrame transformations.

The model uses three grains. A *line* is one filing line; a well can have any number of them. A
*well-month* aggregates one ID and month, with a column per product. A *cell* is one product of a
well-month. Joins to large tables and all window functions run at the well-month grain, which bounds
the number of rows per well.
"""
