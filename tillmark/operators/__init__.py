"""DataFrame transformations.

Unless documented otherwise, ``orders`` are cleaned orders (one row per order id), ``lines`` are
order lines whose item is on the menu, and ``customers``, ``menu`` and ``campaigns`` have one row
per id. The data may be heavily skewed towards a single customer, order, store or item.
"""
