"""Review and product analytics, implemented as DataFrame transformations.

Inputs must have the columns declared in :mod:`starshelf.sources.schemas`. ``asin`` is unique in a products
table. Reviews have no primary key and are not deduplicated unless a function says otherwise.
"""
