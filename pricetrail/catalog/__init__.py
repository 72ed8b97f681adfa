"""Product catalog: attributes, detail pages, assortments and relistings."""
