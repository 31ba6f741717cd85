"""DataFrame transformations: relational helpers, profiles, sampling, documents, search, words, invoices."""
