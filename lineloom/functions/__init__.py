"""Column expressions for JSON access, timestamps, identifiers, dataset naming, facets and SQL text."""
