"""DataFrame-to-DataFrame operators: catalog, schema, scope, reconcile, profile and the ledger."""
