"""tableferry: move warehouse tables between systems and prove they arrived intact.

The package is organised by the role each piece plays in a migration:

* ``sources``   - readers and writers for lakes, JDBC databases, warehouses and the CSV manifest.
* ``functions`` - column expressions shared by the operators (canonical values, type rules, hashes).
* ``operators`` - DataFrame-to-DataFrame building blocks: catalog, schema, scope, reconcile,
  profile and the audit ledger.
* ``plans``     - whole jobs that combine operators with side effects (DDL, table copies, resume).
* ``streaming`` - Structured Streaming jobs over the audit log and landing folders.

Every operator is expressed with Spark's own DataFrame API, so table data stays on the cluster;
only table names, DDL text and per-table outcome rows ever reach the driver.
"""

__version__ = "0.1.0"
