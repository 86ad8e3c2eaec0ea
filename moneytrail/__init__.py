"""moneytrail: Spark jobs for investigating money laundering in bank-transfer ledgers.

The package turns raw inputs (a transfer ledger, an account master and a
block-structured log of laundering attempts, each delivered per dataset group)
into staged tables and an investigator report, and answers investigation
questions over them. Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst and the shuffle engine
do the heavy lifting on a cluster.

Layout:

- ``functions``: column expressions (cleaning, keys, time parsing).
- ``sources``: table and file readers, incremental loads and sinks.
- ``operators``: the data logic, one module per area.
- ``plans``: runnable jobs of ``(spark, data_dir)`` that read the input tables
  and compose operators.
- ``streaming``: Structured Streaming versions of the ledger jobs.
"""

__version__ = "0.1.0"
