"""Runnable jobs: each takes a SparkSession and the folder of the raw export tables.

Every job reads the raw tables of one load (``payment_rows``, ``ledger_sheet``,
``acct_flags``, ``action_rows``, ``action_limits``, ``action_catalog``) or the
clean tables built from them (stored once per load under the checkpoint
folder) and returns the result DataFrame without collecting it.
Modules group the jobs by subject: ``ingest`` (clean tables and audits),
``ledger`` (month-end balances and ledger windows), ``payments`` (payment and
clearance features), ``events`` (features as of each action date),
``snapshot`` (features of all accounts as of one date), ``datasets``
(training, scoring and control panels), ``models`` (the repayment model),
``campaigns`` (learnt effects of the actions and the plan that follows),
``receivables`` (aged debt, reconciliation, results and settlements) and
``decisions`` (expected recovery, profit, assignment, explanations and
evaluation).

Beside the jobs, constants ending in ``_SQL`` state the same results in plain
SQL over the raw tables, written from the definitions rather than from the
Spark plans; the test suite runs them in DuckDB and compares.
"""
