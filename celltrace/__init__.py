"""celltrace: field-level reconciliation of nested filing documents on Spark.

Documents are shredded into one row per field, the data dictionary says where
each field lives in the curated (gold) and raw (silver) tables, and one join per
layer fetches every cell at once. Verdicts are native column expressions.
"""

from celltrace.spec import DEFAULT_SPEC, Spec

__all__ = ["DEFAULT_SPEC", "Spec"]
