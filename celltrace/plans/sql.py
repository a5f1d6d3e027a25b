"""Reference SQL of the queries whose result plain SQL can state, by query name."""

from __future__ import annotations

from celltrace.plans.reports import DICTIONARY_CONFLICTS_SQL, GOLD_WITHOUT_DOCUMENT_SQL, SILVER_GOLD_LOAD_GAPS_SQL
from celltrace.plans.shredding import (
    DIRECT_FIELDS_SQL,
    EXPLODE_PERIODS_SQL,
    LATEST_DOCUMENT_VERSION_SQL,
    STATUS_FIELD_SQL,
)
from celltrace.sources.dictionary import SCAN_DICTIONARY_SQL
from celltrace.sources.documents import NUMBER_DOCUMENTS_SQL, SCAN_DOCUMENTS_SQL, UNDERSIZED_FILES_SQL
from celltrace.sources.manifest import MANIFEST_AUDIT_SQL, RUN_MANIFEST_SQL


def reference_sql() -> dict[str, str]:
    return {
        "run_manifest": RUN_MANIFEST_SQL,
        "manifest_audit": MANIFEST_AUDIT_SQL,
        "undersized_files": UNDERSIZED_FILES_SQL,
        "scan_documents": SCAN_DOCUMENTS_SQL,
        "number_documents": NUMBER_DOCUMENTS_SQL,
        "scan_dictionary": SCAN_DICTIONARY_SQL,
        "dictionary_conflicts": DICTIONARY_CONFLICTS_SQL,
        "silver_gold_load_gaps": SILVER_GOLD_LOAD_GAPS_SQL,
        "explode_periods": EXPLODE_PERIODS_SQL,
        "direct_fields": DIRECT_FIELDS_SQL,
        "status_field": STATUS_FIELD_SQL,
        "latest_document_version": LATEST_DOCUMENT_VERSION_SQL,
        "gold_without_document": GOLD_WITHOUT_DOCUMENT_SQL,
    }
