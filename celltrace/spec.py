"""Domain constants of the reconciliation, gathered in one frozen object.

Every name, label and threshold the jobs depend on lives here, so a deployment
with other table or key names changes one object instead of the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Spec:
    # Database prefix of gold paths and the dictionary rows kept by default.
    database: str = "anual_oro"
    # Gold tables the dictionary may address.
    gold_tables: tuple[str, ...] = ("gold_returns", "gold_return_lines", "gold_adjustments")
    # Gold tables whose rows are items of repeating groups, named in the column grupo.
    gold_group_tables: tuple[str, ...] = ("gold_return_lines",)
    # Gold key columns (taxpayer, year, declaration) and load-id columns.
    gold_entity: str = "RFC"
    gold_year: str = "Ejercicio"
    gold_declaration: str = "IdentificadorDeclaracion"
    gold_run_col: str = "idEjecucionPrecarga"
    source_run_col: str = "idEjecucionNPSI"
    # Silver tables, their key columns and the form-type column.
    silver_tables: tuple[str, ...] = ("silver_returns", "silver_return_rows")
    silver_entity: str = "rfcDeclarante"
    silver_operation: str = "numeroOperacion"
    silver_run: str = "id_ejecucion"
    silver_form: str = "tipoFormulario"
    # Silver tables whose rows are not filtered by form type.
    form_type_exempt: tuple[str, ...] = ("silver_return_rows",)
    # Silver tables whose payload holds numbered items (fila1, fila2, ...).
    numbered_tables: tuple[str, ...] = ("silver_return_rows",)
    # Prefix that turns a document key into a gold column name.
    column_prefix: str = "SAT_"
    # Document key that carries the operation number linking to silver.
    operation_key: str = "24006"
    # Period attribute emitted as a field of its own, without the prefix.
    status_key: str = "IdEstatusPago"
    # Period attributes whose names contain these fragments are not fields.
    skipped_fragments: tuple[str, ...] = ("pago", "declaracion")
    # Origin labels of field rows.
    origin_direct: str = "Campos_Directos"
    origin_status: str = "Metadato_SAT"
    origin_scalar: str = "CampoDirecto"
    # Mapping kinds in the dictionary.
    kind_original: str = "ORIGINAL"
    kind_additional: str = "ADICIONAL"
    # Numbered-member pattern of silver payloads (any case).
    numbered_pattern: str = "(?i)^fila([0-9]+)$"
    # Absolute tolerance below which two numbers differ only in format.
    tolerance: float = 1e-10
    # Files smaller than this many bytes carry no keys.
    min_bytes: int = 200
    # Landing folder layout: <landing_root>/<run id>/<RFC>-<year>.json
    landing_root: str = "/landing/declaraciones"
    # Three-way run tag when the caller gives none.
    default_run_id: str = "MANUAL_EXEC"
    # Largest metadata table (dictionary, rules) that is broadcast.
    broadcast_rows: int = 1_000_000
    # Most taxpayers of one run whose gold and silver rows are picked out before a lookup.
    run_taxpayers: int = 200_000
    # Spellings of "no value" that clean_values turns into NULL.
    null_spellings: tuple[str, ...] = ("none", "nan", "null")
    # Dictionary CSV column names and the names we give them.
    dictionary_columns: dict = field(default_factory=lambda: {
        "id": "concept_id",
        "nombre_tabla": "table_name",
        "nombre_campo": "column_name",
        "tabla_origen": "source_table",
        "campo_origen": "source_field",
        "nombre_base_datos": "database_name",
        "estado": "mapping_kind",
        "campo_anidado": "nested_column",
    })


# Verdict labels and report markers, as the reports print them.
IGUAL = "IGUAL"
DIFERENTE = "DIFERENTE"
DIFERENTE_FORMATO = "DIFERENTE_FORMATO"
NO_ENCONTRADO = "NO_ENCONTRADO"
ERROR = "ERROR"
NO_DISPONIBLE = "NO_DISPONIBLE"
NO_PROCESADO = "NO_PROCESADO"
SIN_CAMPOS_CLAVE = "SIN_CAMPOS_CLAVE"
SIN_RESULTADOS = "Sin resultados"
VALOR_SOLO_EN_PRECARGA = "VALOR_SOLO_EN_PRECARGA"
TABLA_NO_EXISTE = "TABLA_NO_EXISTE"
COLUMNA_NO_EXISTE = "COLUMNA_NO_EXISTE"
FOUND = "FOUND"
NOT_FOUND = "NOT_FOUND"
NO_MAPPING = "NO_MAPPING"

DEFAULT_SPEC = Spec()
