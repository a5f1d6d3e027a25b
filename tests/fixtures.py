"""Small hand-built input tables, written as parquet into a scratch folder.

All taxpayer ids, declarations and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

RUN = "R1"


def doc_a() -> str:
    return json.dumps({
        "RFC": "AAA", "Ejercicio": "2020", "FechaActualizacion": "2021-01-01 00:00:00.000",
        "Conceptos": [{"Id": "0210", "Descripcion": "anual", "Ejercicio": "2020", "Periodos": [{
            "IdDeclaracion": "D1", "IdEstatusPago": "0003",
            "Campos": [{"Clave": "24006", "Valor": "111"}, {"Clave": "100", "Valor": "1e3"},
                       {"Clave": "101", "Valor": "0"}, {"Clave": "102", "Valor": "True"},
                       {"Clave": "103", "Valor": "x"}, {"Clave": "104", "Valor": "001"},
                       {"Clave": "999", "Valor": "z"}, {"Clave": None, "Valor": "dropped"}],
            "G": [{"Campos": [{"Clave": "200", "Valor": 1}, {"Clave": "201", "Valor": 5}]},
                  {"Campos": [{"Clave": "200", "Valor": 2}, {"Clave": "201", "Valor": 7}]},
                  {"Clave": "202", "Valor": 9}],
            "TipoDeclaracion": "N", "Folio": 12,
        }]}],
    })


def doc_b() -> str:
    return json.dumps({
        "RFC": "BBB", "Ejercicio": "2020", "FechaActualizacion": "2021-02-01 00:00:00.000",
        "Conceptos": [{"Id": "210", "Periodos": [{"IdDeclaracion": "D2", "Campos": [{"Clave": "100", "Valor": "5"}]}]}],
    })


def write_tables(root: str) -> str:
    """Write every input table under `root` and return it."""
    base = f"/landing/declaraciones/{RUN}"
    t0 = dt.datetime(2021, 3, 1)
    files = [
        (f"{base}/AAA-2020.json", t0, doc_a()),
        (f"{base}/BBB-2020.json", t0 + dt.timedelta(days=1), "﻿" + doc_b()),
        (f"{base}/CCC-2020.json", t0 + dt.timedelta(days=2), '{"RFC": "CCC", "Concep'),  # truncated on purpose
        (f"{base}/DDD-2020.json", t0 + dt.timedelta(days=3), ""),
        (f"{base}/EEE-2020.json", t0 + dt.timedelta(days=4), '{"RFC":"EEE","Ejercicio":"2020","Conceptos":[]}'),
    ]
    tables = {
        "filing_files": pa.table({
            "path": [f[0] for f in files],
            "modified": pa.array([f[1] for f in files], pa.timestamp("us", tz="UTC")),
            "length": pa.array([len(f[2].encode("utf-8")) for f in files], pa.int64()),
            "content": [f[2] for f in files],
        }),
        "manifest": pa.table({
            "id_ejecucion": [RUN] * 5, "Rfc": ["AAA", "BBB", "CCC", "DDD", "ZZZ"],
            "Ejercicio": ["2020"] * 5,
            "solicitado": pa.array([t0] * 5, pa.timestamp("us", tz="UTC")),
        }),
        "pivot_rules": pa.table({"id_concepto": pa.array([210], pa.int32()), "grupo": ["G"], "clave_pivote": ["200"]}),
        "field_dictionary": pa.table({
            "id": ["210", "210", "210", "210", "0210", "210", "210", "210", "210"],
            "nombre_tabla": ["gold_returns", "gold_returns", "gold_returns", "gold_returns", "gold_returns",
                             "gold_adjustments.cve_104", "gold_returns", "gold_return_lines", "gold_return_lines"],
            "nombre_campo": ["SAT_24006", "SAT_100", "SAT_101", "SAT_102", "SAT_103", "SAT_104", "IdEstatusPago",
                             "SAT_200", "SAT_201"],
            "nombre_base_datos": ["anual_oro"] * 9,
            "tabla_origen": ["NULL", "silver_returns", None, None, None, None, None, "silver_return_rows",
                             "silver_return_rows"],
            "campo_origen": ["NULL", "total", "NULL", "NULL", "NULL", "NULL", "NULL", "linea", "monto"],
            "estado": ["ORIGINAL"] * 5 + ["ADICIONAL"] + ["ORIGINAL", None, "ORIGINAL"],
            "campo_anidado": [None, "montos_json", None, None, None, None, None, "detalle_json", "detalle_json"],
            "tipo_dato": [""] * 9, "atributo": [""] * 9,
        }),
        "gold_returns": pa.table({
            "RFC": ["AAA"], "Ejercicio": pa.array([2020], pa.int32()), "IdentificadorDeclaracion": ["D1"],
            "idEjecucionPrecarga": ["G1"], "idEjecucionNPSI": ["S1"], "IdEstatusPago": ["0003"],
            "SAT_24006": ["111"], "SAT_100": pa.array([Decimal("1000.00")], pa.decimal128(18, 2)),
            "SAT_101": pa.array([None], pa.int64()), "SAT_102": [True],
        }),
        "gold_return_lines": pa.table({
            "RFC": ["AAA"] * 3, "Ejercicio": pa.array([2020] * 3, pa.int32()), "IdentificadorDeclaracion": ["D1"] * 3,
            "idEjecucionPrecarga": ["G1"] * 3, "idEjecucionNPSI": ["S1"] * 3, "grupo": ["G"] * 3,
            "SAT_200": pa.array([1, 1, 2], pa.int64()), "SAT_201": pa.array([5, 5, 8], pa.int64()),
        }),
        "gold_adjustments": pa.table({
            "RFC": ["AAA"], "Ejercicio": ["2020"], "IdentificadorDeclaracion": ["D1"],
            "cve_104": pa.array([1], pa.int32()),
        }),
        "silver_returns": pa.table({
            "rfcDeclarante": ["AAA"], "numeroOperacion": pa.array([111], pa.int64()), "id_ejecucion": [" s1"],
            "tipoFormulario": ["0210"], "datos_json": ['{"x": 1}'],
            "montos_json": ['{"encabezado": {"total": "1000"}}'],
            "fecha_carga": pa.array([t0], pa.timestamp("us", tz="UTC")),
        }),
        "silver_return_rows": pa.table({
            "rfcDeclarante": ["AAA"], "numeroOperacion": pa.array([111], pa.int64()), "id_ejecucion": ["S1"],
            "grupo": ["G"],
            "detalle_json": ['{"fila1": {"linea": 1, "monto": 5}, "FILA2": {"linea": 2, "monto": 8}, "nota": "n"}'],
            "fecha_carga": pa.array([t0], pa.timestamp("us", tz="UTC")),
        }),
    }
    os.makedirs(root, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, os.path.join(root, f"{name}.parquet"))
    return root
