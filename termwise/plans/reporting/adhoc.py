"""Ad-hoc SQL queries over the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from termwise.model import FACT_ENROLLMENT, TABLES
from termwise.warehouse import Warehouse

# Dropout rate per stratum. An empty or null :carrera or :semestre disables that filter.
RISK_BY_STRATUM_SQL = """
WITH students AS (
    SELECT e.etiqueta AS estrato, bool_or(f.id_fecha_desercion != 39991231) AS dropped
    FROM f_hechomatricula f
    JOIN d_carrera c USING (id_carrera)
    JOIN d_semestre s USING (id_semestre)
    JOIN d_alumno a USING (id_alumno)
    JOIN d_estrato e USING (id_estrato)
    WHERE (nullif(string(:carrera), '') IS NULL OR c.etiqueta = :carrera)
      AND (nullif(string(:semestre), '') IS NULL OR s.semestre = try_cast(:semestre AS int))
    GROUP BY e.etiqueta, a.numero_identificacion
)
SELECT
    estrato,
    count(*) AS estudiantes,
    count_if(dropped) AS desertores,
    100D * count_if(dropped) / count(*) AS tasa_riesgo
FROM students
GROUP BY estrato
"""


def register_views(warehouse: Warehouse) -> None:
    """Register the twelve warehouse tables as temporary views.

    A lookup table's label column is exposed both as ``etiqueta`` and under its alias, such as ``d_motivo.tipo``.
    """
    for name, df in warehouse.tables().items():
        alias_exprs = [
            f"{field.name} AS {field.synonym}"
            for field in TABLES[name].fields
            if field.synonym
        ]
        df.selectExpr("*", *alias_exprs).createOrReplaceTempView(name)


def run_sql(
    warehouse: Warehouse, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run ``sql`` with its ``:name`` markers bound to ``parameters``, which are treated as values and never as SQL."""
    register_views(warehouse)
    return warehouse[FACT_ENROLLMENT].sparkSession.sql(sql, args=dict(parameters or {}))
