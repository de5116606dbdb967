"""The fixed-width text report of the annual statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, format_string, lit

from cuadre.functions.money import total
from cuadre.operators.keyed import union_by_name
from cuadre.operators.ordered import add_row_number
from cuadre.sinks.tables import VersionedOutput
from cuadre.storage import Folder, materialize

_TITLE = "INFORME DE ESTADOS DE CUENTA ANUALES"
_WIDTH = 110

# Heading, column name and minimum width of each cell; a negative width left-aligns.
_REPORT_COLUMNS = (
    ("CUENTA", "cuenta_id", -10),
    ("ANIO", "anio", -6),
    ("DEPOSITOS", "total_depositos", 14),
    ("RETIROS", "total_retiros", 14),
    ("COMPRAS", "total_compras", 14),
    ("SALDO NETO", "saldo_neto", 14),
    ("MOVS", "cantidad_movimientos", 8),
    ("EN CERO", "movimientos_en_cero", 10),
)
_ROW_FORMAT = " ".join(f"%{width}s" for _, _, width in _REPORT_COLUMNS)
_LINE_ORDER = ("after", "statement")


class StatementReport:
    """A report with a title, one line per statement sorted lexicographically by ``account|year``, and a grand total."""

    def __init__(self, statements: DataFrame) -> None:
        self.statements = materialize(
            statements,
            net=total("saldo_neto").cast("string"),
            movements=F.sum("cantidad_movimientos"),
        )

    def lines(self) -> DataFrame:
        """Return the report as rows of line number (``numero``) and text (``texto``)."""
        return add_row_number(
            self._unordered(), [], _LINE_ORDER, "numero", self.statements.size
        ).select("numero", "texto")

    def write(self, work_dir: Folder) -> None:
        """Publish the report as UTF-8 text, archiving any previous version to ``historial``.

        A large report spans several part files, ordered by file name.
        """
        versions = VersionedOutput(
            work_dir / "informe_anual", history=work_dir / "historial" / "informe_anual"
        )
        versions.publish(
            self._unordered().orderBy(*_LINE_ORDER).select("texto").write.text
        )

    def _unordered(self) -> DataFrame:
        net_balance = self.statements.metrics["net"]
        movement_count = self.statements.metrics["movements"] or 0
        header = [
            _TITLE,
            "=" * _WIDTH,
            _ROW_FORMAT % tuple(heading for heading, _, _ in _REPORT_COLUMNS),
            "-" * _WIDTH,
        ]
        footer = [
            "-" * _WIDTH,
            f"TOTAL GENERAL -> saldo neto {net_balance} sobre {movement_count} movimientos",
        ]
        body = self.statements.rows.select(
            lit(len(header) - 1).alias("after"),
            concat_ws("|", "cuenta_id", "anio").alias("statement"),
            format_string(
                _ROW_FORMAT,
                *(col(column).cast("string") for _, column, _ in _REPORT_COLUMNS),
            ).alias("texto"),
        )
        header_and_footer = body.sparkSession.tvf.posexplode(lit(header + footer)).toDF(
            "after", "texto"
        )
        return union_by_name([body, header_and_footer])
